WITH keys AS (
    SELECT 'employees' AS table_name, side, row_number() OVER (ORDER BY emp_no) AS n,
           emp_no::VARCHAR AS written
    FROM employee_rows
    UNION ALL
    SELECT 'titles', side, row_number() OVER (ORDER BY emp_no, title, from_date),
           emp_no || ',' || title || ',' || from_date
    FROM title_rows
    UNION ALL
    SELECT 'payroll', side, row_number() OVER (ORDER BY dept_no, emp_no, posted_at, line_no),
           dept_no || ',' || emp_no || strftime(posted_at, ',%Y-%m-%d %H:%M:%S.%f,') || line_no
    FROM payroll_rows),
sides AS (
    SELECT table_name, unnest(['src', 'tgt']) AS side
    FROM (SELECT unnest(['employees', 'titles', 'payroll']) AS table_name))
SELECT table_name, side, count(n) AS row_count, arg_min(written, n) AS first_key,
       arg_max(written, n) AS last_key
FROM sides LEFT JOIN keys USING (table_name, side)
GROUP BY ALL
