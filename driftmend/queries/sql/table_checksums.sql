WITH drift AS (
    SELECT 'employees' AS table_name, op IS NOT NULL AS differs FROM employee_pairs
    UNION ALL
    SELECT 'titles', op IS NOT NULL FROM title_pairs
    UNION ALL
    SELECT 'payroll', op IS NOT NULL FROM payroll_pairs),
sizes(table_name, source_rows, target_rows, null_key_rows) AS (
    SELECT 'employees', (SELECT count(*) FROM employees_src), count(*), 0 FROM employees_tgt
    UNION ALL
    SELECT 'titles', (SELECT count(*) FROM titles_src), count(*), 0 FROM titles_tgt
    UNION ALL
    SELECT 'payroll', (SELECT count(*) FROM payroll_src), count(*), count(*) FILTER (
        dept_no IS NULL OR emp_no IS NULL OR posted_at IS NULL OR line_no IS NULL)
    FROM payroll_tgt)
SELECT *, source_rows = target_rows AND null_key_rows = 0
          AND table_name NOT IN (SELECT table_name FROM drift WHERE differs) AS is_match
FROM sizes
