WITH verdicts AS (
    SELECT 'employees' AS table_name, op, 1 AS target_rows FROM employee_pairs
    UNION ALL SELECT 'titles', op, 1 FROM title_pairs
    UNION ALL SELECT 'payroll', op, target_rows FROM payroll_pairs),
sizes (table_name, rows_after, rows_before, null_key_rows) AS (
    SELECT 'employees', (SELECT count(*) FROM employees_src), count(*), 0 FROM employees_tgt
    UNION ALL SELECT 'titles', (SELECT count(*) FROM titles_src), count(*), 0 FROM titles_tgt
    UNION ALL
    SELECT 'payroll', (SELECT count(*) FROM payroll_src), count(*),
           count(*) FILTER (dept_no || emp_no || posted_at || line_no IS NULL)
    FROM payroll_tgt)
SELECT table_name, rows_before, null_key_rows,
       sum(greatest(target_rows - 1, 0))::BIGINT AS repeated_rows,
       count(*) FILTER (op = 'delete') AS deleted, count(*) FILTER (op = 'insert') AS inserted,
       count(*) FILTER (op = 'update') AS updated, rows_after
FROM sizes LEFT JOIN verdicts USING (table_name)
WHERE table_name IN (
    SELECT table_name FROM catalog_indexes WHERE table_schema = 'src' AND index_name = 'PRIMARY')
GROUP BY table_name, rows_before, null_key_rows, rows_after
