WITH verdicts AS (
    SELECT 'employees' AS table_name, op FROM employee_pairs
    UNION ALL SELECT 'titles', op FROM title_pairs
    UNION ALL SELECT 'payroll', op FROM payroll_pairs),
sizes (table_name, source_rows, target_rows, null_key_rows) AS (
    SELECT 'employees', (SELECT count(*) FROM employees_src), count(*), 0 FROM employees_tgt
    UNION ALL SELECT 'titles', (SELECT count(*) FROM titles_src), count(*), 0 FROM titles_tgt
    UNION ALL
    SELECT 'payroll', (SELECT count(*) FROM payroll_src), count(*),
           count(*) FILTER (dept_no || emp_no || posted_at || line_no IS NULL)
    FROM payroll_tgt)
SELECT sizes.*, count(*) FILTER (op = 'insert') AS inserts,
       count(*) FILTER (op = 'delete') AS deletes, count(*) FILTER (op = 'update') AS updates,
       null_key_rows + count(op) = 0 AND source_rows = target_rows AS in_sync
FROM sizes LEFT JOIN verdicts USING (table_name)
WHERE table_name IN (
    SELECT table_name FROM catalog_indexes WHERE table_schema = 'src' AND index_name = 'PRIMARY')
GROUP BY table_name, source_rows, target_rows, null_key_rows
