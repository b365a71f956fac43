WITH listed AS (
    SELECT op, emp_no, (row_number() OVER (PARTITION BY op ORDER BY emp_no) - 1) // 1000 AS batch
    FROM employee_pairs)
SELECT 'employees' AS table_name, 'staff' AS target_name, op, coalesce(batch, 0) + 1 AS batch_no,
       count(emp_no) AS key_count,
       coalesce(string_agg('ROW(' || emp_no || ')', ',' ORDER BY emp_no), '<empty>') AS key_rows
FROM (VALUES ('delete'), ('insert'), ('update')) ops(op) LEFT JOIN listed USING (op)
WHERE EXISTS (FROM listed WHERE op IS NOT NULL)
GROUP BY op, batch
