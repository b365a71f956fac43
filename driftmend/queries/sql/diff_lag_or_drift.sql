WITH earlier AS (
    SELECT * FROM employee_writes WHERE changed_at < '2025-03-15'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY emp_no))
SELECT emp_no, p.op, change_id,
       CASE WHEN w.op = 'delete' AND p.op = 'delete' THEN 'lag'
            WHEN w.op <> 'delete' AND written IS NOT DISTINCT FROM src THEN 'lag'
            ELSE 'drift' END AS cause
FROM employee_pairs p LEFT JOIN earlier w USING (emp_no)
WHERE p.op IS NOT NULL
