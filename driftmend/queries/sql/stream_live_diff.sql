WITH live AS (
    SELECT written.* FROM last_writes WHERE op <> 'delete'
    UNION ALL
    SELECT * FROM employees_src ANTI JOIN last_writes USING (emp_no)),
differing AS (
    SELECT emp_no, CASE WHEN t.emp_no IS NULL THEN 'insert'
                        WHEN s.emp_no IS NULL THEN 'delete' ELSE 'update' END AS op
    FROM live s FULL JOIN employees_tgt t USING (emp_no)
    WHERE s IS DISTINCT FROM t)
SELECT differing.*, change_id AS last_change_id FROM differing LEFT JOIN last_writes USING (emp_no)
