-- The employees that differ by row hash.
SELECT emp_no, coalesce(s.row_hash, t.row_hash) AS row_hash,
       CASE WHEN t.emp_no IS NULL THEN 'insert'
            WHEN s.emp_no IS NULL THEN 'delete' ELSE 'update' END AS op
FROM (SELECT * FROM employee_rows WHERE side = 'src') s
FULL JOIN (SELECT * FROM employee_rows WHERE side = 'tgt') t USING (emp_no)
WHERE s.row_hash IS DISTINCT FROM t.row_hash
