-- Every employee number with both sides' rows, and the op by values; null where they agree.
SELECT emp_no, s AS src, t AS tgt,
       CASE WHEN t.emp_no IS NULL THEN 'insert'
            WHEN s.emp_no IS NULL THEN 'delete'
            WHEN s IS DISTINCT FROM t THEN 'update' END AS op
FROM employees_src s FULL JOIN employees_tgt t USING (emp_no)
