WITH changed AS (
    SELECT emp_no, list(column_name ORDER BY position) AS changed_columns
    FROM employee_cells s JOIN employee_cells t USING (emp_no, column_name, position)
    WHERE s.side = 'src' AND t.side = 'tgt' AND s.value IS DISTINCT FROM t.value
    GROUP BY emp_no)
SELECT emp_no, row_hash, if(s.row_text = t.row_text, 'same_text', 'collision') AS cause,
       changed_columns
FROM employee_rows s JOIN employee_rows t USING (emp_no, row_hash) JOIN changed USING (emp_no)
WHERE s.side = 'src' AND t.side = 'tgt'
