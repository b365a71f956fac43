SELECT emp_no, column_name, s.value AS source_value, t.value AS target_value
FROM employee_cells s JOIN employee_cells t USING (emp_no, column_name)
WHERE s.side = 'src' AND t.side = 'tgt' AND s.value IS DISTINCT FROM t.value
