SELECT emp_no, op, row_hash
FROM employee_pairs JOIN employee_rows USING (emp_no)
WHERE op IS NOT NULL AND side = if(op = 'delete', 'tgt', 'src')
