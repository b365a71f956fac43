-- Each employee's deciding change.
SELECT * FROM employee_writes QUALIFY change_id = max(change_id) OVER (PARTITION BY emp_no)
