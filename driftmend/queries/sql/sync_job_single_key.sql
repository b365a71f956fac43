SELECT *, 'kept' AS action FROM employees_tgt WHERE emp_no < 479950
UNION ALL
SELECT src.*, CASE op WHEN 'insert' THEN 'inserted' WHEN 'update' THEN 'updated' ELSE 'kept' END
FROM employee_pairs WHERE src.emp_no >= 479950
