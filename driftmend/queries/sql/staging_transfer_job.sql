SELECT op, src.* FROM employee_pairs WHERE op IN ('insert', 'update')
