SELECT * FROM employee_chunks
