-- The distinct changes, with the written row as one struct.
SELECT DISTINCT change_id, emp_no, op, changed_at,
       struct_pack(emp_no, birth_date, first_name, middle_name, last_name, gender, hire_date,
                   notes) AS written
FROM employee_changes
