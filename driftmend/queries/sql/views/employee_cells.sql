-- Every non-key cell of both sides as text.
SELECT side, emp_no, unnest(range(7)) AS position,
       unnest(['birth_date', 'first_name', 'middle_name', 'last_name', 'gender', 'hire_date',
               'notes']) AS column_name,
       unnest([birth_date::VARCHAR, first_name, middle_name, last_name, gender,
               hire_date::VARCHAR, notes]) AS value
FROM (SELECT 'src' AS side, * FROM employees_src UNION ALL SELECT 'tgt', * FROM employees_tgt)
