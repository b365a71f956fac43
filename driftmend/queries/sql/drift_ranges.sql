SELECT min(emp_no) AS lower_key, max(emp_no) AS upper_key,
       count(*) FILTER (op = 'insert') AS inserts, count(*) FILTER (op = 'update') AS updates,
       count(*) FILTER (op = 'delete') AS deletes
FROM (SELECT *, count(*) FILTER (op IS NULL) OVER (ORDER BY emp_no) AS run FROM employee_pairs)
WHERE op IS NOT NULL
GROUP BY run
