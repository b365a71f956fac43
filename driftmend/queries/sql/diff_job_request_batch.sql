WITH changed AS (
    SELECT emp_no, list(column_name) AS names
    FROM employee_cells s JOIN employee_cells t USING (emp_no, column_name)
    WHERE s.side = 'src' AND t.side = 'tgt' AND s.value IS DISTINCT FROM t.value
    GROUP BY emp_no),
differing AS (
    SELECT emp_no, op, names FROM employee_pairs LEFT JOIN changed USING (emp_no)
    WHERE op IS NOT NULL)
SELECT request_id, count(*) FILTER (op = 'insert') AS inserts,
       count(*) FILTER (op = 'update' AND NOT list_has_all(ignored, names)) AS updates,
       count(*) FILTER (op = 'delete') AS deletes
FROM given_options
LEFT JOIN differing ON emp_no BETWEEN coalesce(lower_key, emp_no) AND coalesce(upper_key, emp_no)
WHERE table_name = 'employees' AND coalesce(source_table, target_table, key_sequence) IS NULL
  AND (lower_boundary IS NULL) = (lower_key IS NULL)
  AND (upper_boundary IS NULL) = (upper_key IS NULL)
GROUP BY request_id
