SELECT chunk_idx, lower_key, upper_key,
       coalesce(list(entry ORDER BY emp_no) FILTER (op = 'insert'), []) AS inserts,
       coalesce(list(entry ORDER BY emp_no) FILTER (op = 'update'), []) AS updates,
       coalesce(list(entry ORDER BY emp_no) FILTER (op = 'delete'), []) AS deletes
FROM (SELECT *, struct_pack(emp_no, row_hash) AS entry FROM employee_hash_diff)
JOIN employee_chunks ON emp_no BETWEEN lower_key AND upper_key
GROUP BY ALL
