SELECT emp_no, op, min(chunk_idx) AS chunk_idx,
       if(min(chunk_idx) <= (SELECT count(*) // 2 FROM employee_chunks), 1, 2) AS attempt
FROM employee_hash_diff JOIN employee_chunks ON emp_no BETWEEN lower_key AND upper_key
GROUP BY emp_no, op
