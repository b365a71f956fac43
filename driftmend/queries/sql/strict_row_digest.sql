WITH digests AS (
    SELECT side, emp_no,
           sha256(strlen(emp_no::VARCHAR) || ':' || emp_no || string_agg(
               coalesce(strlen(value) || ':' || value, 'N'), '' ORDER BY position)) AS digest
    FROM employee_cells GROUP BY side, emp_no)
SELECT emp_no, min(digest) FILTER (side = 'src') AS digest_src,
       min(digest) FILTER (side = 'tgt') AS digest_tgt, op IS NULL AS is_same
FROM digests JOIN employee_pairs USING (emp_no)
GROUP BY emp_no, op
