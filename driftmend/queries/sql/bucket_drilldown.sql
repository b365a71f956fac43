WITH bucketed AS (
    SELECT *,
           crc32(digits) % (SELECT greatest((count(*) + 24) // 25, 1) FROM employees_src) AS bucket
    FROM (SELECT *, emp_no::VARCHAR AS digits FROM employee_rows))
SELECT bucket, count(*) FILTER (side = 'src') AS rowcnt_src,
       count(*) FILTER (side = 'tgt') AS rowcnt_tgt,
       list(DISTINCT emp_no ORDER BY emp_no) FILTER (op IS NOT NULL) AS differing_keys
FROM bucketed b LEFT JOIN employee_hash_diff USING (emp_no)
GROUP BY bucket
HAVING rowcnt_src <> rowcnt_tgt OR sum(if(side = 'src', b.row_hash, -b.row_hash)) <> 0
