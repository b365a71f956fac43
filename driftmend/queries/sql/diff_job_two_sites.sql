WITH placed AS (
    SELECT *, greatest(count(src.emp_no) OVER (ORDER BY emp_no) - 1, 0) // 1000 + 1 AS chunk_idx
    FROM employee_pairs)
SELECT emp_no, op, chunk_idx, count(tgt.emp_no) OVER (PARTITION BY chunk_idx) AS reply_rows
FROM placed
QUALIFY op IS NOT NULL
