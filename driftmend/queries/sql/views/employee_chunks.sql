-- Chunks of 1000 source keys; neighbours share one.
WITH ranked AS (SELECT emp_no, row_number() OVER (ORDER BY emp_no) AS n FROM employees_src),
starts AS (
    SELECT n AS first, n // 999 + 1 AS chunk_idx FROM ranked
    WHERE n % 999 = 1 AND (n = 1 OR n < (SELECT count(*) FROM ranked)))
SELECT chunk_idx, min(emp_no) AS lower_key, max(emp_no) AS upper_key, count(*) AS row_count
FROM starts JOIN ranked ON n BETWEEN first AND first + 999
GROUP BY chunk_idx
