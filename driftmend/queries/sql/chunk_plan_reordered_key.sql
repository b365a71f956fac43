WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY line_no, dept_no, emp_no, posted_at) AS n
    FROM payroll_src),
starts AS (
    SELECT n AS first, n // 999 + 1 AS round_no FROM ranked
    WHERE n % 999 = 1 AND (n = 1 OR n < (SELECT count(*) FROM ranked)))
SELECT row_number() OVER (ORDER BY round_no, line_no, dept_no, emp_no) AS chunk_idx,
       round_no, line_no, dept_no, emp_no, min(posted_at) FILTER (n = first) AS lower_time,
       max(posted_at) AS upper_time, count(*) AS row_count
FROM starts JOIN ranked ON n BETWEEN first AND first + 999
GROUP BY round_no, line_no, dept_no, emp_no
