WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY emp_no, title, from_date) AS n FROM titles_src),
starts AS (
    SELECT n AS first, n // 999 + 1 AS round_no FROM ranked
    WHERE n % 999 = 1 AND (n = 1 OR n < (SELECT count(*) FROM ranked)))
SELECT row_number() OVER (ORDER BY round_no, emp_no, title) AS chunk_idx,
       round_no, emp_no, title, min(from_date) FILTER (n = first) AS lower_date,
       max(from_date) AS upper_date, count(*) AS row_count
FROM starts JOIN ranked ON n BETWEEN first AND first + 999
GROUP BY round_no, emp_no, title
