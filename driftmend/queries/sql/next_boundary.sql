WITH ranked AS (SELECT emp_no, row_number() OVER (ORDER BY emp_no) AS n FROM employees_src),
taken AS (
    SELECT request_id, lower_key, n,
           least(size, coalesce((SELECT count(*) FROM ranked) - n + 1, 0)) AS row_count
    FROM given_options ASOF LEFT JOIN ranked ON lower_key <= emp_no
    WHERE table_name = 'employees' AND lower_key IS NOT NULL)
SELECT request_id, lower_key, row_count, emp_no AS upper_key
FROM taken LEFT JOIN ranked ON ranked.n = taken.n + row_count - 1
