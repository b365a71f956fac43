WITH later AS (SELECT *, changed_at::DATE AS day FROM employee_writes WHERE day >= '2025-03-15'),
rounds AS (
    SELECT row_number() OVER (ORDER BY day)::INT AS round_no, day AS change_date
    FROM (SELECT DISTINCT day FROM later)
    UNION ALL SELECT 0, NULL),
history AS (
    SELECT emp_no, day, change_id, op, written FROM later
    UNION ALL SELECT emp_no, NULL, NULL, 'insert', s FROM employees_src s),
sources AS (
    SELECT round_no, emp_no, written FROM rounds JOIN history ON day IS NULL OR day <= change_date
    QUALIFY op <> 'delete' AND row_number() OVER (
        PARTITION BY round_no, emp_no ORDER BY day DESC NULLS LAST, change_id DESC) = 1),
targets AS (
    SELECT round_no + 1 AS round_no, emp_no, written AS held FROM sources
    UNION ALL SELECT 0, emp_no, t FROM employees_tgt t),
pairs AS (SELECT * FROM sources FULL JOIN targets USING (round_no, emp_no))
SELECT round_no, change_date, count(written) FILTER (held IS NULL) AS inserts,
       count(written) FILTER (held IS NOT NULL AND held IS DISTINCT FROM written) AS updates,
       count(held) FILTER (written IS NULL) AS deletes, count(written) AS rows_after
FROM rounds LEFT JOIN pairs USING (round_no)
GROUP BY ALL
