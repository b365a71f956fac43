WITH placed AS (
    SELECT *, count(*) FILTER (in_src) OVER (ORDER BY emp_no, title, from_date) AS up_to,
           count(*) FILTER (in_src) OVER () AS total,
           max(from_date) FILTER (in_src) OVER (PARTITION BY emp_no, title) AS group_end
    FROM (SELECT *, op IS DISTINCT FROM 'delete' AS in_src FROM title_pairs))
SELECT emp_no, title, from_date,
       CASE WHEN up_to = 0 THEN 'before_first' WHEN up_to = total THEN 'after_last'
            WHEN group_end IS NULL THEN 'unknown_prefix'
            WHEN from_date > group_end THEN 'after_group_end' END AS reason
FROM placed WHERE NOT in_src AND reason IS NOT NULL
