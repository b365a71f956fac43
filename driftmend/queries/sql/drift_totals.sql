SELECT CASE grouping(dept_no, pay_month) WHEN 0 THEN 'month' WHEN 1 THEN 'department'
            ELSE 'total' END AS grain,
       dept_no, pay_month,
       count(*) FILTER (side = 'src') AS rows_src, count(*) FILTER (side = 'tgt') AS rows_tgt,
       coalesce(sum(amount) FILTER (side = 'src'), 0) AS amount_src,
       coalesce(sum(amount) FILTER (side = 'tgt'), 0) AS amount_tgt,
       rows_src = rows_tgt AND amount_src = amount_tgt AS is_match
FROM (SELECT *, date_trunc('month', posted_at)::DATE AS pay_month FROM payroll_rows)
GROUP BY ROLLUP (dept_no, pay_month)
