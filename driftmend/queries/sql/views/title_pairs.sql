-- Every title key with both sides' to_date and its op; null where they agree.
SELECT emp_no, title, from_date, s.to_date AS to_date_src, t.to_date AS to_date_tgt,
       CASE WHEN t.emp_no IS NULL THEN 'insert'
            WHEN s.emp_no IS NULL THEN 'delete'
            WHEN s.to_date IS DISTINCT FROM t.to_date THEN 'update' END AS op,
       (title > 'Courier' OR title = 'Courier' AND from_date >= '2024-01-01')
           AND (title < 'Loader' OR title = 'Loader' AND from_date <= '2023-01-01')
           AS courier_to_loader
FROM titles_src s FULL JOIN titles_tgt t USING (emp_no, title, from_date)
