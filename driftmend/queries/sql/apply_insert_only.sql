SELECT *, false AS inserted FROM titles_tgt
UNION ALL
SELECT *, true FROM titles_src ANTI JOIN titles_tgt USING (emp_no, title, from_date)
