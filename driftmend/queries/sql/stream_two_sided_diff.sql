SELECT emp_no, title, from_date, op, to_date_src, to_date_tgt FROM title_pairs WHERE op IS NOT NULL
