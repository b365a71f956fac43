SELECT emp_no, title, from_date,
       CASE op WHEN 'insert' THEN 'delete' WHEN 'delete' THEN 'insert' ELSE op END AS undo_op,
       to_date_tgt AS old_to_date
FROM title_pairs WHERE op IS NOT NULL
