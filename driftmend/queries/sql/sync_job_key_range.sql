SELECT emp_no, title, from_date, to_date_tgt AS to_date, 'kept' AS action
FROM title_pairs WHERE NOT courier_to_loader AND op IS DISTINCT FROM 'insert'
UNION ALL
SELECT emp_no, title, from_date, to_date_src,
       CASE op WHEN 'insert' THEN 'inserted' WHEN 'update' THEN 'updated' ELSE 'kept' END
FROM title_pairs WHERE courier_to_loader AND op IS DISTINCT FROM 'delete'
