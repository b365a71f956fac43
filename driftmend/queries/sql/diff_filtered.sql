SELECT emp_no, CASE WHEN NOT in_tgt THEN 'insert' WHEN NOT in_src THEN 'delete' ELSE op END AS op,
       in_src <> in_tgt AND op = 'update' AS hidden_by_filter
FROM employee_filtered_pairs
WHERE (in_src OR in_tgt) AND op IS NOT NULL
