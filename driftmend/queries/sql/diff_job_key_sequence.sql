SELECT emp_no, title, from_date, op, row_hash
FROM title_pairs JOIN title_rows USING (emp_no, title, from_date)
WHERE courier_to_loader AND op IS NOT NULL AND side = if(op = 'delete', 'tgt', 'src')
