SELECT emp_no, title, from_date, op
FROM title_pairs
WHERE op IS NOT NULL AND (title, from_date) >= ('Courier', DATE '1999-12-31')
