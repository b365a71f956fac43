SELECT side, emp_no, title, from_date, row_hash
FROM title_rows
WHERE title = 'Dispatcher' AND from_date BETWEEN '1968-01-01' AND '2015-01-01'
