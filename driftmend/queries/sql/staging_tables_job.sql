SELECT DISTINCT op, titles_src.*
FROM listings JOIN titles_src ON key_parts = [emp_no::VARCHAR, title, from_date::VARCHAR]
WHERE table_name = 'titles' AND op <> 'delete'
