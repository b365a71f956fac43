WITH ranked AS (
    SELECT (title, from_date, emp_no) AS key, row_number() OVER (ORDER BY key) AS rank,
           format('"{}","{}",{}', replace(replace(title, '\', '\\'), '"', '\"'), from_date, emp_no)
               AS boundary
    FROM titles_src)
SELECT (first.rank - 1) // 999 + 1 AS round_no, first.boundary AS lower_boundary,
       last.boundary AS upper_boundary, emp_no, title, from_date, op
FROM ranked first
JOIN ranked last ON last.rank = least(first.rank + 999, (SELECT count(*) FROM ranked))
JOIN title_pairs ON (title, from_date, emp_no) >= first.key AND (title, from_date, emp_no) <= last.key
WHERE first.rank % 999 = 1 AND (first.rank < last.rank OR first.rank = 1) AND op IS NOT NULL
