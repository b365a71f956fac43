SELECT title, count(*) FILTER (op IS DISTINCT FROM 'insert') AS rows_before,
       count(*) FILTER (op = 'delete') AS deleted, count(*) FILTER (op = 'insert') AS inserted,
       count(*) FILTER (op = 'update') AS updated,
       count(*) FILTER (op IS DISTINCT FROM 'delete') AS rows_after
FROM title_pairs
GROUP BY title
