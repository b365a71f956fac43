WITH sizes AS (
    SELECT title, count(*) FILTER (side = 'tgt') AS rows_before,
           count(*) FILTER (side = 'src') AS rows_after,
           coalesce(sum(row_hash) FILTER (side = 'src'), 0)::DECIMAL(38, 0) AS hash_sum_after
    FROM title_rows GROUP BY title)
SELECT title,
       CASE WHEN rows_before = 0 THEN 'added'
            WHEN rows_after = 0 THEN 'dropped'
            WHEN title IN (SELECT title FROM title_pairs WHERE op IS NOT NULL) THEN 'rewritten'
            ELSE 'kept' END AS action,
       rows_before, rows_after, hash_sum_after
FROM sizes
