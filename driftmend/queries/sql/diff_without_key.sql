SELECT * EXCLUDE (side), count(*) FILTER (side = 'src') AS source_rows,
       count(*) FILTER (side = 'tgt') AS target_rows
FROM payroll_rows
GROUP BY ALL
HAVING source_rows <> target_rows
