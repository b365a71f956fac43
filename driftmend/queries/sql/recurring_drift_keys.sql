SELECT table_name, key_text, count(DISTINCT run_id) AS runs, min(run_id) AS first_run,
       max(run_id) AS last_run, list(DISTINCT op ORDER BY op) AS ops
FROM listings
GROUP BY ALL
HAVING runs >= 2
