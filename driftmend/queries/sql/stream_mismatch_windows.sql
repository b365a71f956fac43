SELECT table_name, date_trunc('hour', compared_at) AS hour_start, count(*) AS chunks,
       count(*) FILTER (NOT is_match) AS mismatches, sum(rowcnt_src)::BIGINT AS rows_src,
       mismatches / chunks AS mismatch_rate
FROM chunk_lines
GROUP BY table_name, hour_start
