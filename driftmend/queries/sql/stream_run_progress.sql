SELECT run_id, count(*) AS chunks_seen, count(*) FILTER (NOT is_match) AS mismatches,
       max(line_no) AS highest_line, count(*) FILTER (line_no = n) AS complete_through
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, line_no > 0 ORDER BY line_no) AS n
    FROM chunk_lines)
GROUP BY run_id
