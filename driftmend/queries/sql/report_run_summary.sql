SELECT run_id, table_name, count(*) AS chunks, count(*) FILTER (NOT is_match) AS mismatches,
       sum(rowcnt_src)::BIGINT AS rows_src, sum(rowcnt_tgt)::BIGINT AS rows_tgt,
       sum(ms_src)::BIGINT AS elapsed_ms_src, sum(ms_tgt)::BIGINT AS elapsed_ms_tgt,
       min(compared_at) AS started_at, max(compared_at) AS last_at,
       arg_max(upper_text, line_no) AS resume_boundary
FROM chunk_lines
GROUP BY ALL
