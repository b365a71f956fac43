SELECT run_id, min(line_no) AS first_line, max(line_no) AS last_line,
       arg_min(lower_text, line_no) AS lower_boundary,
       arg_max(upper_text, line_no) AS upper_boundary, sum(rowcnt_src)::BIGINT AS rows_src
FROM (
    SELECT *, line_no - row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS stretch
    FROM chunk_lines WHERE NOT is_match)
GROUP BY run_id, stretch
