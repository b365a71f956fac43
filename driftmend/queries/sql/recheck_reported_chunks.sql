WITH ranges AS (
    SELECT run_id, line_no, try_cast(lower_text AS BIGINT) AS lower_key,
           try_cast(upper_text AS BIGINT) AS upper_key
    FROM chunk_lines WHERE table_name = 'employees' AND NOT is_match)
SELECT ranges.*, count(src.emp_no) AS rowcnt_src, count(tgt.emp_no) AS rowcnt_tgt,
       count(op) AS differing_keys
FROM ranges LEFT JOIN employee_pairs ON emp_no BETWEEN lower_key AND upper_key
GROUP BY ALL
