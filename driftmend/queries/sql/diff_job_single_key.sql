SELECT * EXCLUDE (text_src, text_tgt), crc32(text_src) AS hash_src, crc32(text_tgt) AS hash_tgt,
       rowcnt_src = rowcnt_tgt AND hash_src = hash_tgt AS is_match
FROM (
    SELECT chunk_idx, lower_key, upper_key,
           count(*) FILTER (side = 'src') AS rowcnt_src,
           count(*) FILTER (side = 'tgt') AS rowcnt_tgt,
           concat(string_agg(row_hash, ',' ORDER BY emp_no) FILTER (side = 'src')) AS text_src,
           concat(string_agg(row_hash, ',' ORDER BY emp_no) FILTER (side = 'tgt')) AS text_tgt
    FROM employee_chunks JOIN employee_rows ON emp_no BETWEEN lower_key AND upper_key
    GROUP BY ALL)
