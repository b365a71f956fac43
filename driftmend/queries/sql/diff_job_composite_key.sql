WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY emp_no, title, from_date) AS n FROM titles_src),
starts AS (
    SELECT n AS first FROM ranked
    WHERE n % 999 = 1 AND (n = 1 OR n < (SELECT count(*) FROM ranked))),
chunks AS (
    SELECT row_number() OVER (ORDER BY first, emp_no, title) AS chunk_idx, emp_no, title,
           min(from_date) FILTER (n = first) AS lower_date, max(from_date) AS upper_date
    FROM starts JOIN ranked ON n BETWEEN first AND first + 999
    GROUP BY first, emp_no, title),
texts AS (
    SELECT chunks.*,
           count(*) FILTER (side = 'src') AS rowcnt_src,
           count(*) FILTER (side = 'tgt') AS rowcnt_tgt,
           coalesce(string_agg(row_hash, ',' ORDER BY from_date) FILTER (side = 'src'), '') AS src,
           coalesce(string_agg(row_hash, ',' ORDER BY from_date) FILTER (side = 'tgt'), '') AS tgt
    FROM chunks JOIN title_rows USING (emp_no, title)
    WHERE from_date BETWEEN coalesce(lower_date, from_date) AND upper_date
    GROUP BY ALL)
SELECT * EXCLUDE (src, tgt), crc32(src) AS hash_src, crc32(tgt) AS hash_tgt,
       rowcnt_src = rowcnt_tgt AND hash_src = hash_tgt AS is_match
FROM texts
