WITH ranked AS (
    SELECT *, count(*) FILTER (side = 'src') OVER (ORDER BY emp_no, title, from_date) AS n
    FROM title_rows)
SELECT greatest(n - 1, 0) // 1000 + 1 AS chunk_idx,
       count(*) FILTER (side = 'src') AS rowcnt_src, count(*) FILTER (side = 'tgt') AS rowcnt_tgt,
       sum(if(side = 'src', row_hash, 0))::BIGINT AS sum_src,
       sum(if(side = 'tgt', row_hash, 0))::BIGINT AS sum_tgt,
       bit_xor(if(side = 'src', row_hash, 0)) AS xor_src,
       bit_xor(if(side = 'tgt', row_hash, 0)) AS xor_tgt,
       rowcnt_src = rowcnt_tgt AND sum_src = sum_tgt AND xor_src = xor_tgt AS is_match
FROM ranked
GROUP BY chunk_idx
