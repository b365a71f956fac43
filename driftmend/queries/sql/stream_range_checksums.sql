SELECT title, year(from_date)::INT AS from_year,
       count(*) FILTER (side = 'src') AS rowcnt_src, count(*) FILTER (side = 'tgt') AS rowcnt_tgt,
       sum(if(side = 'src', row_hash, 0))::BIGINT AS sum_src,
       sum(if(side = 'tgt', row_hash, 0))::BIGINT AS sum_tgt,
       rowcnt_src = rowcnt_tgt AND sum_src = sum_tgt AS is_match
FROM title_rows
GROUP BY title, from_year
