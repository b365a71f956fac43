SELECT table_name, side, count(*) AS chunks,
       if(min(size) < max(size), regr_intercept(ms, size), NULL) AS ms_per_chunk,
       if(min(size) < max(size), regr_slope(ms, size), NULL) AS ms_per_row,
       ms_per_chunk + 1000 * ms_per_row AS ms_at_1000
FROM (
    SELECT table_name, unnest(['src', 'tgt']) AS side, unnest([rowcnt_src, rowcnt_tgt]) AS size,
           unnest([ms_src, ms_tgt]) AS ms
    FROM chunk_lines)
GROUP BY table_name, side
