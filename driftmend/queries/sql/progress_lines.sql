WITH quoted AS (
    SELECT *, [
        array_to_string([
            if(json_type(v) = 'VARCHAR',
               '"' || replace(replace(v->>'$', '\', '\\'), '"', '\"') || '"', v->>'$')
            FOR v IN boundary], ',')
        FOR boundary IN [lower_values, upper_values]] AS ends
    FROM chunk_lines)
SELECT run_id, line_no,
       printf('[%-5s] [%5d] -l %s -u %s [RowcntSrc: %d, RowcntTgt: %d]', is_match::VARCHAR,
              chunk_idx, ends[1], ends[2], rowcnt_src, rowcnt_tgt) AS progress_line
FROM quoted
