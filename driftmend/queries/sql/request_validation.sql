SELECT request_id,
       CASE WHEN len(string_split(lower_boundary, ',')) <> len(string_split(upper_boundary, ','))
                 THEN 'bounds_length'
            WHEN len(string_split(lower_boundary, ',')) <> len(string_split(key_sequence, ','))
                 THEN 'lower_length'
            WHEN len(string_split(upper_boundary, ',')) <> len(string_split(key_sequence, ','))
                 THEN 'upper_length'
            WHEN coalesce(table_name, source_table, target_table) IS NULL THEN 'table_missing'
            WHEN source_table IS NULL AND target_table IS NULL THEN 'ok'
            WHEN table_name IS NULL AND source_table || target_table IS NOT NULL THEN 'ok'
            ELSE 'table_conflict' END AS status,
       if(status = 'ok', coalesce(table_name, source_table), NULL) AS source_name,
       if(status = 'ok', coalesce(table_name, target_table), NULL) AS target_name,
       if(status = 'ok', size, NULL) AS effective_chunk_size
FROM given_options
