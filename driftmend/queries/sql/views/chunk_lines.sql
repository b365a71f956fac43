-- The fields of the readable chunk lines; boundaries are lists of JSON values.
SELECT run_id, line_no, doc->>'tablesrc' AS table_name, (doc->>'chunkidx')::BIGINT AS chunk_idx,
       (doc->>'match')::BOOLEAN AS is_match,
       (doc->>'rowcntsrc')::BIGINT AS rowcnt_src, (doc->>'rowcnttgt')::BIGINT AS rowcnt_tgt,
       (doc->>'elapsedmssrc')::BIGINT AS ms_src, (doc->>'elapsedmstgt')::BIGINT AS ms_tgt,
       make_timestamp(epoch_us((doc->>'timestampsrc')::TIMESTAMPTZ)) AS compared_at,
       doc->'$.lowerboundary[*]' AS lower_values,
       list_append(lower_values[:-2], doc->'lastpkfieldupperboundary') AS upper_values,
       array_to_string([v->>'$' FOR v IN lower_values], ',') AS lower_text,
       array_to_string([v->>'$' FOR v IN upper_values], ',') AS upper_text
FROM readable_lines
WHERE report = 'chunk'
