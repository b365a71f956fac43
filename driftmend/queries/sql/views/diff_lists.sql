-- The three lists of every readable row-level line.
SELECT run_id, line_no, doc->>'tablesrc' AS table_name, (doc->>'chunkidx')::BIGINT AS chunk_idx,
       unnest(['delete', 'insert', 'update']) AS op,
       unnest([doc->'$.diff.delete[*]', doc->'$.diff.insert[*]', doc->'$.diff.update[*]'])
           AS entries
FROM readable_lines
WHERE report = 'rowlevel'
