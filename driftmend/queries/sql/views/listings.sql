-- Every entry of those lists.
SELECT * EXCLUDE (entry), entry->'$.allpkcolumnvalues[*]' AS key_values,
       entry->>'$.allpkcolumnvalues[*]' AS key_parts, array_to_string(key_parts, '|') AS key_text
FROM (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry,
           generate_subscripts(entries, 1) AS position
    FROM diff_lists)
