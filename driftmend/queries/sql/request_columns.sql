WITH names AS (
    SELECT table_name AS name, list(column_name ORDER BY ordinal_position, column_name) AS names
    FROM catalog_columns WHERE table_schema = 'src' GROUP BY ALL),
keys AS (
    SELECT table_name AS name, list(column_name ORDER BY seq_in_index) AS pk
    FROM catalog_indexes WHERE table_schema = 'src' AND index_name = 'PRIMARY' GROUP BY ALL),
resolved AS (
    SELECT *, coalesce(
        [if(regexp_full_match(e, '\d+'), coalesce(try_cast(e AS BIGINT), 0), 0)
         FOR e IN string_split(key_sequence, ',')],
        generate_series(1, len(pk))) AS positions
    FROM (SELECT *, coalesce(table_name, source_table) AS name FROM given_options)
    LEFT JOIN names USING (name) LEFT JOIN keys USING (name)
    WHERE name IS NOT NULL)
SELECT request_id,
       CASE WHEN names IS NULL THEN 'unknown_table'
            WHEN pk IS NULL THEN 'no_primary_key'
            WHEN list_min(positions) < 1 OR list_max(positions) > len(pk)
              OR list_unique(positions) < len(positions) THEN 'bad_sequence'
            WHEN len(positions) > 4 THEN 'too_many_columns'
            ELSE 'ok' END AS status,
       if(status = 'ok', [pk[p] FOR p IN positions], NULL) AS working_key,
       if(status = 'ok', [n FOR n IN names IF NOT list_contains(ignored, n)], NULL)
           AS compared_columns
FROM resolved
