SELECT table_name, list(column_name ORDER BY ordinal_position, column_name) AS column_names,
       (SELECT list(i.column_name ORDER BY seq_in_index) FROM catalog_indexes i
        WHERE i.table_schema = 'src' AND i.table_name = c.table_name AND index_name = 'PRIMARY')
           AS primary_key
FROM catalog_columns c WHERE table_schema = 'src'
GROUP BY table_name
