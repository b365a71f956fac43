WITH base AS (SELECT * FROM catalog_columns WHERE table_type = 'BASE TABLE'),
found AS (
    SELECT table_schema, table_name, seq_in_index AS key_position, column_name, data_type,
           CASE WHEN data_type LIKE '%char%' THEN 'char' WHEN data_type LIKE '%int%' THEN 'int'
                WHEN data_type LIKE '%time%' THEN 'time' WHEN data_type LIKE '%date%' THEN 'date'
                ELSE 'unsupported' END AS key_class,
           nullif(key_class, 'unsupported') <> 'int' AS quoted
    FROM catalog_indexes JOIN base USING (table_schema, table_name, column_name)
    WHERE index_name = 'PRIMARY')
SELECT * FROM found
UNION ALL
SELECT DISTINCT table_schema, table_name, 0, NULL, NULL, 'none', NULL::BOOLEAN
FROM base ANTI JOIN found USING (table_schema, table_name)
