WITH s AS (SELECT * FROM catalog_columns WHERE table_schema = 'src'),
t AS (SELECT * FROM catalog_columns WHERE table_schema = 'tgt')
SELECT table_name, column_name, 'type' AS kind, s.data_type AS source_value,
       t.data_type AS target_value
FROM s JOIN t USING (table_name, column_name) WHERE s.data_type <> t.data_type
UNION
SELECT table_name, column_name, 'position', s.ordinal_position::VARCHAR, t.ordinal_position::VARCHAR
FROM s JOIN t USING (table_name, column_name) WHERE s.ordinal_position <> t.ordinal_position
UNION
SELECT table_name, column_name, 'column_missing', data_type, NULL
FROM s SEMI JOIN t USING (table_name) ANTI JOIN t other USING (table_name, column_name)
UNION
SELECT table_name, column_name, 'column_extra', NULL, data_type
FROM t SEMI JOIN s USING (table_name) ANTI JOIN s other USING (table_name, column_name)
UNION
SELECT table_name, '', 'table_missing', NULL, NULL FROM s ANTI JOIN t USING (table_name)
UNION
SELECT table_name, '', 'table_extra', NULL, NULL FROM t ANTI JOIN s USING (table_name)
