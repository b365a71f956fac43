-- Both sides' titles with their CRC.
SELECT *, crc32(row_text) AS row_hash
FROM (
    SELECT *, concat_ws('#', emp_no, title, from_date, to_date) AS row_text
    FROM (SELECT 'src' AS side, * FROM titles_src UNION ALL SELECT 'tgt', * FROM titles_tgt))
