-- Both sides' employees, with the text that is hashed and its CRC.
SELECT *, crc32(row_text) AS row_hash
FROM (
    SELECT *, concat_ws('#', emp_no, birth_date, first_name, middle_name, last_name, gender,
                        hire_date, notes) AS row_text
    FROM (SELECT 'src' AS side, * FROM employees_src UNION ALL SELECT 'tgt', * FROM employees_tgt))
