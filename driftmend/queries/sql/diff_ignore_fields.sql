WITH s AS (SELECT * EXCLUDE (first_name, last_name) FROM employees_src),
t AS (SELECT * EXCLUDE (first_name, last_name) FROM employees_tgt),
differing AS (
    SELECT *, 'insert' AS op FROM s ANTI JOIN t USING (emp_no)
    UNION ALL SELECT *, 'delete' FROM t ANTI JOIN s USING (emp_no)
    UNION ALL SELECT s.*, 'update' FROM s JOIN t USING (emp_no) WHERE s IS DISTINCT FROM t)
SELECT emp_no, op, crc32(row_text) AS row_hash
FROM (
    SELECT *, concat_ws('#', emp_no, birth_date, middle_name, gender, hire_date, notes) AS row_text
    FROM differing)
