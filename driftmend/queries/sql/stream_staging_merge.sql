WITH winners AS (
    SELECT employee.*, dump_id FROM dump_records WHERE status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY employee.emp_no ORDER BY dump_id DESC, record_no) = 1)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM employees_tgt ANTI JOIN winners USING (emp_no)
