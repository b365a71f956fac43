WITH decided AS (
    SELECT try_cast(key_parts[1] AS BIGINT) AS emp_no, run_id, op
    FROM listings WHERE table_name = 'employees'
    QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY run_id DESC, op) = 1)
SELECT emp_no, run_id, d.op,
       CASE WHEN d.op <> 'delete' AND src.emp_no IS NULL THEN 'no_source_row'
            WHEN d.op <> 'insert' AND tgt.emp_no IS NULL THEN 'no_target_row'
            WHEN d.op = 'insert' AND tgt.emp_no IS NOT NULL THEN 'key_exists'
            ELSE 'applied' END AS outcome,
       if(outcome = 'applied', d.op = 'delete' AND src.emp_no IS NOT NULL, p.op IS NOT NULL)
           AS still_differs
FROM decided d LEFT JOIN employee_pairs p USING (emp_no)
