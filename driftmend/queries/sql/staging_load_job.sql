WITH judged AS (
    SELECT * REPLACE (
        if(status = 'loaded'
           AND record_no > min(record_no) OVER (PARTITION BY dump_id, status, employee.emp_no),
           'duplicate_key', status) AS status)
    FROM dump_records)
SELECT dump_id, record_no, op, status, unnest(CASE WHEN status = 'loaded' THEN employee END)
FROM judged
