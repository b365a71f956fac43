-- The distinct dump records, typed, with their status before repeated keys are looked for.
WITH split AS (
    SELECT DISTINCT dump_id, record_no, op,
           regexp_full_match(',' || record, '(,("([^"]|"")*"|[^",]*)){8}') AS sound,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
            FOR f IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS fields
    FROM staging_lines WHERE record_no <> 0),
typed AS (
    SELECT *, [CASE WHEN regexp_full_match(f, '\d{4}-\d\d-\d\d') AND f >= '0001'
                    THEN try_cast(f AS DATE) END FOR f IN fields] AS dates,
           CASE WHEN regexp_full_match(fields[1], '[+-]?\d+')
                THEN try_cast(fields[1] AS BIGINT) END AS emp_no
    FROM split)
SELECT dump_id, record_no, op,
       CASE WHEN NOT sound THEN 'malformed'
            WHEN emp_no IS NULL THEN 'bad_key'
            WHEN (fields[2] IS NOT NULL AND dates[2] IS NULL)
              OR (fields[7] IS NOT NULL AND dates[7] IS NULL) THEN 'bad_date'
            ELSE 'loaded' END AS status,
       struct_pack(emp_no, birth_date := dates[2], first_name := fields[3],
                   middle_name := fields[4], last_name := fields[5], gender := fields[6],
                   hire_date := dates[7], notes := fields[8]) AS employee
FROM typed
