SELECT unnest(if(action IN ('inserted', 'updated'), src, tgt)), action
FROM (
    SELECT src, tgt,
           CASE WHEN op = 'insert' THEN if(in_src, 'inserted', NULL)
                WHEN in_src AND NOT in_tgt THEN 'conflict'
                WHEN in_tgt AND NOT in_src THEN NULL
                WHEN in_src AND op = 'update' THEN 'updated'
                ELSE 'kept' END AS action
    FROM employee_filtered_pairs)
WHERE action IS NOT NULL
