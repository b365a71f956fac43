SELECT src.*, 'inserted' AS action FROM employee_pairs WHERE op = 'insert'
UNION ALL
SELECT tgt.*, 'kept' FROM employee_pairs WHERE op = 'delete'
UNION ALL
SELECT merged.*, if(merged IS DISTINCT FROM tgt, 'updated', 'kept')
FROM (
    SELECT struct_update(src, notes := tgt.notes) AS merged, tgt
    FROM employee_pairs WHERE src.emp_no = tgt.emp_no)
