SELECT written.*, change_id AS last_change_id FROM last_writes WHERE op <> 'delete'
UNION ALL
SELECT *, NULL FROM employees_tgt ANTI JOIN last_writes USING (emp_no)
