-- Both sides' payroll in the source's columns.
SELECT 'src' AS side, * FROM payroll_src
UNION ALL BY NAME
SELECT 'tgt' AS side, * EXCLUDE (loaded_at) FROM payroll_tgt
