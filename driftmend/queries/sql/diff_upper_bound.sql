SELECT dept_no, emp_no, posted_at, line_no, op
FROM payroll_pairs
WHERE op IS NOT NULL AND (dept_no, posted_at) <= ('d128', TIMESTAMP '2024-09-01')
