SELECT dept_no, emp_no, posted_at, line_no, op, target_rows FROM payroll_pairs WHERE op IS NOT NULL
