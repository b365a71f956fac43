SELECT dept_no, emp_no, posted_at, line_no, count(*) AS copies,
       count(DISTINCT (pay_code, amount, hours_worked, approved, memo, receipt, labels, bank))
           AS versions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM payroll_tgt
WHERE dept_no IS NOT NULL AND emp_no IS NOT NULL AND posted_at IS NOT NULL AND line_no IS NOT NULL
GROUP BY ALL
HAVING copies > 1
