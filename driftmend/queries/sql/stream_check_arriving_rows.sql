SELECT dept_no, emp_no, posted_at, line_no, loaded_at,
       CASE WHEN dept_no IS NULL OR emp_no IS NULL OR posted_at IS NULL OR line_no IS NULL
                 THEN 'null_key'
            WHEN s.emp_no IS NULL THEN 'unknown_key'
            WHEN (s.pay_code, s.amount, s.hours_worked, s.approved, s.memo, s.receipt, s.labels,
                  s.bank) IS DISTINCT FROM
                 (t.pay_code, t.amount, t.hours_worked, t.approved, t.memo, t.receipt, t.labels,
                  t.bank) THEN 'changed' END AS verdict
FROM payroll_tgt t LEFT JOIN payroll_src s USING (dept_no, emp_no, posted_at, line_no)
WHERE verdict IS NOT NULL
