SELECT dept_no, emp_no, posted_at, line_no, pay_code, amount, hours_worked, approved, memo,
       receipt, labels, bank, loaded_at
FROM payroll_tgt LEFT JOIN payroll_pairs USING (dept_no, emp_no, posted_at, line_no)
WHERE op IS DISTINCT FROM 'delete'
