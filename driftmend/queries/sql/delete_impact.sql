SELECT emp_no,
       (SELECT count(*) FROM titles_tgt r WHERE r.emp_no = e.emp_no) AS title_rows,
       (SELECT count(*) FROM payroll_tgt r WHERE r.emp_no = e.emp_no) AS payroll_rows,
       (SELECT count(*) FROM titles_src r WHERE r.emp_no = e.emp_no)
           + (SELECT count(*) FROM payroll_src r WHERE r.emp_no = e.emp_no) AS orphans_after_sync
FROM employees_tgt e ANTI JOIN employees_src USING (emp_no)
