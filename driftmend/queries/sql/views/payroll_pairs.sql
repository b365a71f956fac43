-- Every whole payroll key with each side's row count and its op; null where they agree.
SELECT dept_no, emp_no, posted_at, line_no,
       count(*) FILTER (side = 'src') AS source_rows,
       count(*) FILTER (side = 'tgt') AS target_rows,
       CASE WHEN target_rows = 0 THEN 'insert'
            WHEN source_rows = 0 THEN 'delete'
            WHEN count(DISTINCT (pay_code, amount, hours_worked, approved, memo, receipt, labels,
                                 bank)) > 1 THEN 'update' END AS op
FROM payroll_rows
WHERE dept_no IS NOT NULL AND emp_no IS NOT NULL AND posted_at IS NOT NULL AND line_no IS NOT NULL
GROUP BY dept_no, emp_no, posted_at, line_no
