WITH coarse AS (
    SELECT side, dept_no, emp_no, date_trunc('second', posted_at) AS posted_second, line_no,
           posted_at, hours_worked,
           (pay_code, amount, approved, memo, receipt, labels, bank) AS rest
    FROM payroll_rows
    WHERE dept_no IS NOT NULL AND emp_no IS NOT NULL AND posted_at IS NOT NULL
      AND line_no IS NOT NULL)
SELECT dept_no, emp_no, posted_second, line_no,
       CASE WHEN count(DISTINCT s.posted_at) > 1 THEN 'ambiguous'
            WHEN count(t.side) = 0 THEN 'insert' WHEN count(s.side) = 0 THEN 'delete'
            WHEN bool_or(s.rest IS DISTINCT FROM t.rest
                         OR (s.hours_worked IS DISTINCT FROM t.hours_worked
                             AND (abs(s.hours_worked - t.hours_worked) <= 0.0001) IS NOT TRUE))
                 THEN 'update' END AS op
FROM (SELECT * FROM coarse WHERE side = 'src') s
FULL JOIN (SELECT * FROM coarse WHERE side = 'tgt') t
    USING (dept_no, emp_no, posted_second, line_no)
GROUP BY ALL
HAVING op IS NOT NULL
