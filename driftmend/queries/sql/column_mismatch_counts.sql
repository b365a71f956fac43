WITH names AS (
    SELECT unnest(['pay_code', 'amount', 'hours_worked', 'approved', 'memo', 'receipt', 'labels',
                   'bank']) AS column_name,
           unnest(range(1, 9)) AS i),
pairs AS (
    SELECT [s.pay_code IS DISTINCT FROM t.pay_code, s.amount IS DISTINCT FROM t.amount,
            s.hours_worked IS DISTINCT FROM t.hours_worked, s.approved IS DISTINCT FROM t.approved,
            s.memo IS DISTINCT FROM t.memo, s.receipt IS DISTINCT FROM t.receipt,
            s.labels IS DISTINCT FROM t.labels, s.bank IS DISTINCT FROM t.bank] AS differs,
           [s.pay_code IS NULL OR t.pay_code IS NULL, s.amount IS NULL OR t.amount IS NULL,
            s.hours_worked IS NULL OR t.hours_worked IS NULL,
            s.approved IS NULL OR t.approved IS NULL, s.memo IS NULL OR t.memo IS NULL,
            s.receipt IS NULL OR t.receipt IS NULL, s.labels IS NULL OR t.labels IS NULL,
            s.bank IS NULL OR t.bank IS NULL] AS has_null
    FROM payroll_src s JOIN payroll_tgt t USING (dept_no, emp_no, posted_at, line_no))
SELECT column_name, count(differs) AS mismatches, count(*) FILTER (has_null[i]) AS null_mismatches,
       count(*) FILTER (list_sum(differs::INT[]) = 1) AS sole_mismatches
FROM names LEFT JOIN pairs ON differs[i]
GROUP BY column_name
