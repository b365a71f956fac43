SELECT dept_no, count(*) FILTER (op = 'delete') AS deleted_keys,
       count(*) FILTER (op = 'insert') AS inserted_keys,
       count(*) FILTER (op = 'update') AS updated_keys,
       sum(if(source_rows > 0 AND target_rows > 0, target_rows - 1, 0))::BIGINT AS surplus_rows,
       sum(source_rows)::BIGINT AS rows_after,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount_after
FROM payroll_pairs LEFT JOIN payroll_src USING (dept_no, emp_no, posted_at, line_no)
GROUP BY dept_no
