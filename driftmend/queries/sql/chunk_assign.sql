SELECT dept_no, emp_no, posted_at, line_no,
       greatest(sum(source_rows) OVER by_key - 1, 0)::BIGINT // 1000 + 1 AS chunk_idx, target_rows
FROM payroll_pairs
WINDOW by_key AS (ORDER BY dept_no, emp_no, posted_at, line_no)
QUALIFY target_rows > 0
