WITH sizes AS (SELECT unnest([100, 1000, 10000]) AS chunk_size),
ranked AS (SELECT *, count(src.emp_no) OVER (ORDER BY emp_no) AS n FROM employee_pairs),
chunks AS (
    SELECT chunk_size, count(op) > 0 AS mismatches, count(src.emp_no) + count(tgt.emp_no) AS size
    FROM ranked, sizes
    GROUP BY chunk_size, greatest(n - 1, 0) // chunk_size)
SELECT chunk_size, count(size) AS chunks, count(*) FILTER (mismatches) AS mismatching_chunks,
       sum(if(mismatches, size, 0))::BIGINT AS rows_to_reread
FROM sizes LEFT JOIN chunks USING (chunk_size)
GROUP BY chunk_size
