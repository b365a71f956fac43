WITH sequences AS (
    SELECT [i + 1 FOR i IN range(4) IF (mask >> i) & 1 = 1] AS positions
    FROM range(1, 15) masks(mask)),
grouped AS (
    SELECT positions, count(*) AS size FROM sequences, payroll_src
    GROUP BY positions, list_select(
        [dept_no, emp_no::VARCHAR, posted_at::VARCHAR, line_no::VARCHAR], positions))
SELECT array_to_string(positions, ',') AS key_sequence, count(size) AS group_count,
       coalesce(max(size), 0) AS max_group_count, 1000 > max_group_count AS allowed,
       greatest(max_group_count + 1, 2) AS min_chunk_size
FROM sequences LEFT JOIN grouped USING (positions)
GROUP BY positions
