WITH candidates AS (
    SELECT side, unnest([1, 2, 3, 4]) AS key_length FROM (SELECT unnest(['src', 'tgt']) AS side)),
grouped AS (
    SELECT side, key_length, count(*) AS size,
           [dept_no, emp_no::VARCHAR, posted_at::VARCHAR, line_no::VARCHAR][:key_length] AS value
    FROM payroll_rows JOIN candidates USING (side)
    GROUP BY ALL)
SELECT side, key_length, coalesce(sum(size), 0)::BIGINT AS row_count,
       coalesce(sum(size) FILTER (list_count(value) < key_length), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (list_count(value) = key_length) AS distinct_keys,
       count(*) FILTER (list_count(value) = key_length AND size > 1) AS repeated_keys,
       null_key_rows + repeated_keys = 0 AS is_key
FROM candidates LEFT JOIN grouped USING (side, key_length)
GROUP BY side, key_length
