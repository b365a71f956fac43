WITH sets AS (
    SELECT mask, [i + 1 FOR i IN range(6) IF (mask >> i) & 1 = 1] AS positions
    FROM range(1, 64) masks(mask)),
cells AS (
    SELECT [dept_no, emp_no::VARCHAR, posted_at::VARCHAR, line_no::VARCHAR, pay_code,
            amount::VARCHAR] AS cells
    FROM payroll_src),
unique_sets AS (
    SELECT mask, positions,
           coalesce(bool_or(list_count(list_select(cells, positions)) < len(positions)), false)
               AS has_nulls
    FROM sets LEFT JOIN cells ON true
    GROUP BY mask, positions
    HAVING count(DISTINCT list_select(cells, positions)) = count(cells))
SELECT array_to_string(list_select(
           ['dept_no', 'emp_no', 'posted_at', 'line_no', 'pay_code', 'amount'], positions), ',')
           AS key_columns,
       len(positions)::INT AS column_count, has_nulls
FROM unique_sets u
WHERE NOT EXISTS (SELECT 1 FROM unique_sets s WHERE s.mask <> u.mask AND s.mask & u.mask = s.mask)
