WITH unmatched AS (
    SELECT * FROM employee_cells QUALIFY count(DISTINCT side) OVER (PARTITION BY emp_no) = 1)
SELECT s.emp_no AS source_emp_no, t.emp_no AS target_emp_no,
       min(column_name) FILTER (s.value IS DISTINCT FROM t.value) AS differing_column
FROM unmatched s JOIN unmatched t USING (column_name)
WHERE s.side = 'src' AND t.side = 'tgt'
GROUP BY ALL
HAVING count(*) FILTER (s.value IS DISTINCT FROM t.value) <= 1
   AND count(*) FILTER (s.value = t.value) >= 3
