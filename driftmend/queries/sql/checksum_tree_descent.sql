WITH RECURSIVE mismatching AS (
    SELECT depth, emp_no >> (64 - 8 * depth) AS node,
           count(*) FILTER (side = 'src') AS rowcnt_src,
           count(*) FILTER (side = 'tgt') AS rowcnt_tgt,
           sum(if(side = 'src', row_hash, 0))::DECIMAL(38, 0) AS sum_src,
           sum(if(side = 'tgt', row_hash, 0))::DECIMAL(38, 0) AS sum_tgt
    FROM (SELECT *, unnest(range(1, 8))::INT AS depth FROM employee_rows)
    GROUP BY ALL
    HAVING rowcnt_src <> rowcnt_tgt OR sum_src <> sum_tgt),
examined AS (
    SELECT * FROM mismatching WHERE depth = 1
    UNION ALL
    SELECT m.* FROM mismatching m JOIN examined e ON m.depth = e.depth + 1 AND m.node >> 8 = e.node)
SELECT * FROM examined
