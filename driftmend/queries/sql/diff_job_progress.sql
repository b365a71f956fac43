WITH ranked AS (
    SELECT (dept_no, emp_no, posted_at, line_no) AS key, row_number() OVER (ORDER BY key) AS rank,
           concat_ws(',', dept_no, emp_no, strftime(posted_at, '%Y-%m-%d %H:%M:%S.%f'), line_no)
               AS boundary
    FROM payroll_src),
rounds AS (
    SELECT (first.rank - 1) // 999 + 1 AS round_no, first, last
    FROM ranked first JOIN ranked last ON last.rank = least(first.rank + 999, (SELECT count(*) FROM ranked))
    WHERE first.rank % 999 = 1 AND (first.rank < last.rank OR first.rank = 1))
SELECT round_no, first.boundary AS lower_boundary, last.boundary AS upper_boundary,
       sum(source_rows)::BIGINT AS rowcnt_src, sum(target_rows)::BIGINT AS rowcnt_tgt,
       bool_and(op IS NULL AND source_rows = target_rows) AS is_match,
       (round_no - 1) // (SELECT (count(*) + 3) // 4 FROM rounds) + 1 AS publication_no
FROM rounds JOIN payroll_pairs
    ON (dept_no, emp_no, posted_at, line_no) >= first.key
    AND (dept_no, emp_no, posted_at, line_no) <= last.key
GROUP BY round_no, lower_boundary, upper_boundary
