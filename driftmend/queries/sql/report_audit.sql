SELECT run_id, report, line_no, 'unreadable' AS finding
FROM report_lines ANTI JOIN readable_lines USING (run_id, report, line_no)
UNION
SELECT run_id, report, line_no, 'repeated' FROM report_lines GROUP BY ALL HAVING count(*) > 1
UNION
SELECT run_id, report, line_no, 'gap'
FROM report_lines l
ANTI JOIN report_lines p ON (p.run_id, p.report, p.line_no + 1) = (l.run_id, l.report, l.line_no)
WHERE line_no > 1
UNION
SELECT run_id, 'chunk', line_no, 'no_rowlevel'
FROM chunk_lines ANTI JOIN diff_lists USING (run_id, chunk_idx) WHERE NOT is_match
UNION
SELECT run_id, 'rowlevel', line_no, 'no_chunk'
FROM diff_lists ANTI JOIN chunk_lines USING (run_id, chunk_idx)
UNION
SELECT run_id, 'rowlevel', line_no, 'empty_diff'
FROM diff_lists ANTI JOIN listings USING (run_id, line_no)
