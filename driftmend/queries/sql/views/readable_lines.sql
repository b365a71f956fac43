-- The distinct report lines that are whole JSON objects.
SELECT DISTINCT run_id, report, line_no, try_cast(line AS JSON) AS doc
FROM report_lines
WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
