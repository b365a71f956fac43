SELECT emp_no, lower(rtrim(title, ' ')) AS folded_title, from_date,
       CASE WHEN count(*) > count(DISTINCT side) THEN 'ambiguous'
            WHEN max(side) = 'src' THEN 'insert' WHEN min(side) = 'tgt' THEN 'delete'
            WHEN count(DISTINCT [to_date]) > 1 THEN 'update' END AS op
FROM title_rows
GROUP BY emp_no, folded_title, from_date
HAVING op IS NOT NULL
