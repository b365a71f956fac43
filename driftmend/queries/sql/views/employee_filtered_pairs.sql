-- Every employee number, with whether each side has a row that passes the filter.
SELECT *,
       src.emp_no IS NOT NULL
           AND (src.hire_date >= '2005-01-01' OR src.middle_name IS NULL) IS TRUE AS in_src,
       tgt.emp_no IS NOT NULL
           AND (tgt.hire_date >= '2005-01-01' OR tgt.middle_name IS NULL) IS TRUE AS in_tgt
FROM employee_pairs
