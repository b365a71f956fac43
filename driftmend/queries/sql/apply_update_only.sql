SELECT unnest(if(updated, src, tgt)), updated
FROM (
    SELECT src, tgt,
           src.emp_no IS NOT NULL
           AND (src.birth_date, src.middle_name, src.gender, src.hire_date, src.notes)
               IS DISTINCT FROM
               (tgt.birth_date, tgt.middle_name, tgt.gender, tgt.hire_date, tgt.notes) AS updated
    FROM employee_pairs WHERE tgt.emp_no IS NOT NULL)
