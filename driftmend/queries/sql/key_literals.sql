SELECT dept_no, emp_no, posted_at, line_no,
       format('ROW(''{}'',{},''{}'',{})', replace(replace(dept_no, '\', '\\'), '''', ''''''),
              emp_no, strftime(posted_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), line_no) AS key_literal
FROM payroll_pairs WHERE op = 'delete'
