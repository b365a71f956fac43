SELECT dept_no, emp_no, posted_at, line_no, crc32(row_text) AS row_hash
FROM (
    SELECT *, concat_ws(
        '#', dept_no, emp_no, strftime(posted_at, '%Y-%m-%d %H:%M:%S.%f'), line_no,
        pay_code, amount,
        CASE WHEN abs(hours_worked) < 0.00005 THEN 0
             WHEN abs(hours_worked) < 1e14 THEN hours_worked::VARCHAR::DECIMAL(19, 4) END,
        approved::INT, memo, hex(receipt),
        CASE WHEN labels IS NOT NULL THEN concat('[', array_to_string(labels, ','), ']') END,
        bank.branch, bank.account) AS row_text
    FROM payroll_src)
