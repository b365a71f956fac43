WITH starts AS (
    SELECT request_id, size, split_part(lower_boundary, ',', 1) AS lower_title,
           as_date AS lower_date
    FROM given_options JOIN boundary_values USING (request_id)
    WHERE table_name = 'titles' AND key_sequence = '2,3' AND bound = 'lower' AND value_no = 2
      AND len(string_split(lower_boundary, ',')) = 2 AND as_date IS NOT NULL)
SELECT request_id, lower_title, lower_date, count(title) AS row_count, max(title) AS upper_title,
       arg_max(from_date, (title, from_date)) AS upper_date
FROM (
    FROM starts LEFT JOIN titles_src ON (title, from_date) >= (lower_title, lower_date)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY title, from_date) <= size)
GROUP BY request_id, lower_title, lower_date
