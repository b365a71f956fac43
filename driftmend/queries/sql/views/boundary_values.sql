-- Every value of a requested boundary, read as an integer, a time and a date.
WITH pieces AS (
    SELECT request_id, bound, generate_subscripts(parts, 1)::INT AS value_no,
           unnest(parts) AS raw_value
    FROM (
        SELECT request_id, unnest(['lower', 'upper']) AS bound,
               string_split(unnest([lower_boundary, upper_boundary]), ',') AS parts
        FROM given_options)),
fields AS (
    SELECT *, unnest(regexp_extract(
        raw_value,
        '^(\d{4}-\d\d-\d\d)(?:([ T])(\d\d:\d\d:\d\d)(\.\d{1,9})?)?(.*)$',
        ['day', 'mark', 'clock', 'fraction', 'suffix']))
    FROM pieces),
times AS (
    SELECT *, regexp_replace(suffix, '\D', '', 'g') AS digits,
           CASE WHEN day >= '0001' AND clock < '24' AND digits[:2] < '24' AND digits[3:] < '60'
                 AND regexp_full_match(mark || suffix, '| |TZ|T[+-]\d\d:\d\d|  [+-]\d{4} [A-Z]{3}')
                THEN try_cast(trim(day || ' ' || clock) || fraction[:7] AS TIMESTAMP) END AS written
    FROM fields)
SELECT request_id, bound, value_no, raw_value,
       if(regexp_full_match(raw_value, '[+-]?\d+'), try_cast(raw_value AS BIGINT), NULL) AS as_int,
       written - to_minutes(if(suffix LIKE '%-%', -1, 1) * coalesce(
           try_cast(digits[:2] AS INT) * 60 + try_cast(digits[3:4] AS INT), 0)) AS as_time,
       written::DATE AS as_date
FROM times
