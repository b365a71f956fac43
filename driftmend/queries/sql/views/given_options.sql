-- The requests with null for what is not given, and their boundaries as integers.
SELECT *,
       CASE WHEN regexp_full_match(lower_boundary, '[+-]?\d+')
            THEN try_cast(lower_boundary AS BIGINT) END AS lower_key,
       CASE WHEN regexp_full_match(upper_boundary, '[+-]?\d+')
            THEN try_cast(upper_boundary AS BIGINT) END AS upper_key,
       coalesce(string_split(ignore_fields, ','), []) AS ignored
FROM (
    SELECT request_id, greatest(coalesce(chunk_size, 1000), 2) AS size,
           nullif(COLUMNS('table|boundary|sequence|fields'), '')
    FROM diff_requests)
