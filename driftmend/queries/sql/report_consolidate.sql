SELECT run_id, table_name, op, key_text, count(*) AS listings, min(chunk_idx) AS first_chunk
FROM listings
GROUP BY ALL
