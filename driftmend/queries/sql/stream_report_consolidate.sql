SELECT table_name, key_text, run_id, op
FROM listings
QUALIFY row_number() OVER (PARTITION BY table_name, key_text ORDER BY run_id DESC, op) = 1
