"""Range partitioning of tables by key: running totals, chunk plans and range lookups."""
