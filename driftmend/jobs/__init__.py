"""End-to-end jobs that validate input, run operators, write an output directory and verify it."""
