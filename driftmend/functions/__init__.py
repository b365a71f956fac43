"""Native Spark column expressions for serialization, hashing, keys and parsing."""
