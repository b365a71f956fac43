"""Join strategies for cases that Spark handles poorly: skewed keys and highly selective joins."""
