"""Predefined reconciliation queries over a staff database and its drifted copy.

Every query takes ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` per
table, and returns a DataFrame. Queries that write output use a new directory under
``spark.checkpoint.dir``. ``sql`` defines the expected results in plain SQL.
"""
