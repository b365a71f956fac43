"""A fake MySQL-compatible server backed by in-process DuckDB.

Exercises the SQL statements and control flow, but not JDBC or the MySQL dialect itself.
"""

import re
import zlib

import duckdb

from driftmend.sources.jdbc import Database
from tests.support import create_arrow_table

SCHEMA = "name string, n bigint, value string"

# Translate MySQL identifier quoting, row literals and multi-table statements to DuckDB syntax.
DIALECT_REWRITES = {
    "`": '"',
    "\n": " ",
    r"\bROW\(": "(",
    r"(CREATE TABLE \S+) \(PRIMARY KEY \(.*?\)\)": r"\1 AS",
    r"DELETE t FROM (\S+) AS t JOIN (.*) USING \((.*)\)": (
        r"DELETE FROM \1 WHERE (\3) IN (SELECT (\3) FROM \2)"
    ),
    r"UPDATE (\S+) AS t JOIN (\S+) AS s USING \((.*?)\)(.*) SET ": (
        r"MERGE INTO \1 USING (FROM \2\4) AS s USING (\3) WHEN MATCHED THEN UPDATE SET "
    ),
    r'\bt\."': '"',
}


class FakeDatabase(Database):
    """In-memory database with one table, ``items``, that tracks the number of rows fetched."""

    def __init__(self, spark, rows):
        super().__init__(spark, "unused", max_connections=2)
        self.fetched = 0
        self.connection = duckdb.connect()
        self.connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        self.connection.from_arrow(create_arrow_table(SCHEMA, rows)).create("items")

    def run(self, sql):
        for pattern, replacement in DIALECT_REWRITES.items():
            sql = re.sub(pattern, replacement, sql)
        return self.connection.sql(sql)

    def query(self, sql, partitions=None):
        selects = [
            f"SELECT * FROM ({sql}) WHERE {predicate}"
            for predicate in partitions or ["TRUE"]
        ]
        rows = self.run(" UNION ALL ".join(selects)).to_arrow_table()
        self.fetched += len(rows)
        return self.spark.createDataFrame(rows)

    def append(self, rows, table):
        """Insert every row twice to simulate tasks that are retried after committing."""
        for _ in range(2):
            self.connection.from_arrow(rows.toArrow()).insert_into(table)

    def execute(self, *statements):
        for statement in statements:
            self.run(statement)
