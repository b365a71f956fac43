"""Read a table from a MySQL-compatible server in parallel, partitioned by key range.

Each range is a SQL predicate on the full key in the server's sort order. This allows index range
scans and spreads the rows over many ranges even if the leading key column is heavily skewed.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from driftmend.errors import SchemaError
from driftmend.frames import create_literal_df, union_by_name
from driftmend.functions.literals import key_texts
from driftmend.functions.parsing import format_boundary_value
from driftmend.sources.jdbc import Database, format_column_list, quote_name, quote_value
from driftmend.sources.workspace import materialize
from driftmend.spec import CompareSpec

# Maximum ranges per SQL statement. Tables with more ranges are queried in batches.
RANGES_PER_STATEMENT = 128

# Rows per range in a full table scan.
SCAN_RANGE_ROWS = 500_000


@dataclass(frozen=True)
class LiveTable:
    """A table in a live database, accessed over JDBC."""

    database: Database
    name: str

    @cached_property
    def layout(self) -> DataFrame:
        """An empty DataFrame with the table's schema."""
        return self.rows(["FALSE"])

    def rows(self, ranges: Sequence[str]) -> DataFrame:
        """Read the rows that match any of the range predicates."""
        return self.database.query(f"SELECT * FROM {quote_name(self.name)}", ranges)

    def scan(self, keys: Sequence[str]) -> DataFrame:
        """Read all rows, including those with a null key column."""
        has_key = " AND ".join(f"{quote_name(key)} IS NOT NULL" for key in keys)
        spec = CompareSpec(keys, where=has_key, chunk_size=SCAN_RANGE_ROWS)
        batches = self.range_turns(self.chunk_plan(spec), spec)
        return self.rows(
            [
                *(pred for batch in batches for pred in batch.values()),
                f"NOT ({has_key})",
            ]
        )

    def per_range(self, columns: str, ranges: Mapping[int, str]) -> DataFrame:
        """Select ``chunk_idx`` and ``columns`` for each range, round-robin across connections."""
        selects = [
            f"SELECT {index} AS chunk_idx, {columns} FROM {quote_name(self.name)} WHERE {predicate}"
            for index, predicate in ranges.items()
        ]
        parallelism = min(self.database.max_connections, len(selects))
        statements = (
            " UNION ALL ".join(selects[i::parallelism]) for i in range(parallelism)
        )
        return union_by_name(*map(self.database.query, statements))

    def row_count(self, where: str = "TRUE") -> int:
        """Count the rows that match a predicate. The count is pushed down to the server."""
        count_query = (
            f"SELECT COUNT(*) AS size FROM {quote_name(self.name)} WHERE {where}"
        )
        return self.database.query(count_query).first()[0]

    def primary_key(self) -> list[str]:
        """Return the primary key columns in key order. Raises ``SchemaError`` if there are none."""
        columns = self.database.query(
            "SELECT seq_in_index, column_name FROM information_schema.statistics "
            "WHERE table_schema = database() AND index_name = 'PRIMARY' "
            f"AND table_name = {quote_value(self.name, StringType())}"
        ).collect()
        if not columns:
            raise SchemaError(f"{self.name} has no primary key")
        return [name for _, name in sorted(columns)]

    def chunk_plan(self, spec: CompareSpec) -> DataFrame:
        """Split the spec's scope into contiguous, non-overlapping chunks of ``chunk_size`` rows.

        Each chunk has a ``chunk_idx``, an inclusive ``start`` key and an exclusive ``stop`` key.
        Keys are string arrays, or null if unbounded. The server computes them in a single index
        scan. Here, ``spec.where`` must be a MySQL predicate.
        """
        order_by = format_column_list(spec.key_order)
        starts_df = self.database.query(
            f"SELECT * FROM (SELECT ROW_NUMBER() OVER (ORDER BY {order_by}) AS _rank, {order_by} "
            f"FROM {quote_name(self.name)} WHERE {self._scope(spec)}) AS ranked "
            f"WHERE _rank > 1 AND MOD(_rank - 1, {spec.chunk_size}) = 0"
        )
        prev_idx = expr(f"bigint(_rank) div {spec.chunk_size} AS before")
        bounds_df = starts_df.select(
            prev_idx, key_texts(starts_df.schema, spec.key_order).alias("key")
        ).select(
            expr(
                "stack(2, before, NULL, key, before + 1, key, NULL) AS (chunk_idx, start, stop)"
            )
        )
        first_chunk_df = create_literal_df(
            bounds_df.sparkSession, [{"chunk_idx": 1}], "chunk_idx: bigint"
        )
        chunks = union_by_name(bounds_df, first_chunk_df).groupBy("chunk_idx")
        return materialize(
            chunks.agg(F.max("start").alias("start"), F.max("stop").alias("stop"))
        )

    def range_turns(
        self, plan_df: DataFrame, spec: CompareSpec
    ) -> Iterator[dict[int, str]]:
        """Yield bounded batches of predicates for ``chunk_plan`` rows, keyed by chunk index."""
        scope, keys = self._scope(spec), spec.key_order
        chunks = (
            plan_df.select("chunk_idx", "start", "stop")
            .orderBy("chunk_idx")
            .toLocalIterator()
        )
        for batch in batched(
            chunks, RANGES_PER_STATEMENT * self.database.max_connections
        ):
            yield {
                index: f"{self._bound(keys, '>=', start)} AND {self._bound(keys, '<', stop)} "
                f"AND {scope}"
                for index, start, stop in batch
            }

    def outer_keys(
        self, spec: CompareSpec, known_bounds: Sequence = ((), ())
    ) -> list[Sequence[str]]:
        """Return the min and max keys in scope as strings, widened to include ``known_bounds``."""
        bounds = []
        for key, direction, operator in zip(
            known_bounds, ("ASC", "DESC"), "<>", strict=True
        ):
            order_by = ", ".join(
                f"{quote_name(column)} {direction}" for column in spec.key_order
            )
            key_df = self.database.query(
                f"SELECT {format_column_list(spec.key_order)} FROM {quote_name(self.name)} "
                f"WHERE {self._scope(spec)} AND {self._bound(spec.key_order, operator, key)} "
                f"ORDER BY {order_by} LIMIT 1"
            )
            row = key_df.select(key_texts(key_df.schema, spec.key_order)).first()
            bounds.append(row[0] if row else key)
        return bounds

    def _scope(self, spec: CompareSpec) -> str:
        keys = spec.key_order
        lower = self._bound(keys, ">=", spec.lower)
        upper = self._bound(keys, "<=", spec.upper)
        return f"{lower} AND {upper} AND ({spec.where or 'TRUE'})"

    def _bound(self, keys: Sequence[str], operator: str, boundary: Sequence) -> str:
        """Build a boundary predicate from nested ORs; a row comparison would not use the index."""
        if not boundary:
            return "TRUE"
        field = self.layout.schema[keys[0]]
        column = quote_name(keys[0])
        value = quote_value(format_boundary_value(boundary[0], field), field.dataType)
        if len(boundary) == 1:
            return f"{column} {operator} {value}"
        rest = self._bound(keys[1:], operator, boundary[1:])
        return f"({column} {operator.rstrip('=')} {value} OR {column} = {value} AND {rest})"
