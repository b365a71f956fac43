"""Comparison inputs (``TablePair``) and options (``CompareSpec``)."""

import csv
import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Literal, Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from driftmend.errors import OptionError, SchemaError
from driftmend.functions.boundaries import split_boundary
from driftmend.functions.keys import key_between, key_is_not_null
from driftmend.functions.types import can_widen_losslessly

DEFAULT_CHUNK_SIZE = 1000

# Adjacent chunks share a boundary row, so chunking would never advance with a smaller size.
MIN_CHUNK_SIZE = 2

# Sync operations, in the order they are applied to the target.
DELETE, INSERT, UPDATE = OPS = ("delete", "insert", "update")

# Result column names that would collide with table columns and key columns, respectively.
RESERVED_NAMES = frozenset({"op", "source_rows", "target_rows"})
RESERVED_KEY_NAMES = frozenset(
    {
        "chunk_idx",
        "round_no",
        "lower",
        "upper",
        "row_count",
        "row_hash",
        "is_match",
        "entries",
    }
)


def normalize_ops(ops: Iterable[str]) -> list[str]:
    """Validate the selected operations and return them in sync order. At least one is required."""
    selected_ops = set(ops)
    if not selected_ops or not selected_ops <= set(OPS):
        raise OptionError(
            f"choose one or more of {', '.join(OPS)}; got {sorted(selected_ops)}"
        )
    return [op for op in OPS if op in selected_ops]


@dataclass(frozen=True)
class TablePair:
    """A source-of-truth table and the target table that should match it."""

    source: DataFrame
    target: DataFrame
    source_name: str = "source"
    target_name: str = "target"

    def with_target(self, target: DataFrame) -> Self:
        """Return a copy with the target DataFrame replaced."""
        return replace(self, target=target)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a copy with ``transform`` applied to both source and target."""
        return replace(
            self, source=transform(self.source), target=transform(self.target)
        )


@dataclass(frozen=True)
class CompareSpec:
    """Comparison options, validated on construction before any data is read.

    Attributes:
        keys: The primary key columns. Rows are always joined on the full key.
        key_sequence: 1-based positions in ``keys`` that form the working key, which is used for
            sorting, range filtering and chunking. Defaults to the full key in its original order.
        lower: Inclusive lower bound on the working key, as strings or Python values. It does not
            have to exist in the table.
        upper: Inclusive upper bound on the working key.
        ignore: Columns to exclude from the comparison. Names are case-sensitive, and unknown names
            have no effect.
        where: A Spark SQL predicate applied to each side independently.
        chunk_size: Source rows per chunk, clamped to a minimum of 2.
        coverage: Chunk boundaries come from the source. With ``"full"``, target rows outside all
            chunks are assigned to the preceding chunk; with ``"source"`` they are skipped.
        match_on: Whether to compare rows by their column ``"values"`` or by their CRC-32 row
            ``"hash"``.
    """

    keys: Sequence[str]
    key_sequence: Sequence[int] = ()
    lower: Sequence = ()
    upper: Sequence = ()
    ignore: Sequence[str] = ()
    where: str = ""
    chunk_size: int = DEFAULT_CHUNK_SIZE
    coverage: Literal["full", "source"] = "full"
    match_on: Literal["values", "hash"] = "values"

    def __post_init__(self) -> None:
        for name in ("keys", "key_sequence", "lower", "upper", "ignore"):
            if isinstance(getattr(self, name), str):
                raise OptionError(
                    f"{name} takes a list; from_text reads comma-separated text"
                )
            object.__setattr__(self, name, tuple(getattr(self, name)))
        object.__setattr__(self, "chunk_size", max(self.chunk_size, MIN_CHUNK_SIZE))
        self._check_key()
        self._check_boundaries()
        if self.coverage not in ("full", "source"):
            raise OptionError(f"coverage is 'full' or 'source', not {self.coverage!r}")
        if self.match_on not in ("values", "hash"):
            raise OptionError(f"match_on is 'values' or 'hash', not {self.match_on!r}")

    def _check_key(self) -> None:
        if not self.keys or len(set(self.keys)) < len(self.keys):
            raise OptionError(
                f"the key needs one or more distinct columns; got {self.keys}"
            )
        valid_positions = set(self.key_sequence) & set(range(1, len(self.keys) + 1))
        if len(valid_positions) < len(self.key_sequence):
            raise OptionError(
                f"the key sequence takes distinct positions from 1 to {len(self.keys)}; "
                f"got {self.key_sequence}"
            )

    def _check_boundaries(self) -> None:
        for name, boundary in (("lower", self.lower), ("upper", self.upper)):
            if boundary and (
                len(boundary) != len(self.working_key) or None in boundary
            ):
                raise OptionError(
                    f"the {name} boundary needs one value for each of "
                    f"({', '.join(self.working_key)}); got {boundary}"
                )

    @classmethod
    def from_text(
        cls,
        keys: Sequence[str],
        *,
        key_sequence: str = "",
        lower: str = "",
        upper: str = "",
        ignore: str = "",
        layout: Callable[[], StructType] | None = None,
        **options,
    ) -> Self:
        """Build a spec from comma-separated options. Double-quote values that contain commas.

        Boundaries can be copied verbatim from a progress line. If the shell stripped their quotes,
        ``layout`` is called for the table schema to distinguish literal commas from delimiters.
        """
        positions = _split_csv_line(key_sequence)
        if not all(position.isdecimal() for position in positions):
            raise OptionError(f"the key sequence takes positions; got {key_sequence!r}")
        spec = cls(
            keys, list(map(int, positions)), ignore=_split_csv_line(ignore), **options
        )
        lower, upper = (
            split_boundary(text, spec.working_key, layout) for text in (lower, upper)
        )
        return replace(spec, lower=lower, upper=upper)

    def describe(self, pair: TablePair) -> str:
        """Serialize the table names and all options to JSON, for use as job output metadata."""
        table_names = {"source": pair.source_name, "target": pair.target_name}
        bounds = {
            "lower": list(map(str, self.lower)),
            "upper": list(map(str, self.upper)),
        }
        return json.dumps(table_names | asdict(self) | bounds)

    @property
    def working_key(self) -> list[str]:
        """The key columns used for sorting, range filtering and chunking."""
        return [self.keys[position - 1] for position in self.key_sequence] or list(
            self.keys
        )

    @property
    def tie_breakers(self) -> list[str]:
        """The key columns outside the working key. If any exist, it may not be unique."""
        return [key for key in self.keys if key not in self.working_key]

    @property
    def key_order(self) -> list[str]:
        """The working key followed by its tie breakers, giving a total ordering of keys."""
        return [*self.working_key, *self.tie_breakers]

    def check(self, pair: TablePair) -> None:
        """Validate the columns, boundaries and filter against both schemas without reading data."""
        columns = {*pair.source.columns, *pair.target.columns}
        if invalid_names := sorted(filter(self._is_unusable, columns)):
            raise SchemaError(
                f"rename the columns {', '.join(invalid_names)} on both sides first"
            )
        self.compared_columns(pair)
        for key in self.keys:
            if _is_collated(pair.source, key) or _is_collated(pair.target, key):
                raise SchemaError(
                    f"keys compare exactly; collate {key} as UTF8_BINARY first"
                )
        pair.map(self.restrict)

    def _is_unusable(self, column: str) -> bool:
        reserved = (
            RESERVED_NAMES | RESERVED_KEY_NAMES
            if column in self.keys
            else RESERVED_NAMES
        )
        return column.lower() in reserved or "." in column or "`" in column

    def compared_columns(self, pair: TablePair) -> list[str]:
        """Return the columns to compare, in source order. Target columns are matched by name.

        Raises ``SchemaError`` if a column is missing or its types cannot be compared losslessly.
        """
        columns = [
            column for column in pair.source.columns if column not in self.ignore
        ]
        for name, df in (
            (pair.source_name, pair.source),
            (pair.target_name, pair.target),
        ):
            missing = sorted({*self.keys, *columns} - set(df.columns))
            if missing:
                raise SchemaError(f"{name} lacks the columns {', '.join(missing)}")
        for column in (*self.keys, *columns):
            types = (
                pair.source.schema[column].dataType,
                pair.target.schema[column].dataType,
            )
            if not can_widen_losslessly(*types):
                names = " and ".join(data_type.simpleString() for data_type in types)
                raise SchemaError(
                    f"{column} has the types {names}; cast one side or ignore it"
                )
        return columns

    def value_columns(self, pair: TablePair) -> list[str]:
        """Return the non-key columns to compare."""
        return [
            column for column in self.compared_columns(pair) if column not in self.keys
        ]

    def restrict(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null key column, then apply the key bounds and ``where`` predicate."""
        return self.in_scope(df.filter(key_is_not_null(self.keys)))

    def in_scope(self, df: DataFrame) -> DataFrame:
        """Like ``restrict``, but keep rows with a null key column unless a bound excludes them."""
        if self.lower or self.upper:
            df = df.filter(
                key_between(df.schema, self.working_key, self.lower, self.upper)
            )
        return df.filter(self.where) if self.where else df


def _is_collated(df: DataFrame, column: str) -> bool:
    data_type = df.schema[column].dataType
    return isinstance(data_type, StringType) and not data_type.isUTF8BinaryCollation()


def _split_csv_line(text: str) -> list[str]:
    return next(csv.reader([text])) if text else []
