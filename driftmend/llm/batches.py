"""Helpers for processing Arrow batches of text with NumPy.

Nested lists are stored flattened: one array of values, and ``offsets`` such that list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import DataType

type Batches = Iterator[pa.RecordBatch]

# A task processes about this many bytes at a time, or a single text if that is larger.
SLICE_BYTES = 1 << 20

# Spark's default batches are four times as large, and a task holds several copies of a batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 15 << 20

# Per-row memory overhead, which applies even to empty strings.
_BYTES_PER_ROW = 128


def as_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to non-null texts, one slice at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts, slice_bytes)]
        )

    _configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_to_slices, return_type)


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with an Arrow batch size suited to text data."""
    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into evenly sized row slices that exceed ``slice_bytes`` by at most one text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW)
    slice_count = -(-offsets[-1] // slice_bytes)
    split_points = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], slice_count + 1))
    )
    return (slice(start, stop) for start, stop in pairwise(split_points.tolist()))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, and their offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets; the inverse of ``to_utf8_bytes``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers, or 0 for an empty list."""
    return np.diff(sizes_to_offsets(values)[offsets])
