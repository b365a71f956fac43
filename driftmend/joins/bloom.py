"""A DataFrame-backed Bloom filter, and a prefilter that uses it to reduce shuffle volume.

It is a split-block filter (Putze, Sanders and Singler, 2007): a key's hash picks one block of
four words and sets three bits in each. Building the filter is therefore an aggregation and probing
it an equi-join, so it never has to fit on one machine.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod
from pyspark.sql.types import StructType

from driftmend.functions.hashes import key_hash
from driftmend.sources.workspace import materialize

logger = logging.getLogger(__name__)

WORDS = 4
BITS_PER_WORD = 3

# Uses 3.3 bytes per key, including the block index, for a 0.03% false positive rate.
KEYS_PER_BLOCK = 12

# A broadcast filter has at most 64 MB of words. At 48 keys per block it still rejects about three
# quarters of non-matching keys; beyond that it is not worth broadcasting.
MAX_BROADCAST_BLOCKS = 1 << 21
MAX_BROADCAST_KEYS = 48 * MAX_BROADCAST_BLOCKS


@dataclass(frozen=True)
class BloomFilter:
    """A key set that allows false positives. ``blocks`` has one row per non-empty block."""

    key_type: StructType
    block_count: int
    blocks: DataFrame

    @classmethod
    def build(cls, keys: DataFrame, capacity: int) -> Self:
        """Build a filter from the rows of ``keys``, sized for ``capacity`` distinct keys."""
        block_count = max(1, math.ceil(capacity / KEYS_PER_BLOCK))
        words = [
            expr(f"bit_or({_build_word_mask(word)}) AS _word_{word}")
            for word in range(WORDS)
        ]
        blocks = (
            _add_hash_columns(keys, keys.schema, block_count)
            .groupBy("_block")
            .agg(*words)
        )
        return cls(keys.schema, block_count, blocks)

    @classmethod
    def from_table(cls, table: DataFrame, key_type: StructType) -> Self:
        """Restore a filter serialized by ``to_table``."""
        first_row = table.select("block_count").first()
        return cls(
            key_type, first_row[0] if first_row else 1, table.drop("block_count")
        )

    def to_table(self) -> DataFrame:
        """Serialize the filter as a DataFrame for storage or transfer."""
        return self.blocks.withColumn(
            "block_count", lit(self.block_count).cast("bigint")
        )

    def probe(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the boolean column ``name``, which is false only if the key is definitely absent."""
        all_bits_set = " AND ".join(
            f"~_word_{word} & ({_build_word_mask(word)}) = 0" for word in range(WORDS)
        )
        probed_df = _add_hash_columns(rows, self.key_type, self.block_count).join(
            self.blocks, "_block", "left"
        )
        return probed_df.select(
            *rows.columns, expr(f"({all_bits_set}) IS TRUE").alias(name)
        )


def _add_hash_columns(
    rows: DataFrame, key_type: StructType, block_count: int
) -> DataFrame:
    block_index = pmod(key_hash(key_type, seed=1), lit(block_count))
    return rows.withColumns(
        {"_block": block_index, "_bits": key_hash(key_type, seed=2)}
    )


def _build_word_mask(word: int) -> str:
    """Build the SQL for a key's bitmask in one word. Six hash bits select each bit position."""
    hash_indices = range(word * BITS_PER_WORD, (word + 1) * BITS_PER_WORD)
    return " | ".join(
        f"shiftleft(1L, int(shiftright(_bits, {5 * i}) & 63))" for i in hash_indices
    )


class PrefilterResult(NamedTuple):
    """A split table. ``near`` holds all matching rows plus false positives; ``far`` the rest."""

    near: DataFrame
    far: DataFrame


class KeyPrefilter:
    """Filters out most rows whose keys are not in ``keys_df``, without a shuffle.

    A join with ``keys_df`` then shuffles only the remaining rows. The filter is built once, and
    rows with the same key always land in the same split. Its size is bounded: with more keys than
    ``MAX_BROADCAST_KEYS`` it would let most rows through, so prefiltering is skipped.

    Set ``before_join`` if the rows will only be joined with ``keys_df``. Prefiltering is then also
    skipped if ``keys_df`` is small enough for Spark to broadcast.
    """

    def __init__(
        self, keys_df: DataFrame, keys: Sequence[str], before_join: bool = False
    ) -> None:
        self._filter = None
        if before_join and _is_broadcastable(keys_df):
            return
        if (key_count := keys_df.count()) > MAX_BROADCAST_KEYS:
            logger.warning(
                "%d keys are too many for a sieve, so all rows are shuffled", key_count
            )
            return
        capacity = min(key_count, MAX_BROADCAST_BLOCKS * KEYS_PER_BLOCK)
        bloom_filter = BloomFilter.build(keys_df.select(*keys), capacity)
        self._filter = replace(
            bloom_filter, blocks=broadcast(materialize(bloom_filter.blocks))
        )

    def split(self, table: DataFrame) -> PrefilterResult:
        """Split ``table`` into candidate and non-matching rows. Each split scans it separately."""
        if self._filter is None:
            return PrefilterResult(table, table.limit(0))
        probed_df = self._filter.probe(table, "_near")
        return PrefilterResult(
            probed_df.filter("_near").drop("_near"),
            probed_df.filter("NOT _near").drop("_near"),
        )


def _is_broadcastable(table: DataFrame) -> bool:
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
