"""Find target shingles with a Bloom filter to avoid shuffling every shingle in the corpus."""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr

from driftmend.llm.batches import map_texts, iter_slices
from driftmend.llm.words import ALPHANUMERIC, Words, shingles_by_width, split_words

# Cap the filter at 32 MB. Exceeding a million shingles only raises the false positive rate.
MAX_CELLS = 1 << 22
CELLS_PER_SHINGLE = 4

# A task flushes its counts when it finishes or when it holds more than this many entries.
MAX_COUNTS_PER_TASK = 1 << 19

# Four 6-bit fields of the hash each select a bit in a 64-bit cell; the rest selects the cell.
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12, 18), 24


class ShingleFilter(NamedTuple):
    """A broadcast Bloom filter of shingle hashes, along with the shingle widths it covers."""

    cells: Broadcast
    widths: list[int]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and signed hash of each match, in text order.

        The result may include false positives.
        """
        cells, matches = self.cells.value, []
        for starts, hashes in shingles_by_width(words, self.widths):
            cell_bits = cells[
                ((hashes >> _CELL_SHIFT) & (len(cells) - 1)).view(np.int64)
            ]
            hits = np.flatnonzero(cell_bits)
            for shift in _BIT_SHIFTS:
                hits = hits[
                    (cell_bits[hits] >> ((hashes[hits] >> shift) & 63)) & 1 == 1
                ]
            matches.append((starts[hits], hashes[hits].view(np.int64)))
        starts, hashes = map(np.concatenate, zip(*matches, strict=True))
        order = np.argsort(starts, kind="stable")
        return starts[order], hashes[order]


def build_shingle_filter(shingles: DataFrame) -> ShingleFilter:
    """Build a Bloom filter from (shingle, width) rows. The input is scanned twice."""
    shingle_count, widths = shingles.agg(count("*"), collect_set("width")).first()
    cell_count = min(MAX_CELLS, 1 << (shingle_count * CELLS_PER_SHINGLE).bit_length())
    cell_idx = expr(f"shiftright(shingle, {_CELL_SHIFT}) & {cell_count - 1} AS cell")
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {n}) & 63))" for n in _BIT_SHIFTS
    )
    nonzero_cells = (
        shingles.groupBy(cell_idx).agg(expr(f"bit_or({bits}) AS bits")).toArrow()
    )
    cells = np.zeros(cell_count, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    cells_bc = shingles.sparkSession.sparkContext.broadcast(cells.view(np.uint64))
    return ShingleFilter(cells_bc, widths or [1])


def count_shingles(texts: DataFrame, bloom_filter: ShingleFilter) -> DataFrame:
    """Return (shingle, occurrences) for shingles in the ``text`` column that pass the filter."""

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter()
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                _, hashes = bloom_filter.find(
                    split_words(batch["text"][row_slice], ALPHANUMERIC)
                )
                shingles, counts = np.unique_counts(hashes)
                totals.update(
                    dict(zip(shingles.tolist(), counts.tolist(), strict=True))
                )
            if len(totals) > MAX_COUNTS_PER_TASK:
                yield _to_record_batch(totals)
                totals.clear()
        if totals:
            yield _to_record_batch(totals)

    counts = map_texts(
        texts.select("text"), count_hits, "shingle bigint, occurrences bigint"
    )
    return counts.groupBy("shingle").agg(F.sum("occurrences").alias("occurrences"))


def _to_record_batch(totals: Counter[int]) -> pa.RecordBatch:
    return pa.record_batch(
        {"shingle": list(totals), "occurrences": list(totals.values())}
    )
