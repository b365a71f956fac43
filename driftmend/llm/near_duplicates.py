"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

1. An aggregation links documents with identical shingle sets. Only the lowest ID is searched further.
2. Each signature band maps to a bucket, whose lowest document ID is its *leader*. Buckets with the
   same leader form a *candidate group*, so any two documents that share a bucket share a group.
3. Each group is split into blocks of bounded size. One task compares the full shingle sets of a
   block and the leader, and returns a spanning forest. Candidate pairs are never emitted.
4. In groups with multiple blocks, cross-block pairs are also compared, unless an edge would be
   redundant (within the group's largest component) or impossible (a document has too many unique
   shingles). The cost is therefore linear for large groups of near-duplicates, or of documents
   that only share a passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    max_by,
    nvl,
    sort_array,
    struct,
)

from driftmend.errors import OptionError
from driftmend.frames import union_by_name
from driftmend.joins.bloom import KeyPrefilter
from driftmend.llm.affected import split_affected_docs
from driftmend.llm.batches import (
    as_text,
    to_list_array,
    list_parent_indices,
    iter_slices,
    to_struct_array,
    make_text_udf,
)
from driftmend.llm.components import EDGE_SCHEMA, connected_components, union_find
from driftmend.llm.superminhash import ShingleSets
from driftmend.sources.scratch import ScratchDirectory, store

# A document's weight is its shingle count plus a constant, limiting a block to about 256 documents.
BLOCK_WEIGHT = 1 << 18
DOCUMENT_WEIGHT = 1 << 10

_SKETCH_SCHEMA = "n_shingles bigint, digest binary, buckets array<bigint>"
_SKETCH_SLICE_BYTES = 1 << 18

# A shingle, one document that contains it, and its document frequency ("holders").
_POSTING_COLUMNS = ["shingle", "doc_id", "n_shingles", "holders"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text becomes a single shingle.
        threshold: Minimum Jaccard similarity between shingle sets.
        rows_per_band: More rows produce fewer false positives but require more bands.
        miss_rate: Probability that two documents exactly at the threshold share no bucket.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    rows_per_band: int = 5
    miss_rate: float = 1e-6

    @property
    def bands(self) -> int:
        """The minimum number of bands needed to stay within ``miss_rate``."""
        band_miss_rate = 1 - self.threshold**self.rows_per_band
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def is_met(self, intersection, union):
        """Check the Jaccard threshold using integer arithmetic. Accepts arrays or columns."""
        threshold = Fraction(self.threshold).limit_denominator()
        return intersection * threshold.denominator >= union * threshold.numerator


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each input row. IDs must be integers.

    ``component_id`` is the lowest ID in the connected component, and that document is ``kept``.
    Texts are compared in full regardless of length. Null texts and texts without words never match.
    Neither do rows with a null ID, which get a null component and are kept. Rows with the same ID
    count as one document. Other columns are ignored, and ``block_weight`` does not affect results.
    """
    if not (0 < config.threshold <= 1 and 0 < config.miss_rate < 1):
        raise OptionError(
            f"threshold and miss rate must lie between 0 and 1; got {config}"
        )
    texts = docs.select(
        col(doc_id).cast("bigint").alias("doc_id"), as_text(text).alias("text")
    )
    with ScratchDirectory(docs.sparkSession, "near-duplicates") as scratch:
        return store(
            _NearDuplicateSearch(texts, config, block_weight, scratch).groups(),
            "groups",
        )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, deduplicated on ID and text."""
    groups = find_near_duplicates(docs, config, doc_id=doc_id, text=text)
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected_ids = store(id_counts.filter("NOT kept OR count > 1"), "duplicates")
    candidate_docs, unaffected_docs = split_affected_docs(
        docs, col(doc_id), affected_ids.select("doc_id")
    )
    dropped_ids = affected_ids.filter("NOT kept")
    retained_docs = candidate_docs.join(
        dropped_ids, candidate_docs[doc_id] == dropped_ids["doc_id"], "left_anti"
    )
    return unaffected_docs.union(retained_docs.dropDuplicates([doc_id, text]))


@dataclass(frozen=True)
class _NearDuplicateSearch:
    texts: DataFrame
    resemblance: SimilarityConfig
    block_weight: int
    scratch: ScratchDirectory

    def groups(self) -> DataFrame:
        sketched = self.texts.select(
            "doc_id", _compute_sketch(self.resemblance).alias("sketch")
        )
        sketches = self.scratch.store(sketched.select("doc_id", "sketch.*"))
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        duplicates = self._copies(valid_sketches)
        candidates, unmatched = KeyPrefilter(duplicates, ["doc_id"]).split(
            valid_sketches
        )
        members = self._circles(
            union_by_name(
                unmatched,
                candidates.join(duplicates, ["doc_id", "digest"], "left_anti"),
            )
        )

        edges = self._links_within_blocks(members)
        multi_block_members = members.filter("blocks > 1")
        if multi_block_members.count():
            edges = connected_components(edges, self.scratch)
            edges = edges.union(self._links_across_blocks(multi_block_members, edges))
        edges = edges.union(duplicates.select("doc_id", "original"))
        roots = connected_components(edges, self.scratch).toDF("doc_id", "root")
        return sketches.join(roots, "doc_id", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "nvl(root, doc_id) AS component_id",
            "root IS NULL AS kept",
        )

    def _copies(self, sketches: DataFrame) -> DataFrame:
        """Return documents with the same shingle set as a lower-ID ``original``."""
        originals = self._least_of_shared(sketches, "digest", "original")
        duplicates = sketches.select("doc_id", "digest").join(originals, "digest")
        return self.scratch.store(duplicates.filter("doc_id > original"))

    def _least_of_shared(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        id_ranges = df.groupBy(key).agg(
            F.min("doc_id").alias(output_col), F.max("doc_id").alias("last")
        )
        return self.scratch.store(
            id_ranges.filter(col(output_col) < col("last")).drop("last")
        )

    def _circles(self, sketches: DataFrame) -> DataFrame:
        """Return (leader, doc_id, n_shingles, blocks) for each member of each candidate group."""
        entries = sketches.select(
            "doc_id", "n_shingles", explode("buckets").alias("bucket")
        )
        leaders = self._least_of_shared(entries, "bucket", "leader")
        with_leaders = (
            KeyPrefilter(leaders, ["bucket"])
            .split(entries)
            .near.join(leaders, "bucket")
        )
        members = self.scratch.store(
            with_leaders.select("leader", "doc_id", "n_shingles").distinct()
        )
        block_counts = members.groupBy("leader").agg(
            self._blocks_for(_total_weight()).alias("blocks")
        )
        return self.scratch.store(
            members.join(self.scratch.store(block_counts), "leader")
        )

    def _blocks_for(self, weight: Column) -> Column:
        return ceil(weight / self.block_weight)

    def _links_within_blocks(self, members: DataFrame) -> DataFrame:
        blocks_expr = f"IF(doc_id = leader, sequence(0, blocks - 1), array({_assign_block('blocks')}))"
        tiled = members.selectExpr(
            "*", "doc_id AS node", f"explode({blocks_expr}) AS tile"
        )
        return self._verify(tiled, self._texts_of(members))

    def _links_across_blocks(
        self, members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Compare each block outside a group's largest component with the group's other blocks."""
        texts = self.scratch.store(self._texts_of(members))
        candidates = members.join(
            self._loners(texts), ["doc_id", "n_shingles"], "left_anti"
        )
        labelled = candidates.join(components.toDF("doc_id", "root"), "doc_id", "left")
        labelled = self.scratch.store(
            labelled.withColumn("node", nvl("root", "doc_id"))
        )

        weights = labelled.groupBy("leader", "node").agg(
            _total_weight().alias("weight")
        )
        group_stats = weights.groupBy("leader").agg(
            max_by("node", struct("weight", "node")).alias("largest"),
            self._blocks_for(F.max("weight")).alias("inside"),
            self._blocks_for(F.sum("weight") - F.max("weight")).alias("outside"),
        )
        block_expr = f"IF(node = largest, outside + {_assign_block('inside')}, {_assign_block('outside')})"
        partners_expr = "sequence(0, IF(node = largest, outside, outside + inside) - 1)"
        tiled = (
            labelled.join(
                self.scratch.store(group_stats.filter("outside > 0")), "leader"
            )
            .selectExpr(
                "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
            )
            .filter("block <> partner")
            .withColumn("tile", sort_array(array("block", "partner")))
        )
        return self._verify(tiled, texts)

    def _loners(self, texts: DataFrame) -> DataFrame:
        """Return documents with too few shared shingles to meet the threshold with any other."""
        shingle_words = self.resemblance.shingle_words

        def count_doc_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[part] for batch in batches for part in iter_slices(batch["text"])
            ):
                sets = ShingleSets.of(chunk["text"], shingle_words)
                hashes, first_indices, _, counts = np.unique_all(sets.hashes)
                doc_indices = list_parent_indices(sets.bounds)[first_indices]
                columns = [
                    hashes.view(np.int64),
                    chunk["doc_id"].take(doc_indices),
                    sets.sizes[doc_indices],
                ]
                yield pa.record_batch([*columns, counts], _POSTING_COLUMNS)

        doc_frequencies = (
            texts.mapInArrow(
                count_doc_frequencies,
                ", ".join(f"{name} bigint" for name in _POSTING_COLUMNS),
            )
            .groupBy("shingle")
            .agg(F.min("doc_id"), F.min("n_shingles"), F.sum("holders"))
            .toDF(*_POSTING_COLUMNS)
        )
        unique_counts = (
            doc_frequencies.filter("holders = 1")
            .groupBy("doc_id", "n_shingles")
            .count()
        )
        size = col("n_shingles")
        return unique_counts.filter(~self.resemblance.is_met(size - col("count"), size))

    def _texts_of(self, members: DataFrame) -> DataFrame:
        """Prefilter to the members' texts without shuffling the corpus. May include false positives."""
        return KeyPrefilter(members, ["doc_id"]).split(self.texts).near

    def _verify(self, tiled: DataFrame, texts: DataFrame) -> DataFrame:
        """Check exact Jaccard similarity in each (leader, tile) and return a spanning forest of matches."""
        config = self.resemblance

        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            sets = ShingleSets.of(tile["text"].combine_chunks(), config.shingle_words)
            intersection_sizes = sets.overlaps()
            union_sizes = sets.sizes[:, None] + sets.sizes - intersection_sizes
            left, right = np.nonzero(
                config.is_met(intersection_sizes, union_sizes)
                & (intersection_sizes > 0)
            )
            nodes = tile["node"].to_numpy()
            return pa.table(union_find(nodes[left], nodes[right]))

        tiled_texts = tiled.join(texts, "doc_id").select(
            "leader", "tile", "node", "text"
        )
        return tiled_texts.groupBy("leader", "tile").applyInArrow(
            build_spanning_forest, EDGE_SCHEMA
        )


def _total_weight() -> Column:
    return F.sum(col("n_shingles") + DOCUMENT_WEIGHT)


def _assign_block(block_count_col: str) -> str:
    return f"pmod(xxhash64(leader, doc_id), {block_count_col})"


def _compute_sketch(config: SimilarityConfig) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, config.shingle_words)
        buckets = sets.buckets(config.bands, config.rows_per_band)
        bucket_lists = to_list_array(
            buckets.ravel(), np.arange(len(texts) + 1) * config.bands
        )
        return to_struct_array(
            n_shingles=sets.sizes, digest=sets.digests(), buckets=bucket_lists
        )

    return make_text_udf(sketch_batch, _SKETCH_SCHEMA, _SKETCH_SLICE_BYTES)("text")
