"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes its own documents, so building the index shuffles only term counts. Shards are
searched independently but scored with corpus-wide statistics, so merging their top hits is exact.

Queries are broadcast in blocks of bounded size. Each block searches the shards in exponentially
growing waves, using the current k-th best score as the initial threshold for the next wave.
Most shards therefore prune aggressively and return very few hits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    desc,
    explode,
    expr,
    inline,
    log1p,
    row_number,
    size,
    spark_partition_id,
    struct,
    zeroifnull,
)

from driftmend.errors import OptionError
from driftmend.frames import create_literal_df, union_by_name, total
from driftmend.llm.batches import as_text, map_texts, iter_slices, make_text_udf
from driftmend.llm.postings import (
    IMPACTS_PER_POINT,
    SHARD_SCHEMA,
    Bm25Params,
    Shard,
    TopK,
    build_shard,
)
from driftmend.llm.words import ALPHANUMERIC, split_words
from driftmend.plans.ordering import add_running_totals
from driftmend.sources.scratch import ScratchDirectory, store

SHARD_BYTES = 16 << 20

# Maximum number of terms per query block. A block may exceed this by one query's terms.
BLOCK_TERMS = 1 << 21

WAVE_GROWTH_FACTOR = 4

_HITS_SCHEMA = "query_id bigint, doc_id bigint, impact double"


@dataclass(frozen=True)
class SearchIndex:
    """Persisted ``shards``, the ``vocabulary`` (term, frequency) and corpus-wide counts.

    Shards built by the same task share a zero-based partition ID, ``part``. Each shard has its own
    file because Parquet reads and writes many rows per batch, and a shard is a multi-megabyte row.
    """

    shards: DataFrame
    vocabulary: DataFrame
    part_count: int
    document_count: int
    word_count: int


def build_index(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> SearchIndex:
    """Build an inverted index over all rows with a non-null integer ID.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Null text is treated as an empty document, texts are never truncated, and duplicate rows count
    as separate documents. Other columns are ignored, and ``shard_bytes`` does not affect results.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], shard_bytes):
                yield build_shard(batch["doc_id"][row_slice], batch["text"][row_slice])

    texts = docs.select(
        col(doc_id).cast("bigint").alias("doc_id"), as_text(text).alias("text")
    )
    shards = map_texts(texts.filter("doc_id IS NOT NULL"), build_shards, SHARD_SCHEMA)
    shards = store(
        shards.withColumn("part", spark_partition_id()), "index-shards", file_rows=1
    )

    terms = shards.select(inline(arrays_zip("terms", "frequencies"))).toDF(
        "term", "frequency"
    )
    vocabulary = terms.groupBy("term").agg(F.sum("frequency").alias("frequency"))
    word_count = expr("aggregate(lengths, 0L, (n, length) -> n + length)")
    partition_count = zeroifnull(F.max("part") + 1)
    counts = shards.agg(
        partition_count, total(size("lengths")), total(word_count)
    ).first()
    return SearchIndex(shards, store(vocabulary, "index-vocabulary"), *counts)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25Params = Bm25Params(),
    *,
    query_id: str = "query_id",
    text: str = "text",
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents per query as (query_id, rank, doc_id, score) rows.

    A query is the set of its distinct terms. A term found in ``n`` of ``N`` documents has IDF
    ``ln(1 + (N - n + 0.5) / (n + 0.5))``. Ties are broken by ascending document ID. A hit must
    match at least one term, so null and empty queries return nothing. Rows with the same integer
    ID form one query, and rows with a null ID are dropped. ``block_terms`` does not affect results.
    """
    if k < 1:
        raise OptionError("k must be at least 1")
    texts = queries.select(col(query_id).cast("bigint"), as_text(text)).toDF(
        "query_id", "text"
    )
    with ScratchDirectory(queries.sparkSession, "search") as scratch:
        # Add k to each query's size because every task also buffers its top k hits.
        weighted = _weight_query_terms(texts, index).withColumn(
            "size", size("terms") + k
        )
        totals = add_running_totals(
            scratch.store(weighted), ["query_id"], {"end": "size"}
        )
        blocks = scratch.store(
            totals.rows.selectExpr("*", f"(end - 1) div {block_terms} block")
        )
        hit_dfs = [
            _search_block(
                index, blocks.filter(col("block") == block_id), k, bm25, scratch
            )
            for block_id in range(totals.grand_totals["end"] // block_terms + 1)
        ]
        score = (col("impact") / IMPACTS_PER_POINT).alias("score")
        return store(
            union_by_name(*hit_dfs).select("query_id", "rank", "doc_id", score), "hits"
        )


def _weight_query_terms(queries: DataFrame, index: SearchIndex) -> DataFrame:
    """Return (query_id, terms) rows, with a (term, idf) struct for each in-vocabulary term."""
    tokenize = make_text_udf(
        lambda arr: split_words(arr, ALPHANUMERIC).as_lists(), "array<string>"
    )
    idf = log1p(
        (index.document_count - col("frequency") + 0.5) / (col("frequency") + 0.5)
    )
    return (
        queries.filter("query_id IS NOT NULL")
        .select("query_id", explode(array_distinct(tokenize("text"))).alias("term"))
        .join(index.vocabulary, "term")
        .groupBy("query_id")
        .agg(collect_set(struct("term", idf.alias("idf"))).alias("terms"))
    )


def _search_block(
    index: SearchIndex,
    block: DataFrame,
    k: int,
    bm25: Bm25Params,
    scratch: ScratchDirectory,
) -> DataFrame:
    spark = block.sparkSession
    top_hits = _select_top_k(create_literal_df(spark, [], _HITS_SCHEMA), k)
    queries = block.select("query_id", "terms").toArrow().sort_by("query_id")
    if not queries.num_rows:
        return top_hits

    queries_bc = spark.sparkContext.broadcast(_pack_queries(queries))
    cutoffs = np.zeros(queries.num_rows)
    for wave in _iter_wave_filters(
        index.part_count, spark.sparkContext.defaultParallelism
    ):
        hits = _search_wave(
            index, wave, queries_bc, spark.sparkContext.broadcast(cutoffs), k, bm25
        )
        top_hits = scratch.store(_select_top_k(top_hits.drop("rank").union(hits), k))
        kth_hits = top_hits.filter(col("rank") == k).toArrow()
        cutoffs[np.searchsorted(queries["query_id"], kth_hits["query_id"])] = kth_hits[
            "impact"
        ]
    queries_bc.destroy()
    return top_hits


def _pack_queries(queries: pa.Table) -> tuple:
    """Encode queries as (query IDs, distinct terms, IDFs, term IDs, per-query offsets)."""
    term_lists = queries["terms"].combine_chunks()
    terms = term_lists.flatten().field("term").dictionary_encode()
    term_ids = terms.indices.to_numpy()
    idf = np.empty(len(terms.dictionary))
    idf[term_ids] = term_lists.flatten().field("idf")
    offsets = term_lists.offsets.to_numpy()
    return queries["query_id"].to_numpy(), terms.dictionary, idf, term_ids, offsets


def _iter_wave_filters(partition_count: int, initial_size: int) -> Iterator[Column]:
    """Yield predicates that split the index partitions into progressively larger waves."""
    low, high = 0, initial_size
    while low < partition_count:
        yield col("part").between(low, high - 1)
        low, high = high, high * WAVE_GROWTH_FACTOR


def _search_wave(
    index: SearchIndex,
    wave: Column,
    queries: Broadcast,
    cutoffs: Broadcast,
    k: int,
    bm25: Bm25Params,
) -> DataFrame:
    """Search one wave of shards and return each task's top hits that meet the score cutoffs."""
    avg_doc_length = index.word_count / index.document_count

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, terms, idf, term_ids, offsets = queries.value
        top_k = TopK(k, cutoffs.value)
        for batch in batches:
            for row_idx in range(batch.num_rows):
                shard = Shard(batch.slice(row_idx, 1), terms, idf, avg_doc_length, bm25)
                for query_idx, query_terms in enumerate(
                    np.split(term_ids, offsets[1:-1])
                ):
                    shard.search(query_idx, query_terms, top_k)
                # Release this shard's memory before loading the next one.
                del shard
        yield top_k.rows(query_ids)

    return index.shards.filter(wave).mapInArrow(search_shards, _HITS_SCHEMA)


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("impact"), "doc_id")
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
