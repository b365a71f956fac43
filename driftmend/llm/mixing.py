"""Mix sources to target weights using the weighted sampling of Efraimidis and Spirakis (2006).

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each
document gets an exponentially distributed sampling key divided by its quality, and documents are
selected in ascending key order until the target is reached. This is quality-weighted sampling
without replacement.

Only the cutoff key, where a source's cumulative size crosses its budget, is needed. It is found in
two passes that each sort about sqrt(n) rows for n documents, so no task sorts an entire source.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    nanvl,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from driftmend.errors import OptionError
from driftmend.frames import total
from driftmend.llm.batches import (
    as_text,
    list_sums,
    to_struct_array,
    make_text_udf,
    to_utf8_bytes,
)
from driftmend.llm.words import (
    NON_SPACE,
    build_byte_class,
    count_words,
    byte_class_mask,
)
from driftmend.sources.scratch import ScratchDirectory, store

MIN_QUALITY, MAX_QUALITY = 1e-9, 1e9

_PROSE_BYTES = build_byte_class(rb"[a-z\x80-\xFF\x20\n.,]")


def measure_text(text: str) -> Column:
    """Return a struct of ``size`` (whitespace-delimited words) and heuristic ``quality`` (0 to 1).

    Quality is the fraction of prose-like bytes raised to the fourth power, so uppercase letters,
    digits and symbols lower it quickly. Null text has size and quality 0.
    """

    def measure_batch(texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_bytes(texts)
        prose_ratio = list_sums(
            byte_class_mask(data, _PROSE_BYTES), offsets
        ) / np.maximum(np.diff(offsets), 1)
        return to_struct_array(
            size=count_words(texts, NON_SPACE), quality=prose_ratio**4
        )

    return make_text_udf(measure_batch, "size bigint, quality double")(as_text(text))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, replacing columns of those names.

    The budget is allocated to sources by weight. Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed to the other sources. Documents are sampled whole,
    ``copies`` times each, so a source deviates from its target by at most half a document. The
    result is deterministic for the same rows and seed.

    Args:
        weights: Rows of (source, weight). Null is a valid source. Weights for the same source are
            summed, and a source without a positive weight is not sampled.
        size: Token count per document. Null counts as 0, and documents of size 0 are never sampled.
        quality: Sampling weight per document. Null and NaN count as 1, and values of 0 or less are
            clamped to ``MIN_QUALITY``.
        doc_id: Nullable column that seeds the sampling key. Rows with the same ID, size and quality
            get the same key and are included or excluded together, as a single document.
        budget: Total number of tokens to sample. Defaults to the total size of the input.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise OptionError("max_epochs must be at least 1, and the budget at least 0")
    size = greatest(size.cast("bigint"), lit(0))
    sampling_fields = struct(
        _source_key(source),
        size.alias("size"),
        _key(doc_id, size, quality, seed).alias("key"),
    )
    keyed_docs = docs.select(
        struct("*").alias("doc"), sampling_fields.alias("draw")
    ).select("doc", "draw.*")

    with ScratchDirectory(docs.sparkSession, "mixing") as scratch:
        sampling_keys = scratch.store(keyed_docs.drop("doc"))
        sources = scratch.store(_compute_source_weights(sampling_keys, weights))
        targets = scratch.store(_allocate_budget(sources, budget, max_epochs))
        plan = store(
            targets.join(
                _compute_cutoffs(sampling_keys, targets, scratch), "source", "left"
            ),
            "mix",
        )

    is_sampled = expr("(key < cutoff OR (key = cutoff AND takes_cutoff)) IS TRUE")
    new_cols = {
        "size": col("size"),
        "source_size": col("source_size"),
        "target": col("target"),
        "copies": when(
            col("size") > 0, col("epochs") + is_sampled.cast("int")
        ).otherwise(0),
    }
    passthrough_cols = [
        col("doc")[name].alias(name) for name in docs.drop(*new_cols).columns
    ]
    return keyed_docs.join(plan, "source").select(
        *passthrough_cols, *(new_cols[name].alias(name) for name in new_cols)
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Return one row per document copy, replacing ``copies`` with a 1-based ``epoch``."""
    epochs = explode(sequence(lit(1), col("copies")))
    return mixed_docs.filter("copies > 0").withColumn("epoch", epochs).drop("copies")


def _source_key(source: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(source).cast("string").alias("name")).alias("source")


def _key(doc_id: str, size: Column, quality: Column, seed: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), doc_id, size), 12) + 0.5
    ) / 2.0**52
    filled_quality = coalesce(nanvl(quality.cast("double"), lit(1.0)), lit(1.0))
    return -ln(uniform) / least(
        greatest(filled_quality, lit(MIN_QUALITY)), lit(MAX_QUALITY)
    )


def _compute_source_weights(sampling_keys: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = sampling_keys.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n")
    )
    source_weights = weights.groupBy(_source_key("source")).agg(
        expr("double(sum(weight)) AS weight")
    )
    return sizes.join(source_weights, "source", "left").withColumn(
        "weight", expr("greatest(weight, 0)")
    )


def _allocate_budget(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``, split into full ``epochs`` and a remainder (``rest``)."""
    budget = float(
        sources.agg(total("source_size")).first()[0] if budget is None else budget
    )
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)

    # Iterate until stable: capping one source raises the other allocations, which may cap them too.
    is_capped, prev_capped_count = lit(False), -1
    while True:
        capped_count, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            total(when(is_capped, cap)),
            total(when(~is_capped, weight)),
        ).first()
        allocation = weight * (budget - capped_tokens) / (uncapped_weight or 1)
        if capped_count == prev_capped_count:
            break
        is_capped = is_capped | (allocation > cap)
        prev_capped_count = capped_count

    return (
        sources.withColumn("target", when(is_capped, cap).otherwise(allocation))
        .withColumn("epochs", expr("int(zeroifnull(try_divide(target, source_size)))"))
        .withColumn("rest", expr("target - epochs * source_size"))
    )


def _compute_cutoffs(
    sampling_keys: DataFrame, targets: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return each source's cutoff key and whether at least half of that document fits the target."""
    # The density of ln(key) is below 1/e for any quality distribution, which avoids bucket skew.
    bucket = floor(ln("key") * ceil(sqrt("n") / 8))
    bucketed = sampling_keys.join(targets.filter("rest > 0"), "source").withColumn(
        "bucket", bucket
    )
    cutoff_buckets = scratch.store(_find_cutoff_step(bucketed, "bucket").drop("size"))
    cutoff_keys = _find_cutoff_step(
        bucketed.drop("rest").join(cutoff_buckets, ["source", "bucket"]), "key"
    )
    return cutoff_keys.selectExpr(
        "source", "key AS cutoff", "2 * rest >= size AS takes_cutoff"
    )


def _find_cutoff_step(df: DataFrame, order_col: str) -> DataFrame:
    """Per source, find the ``order_col`` value where cumulative size exceeds ``rest``, and the budget left."""
    step_sizes = df.groupBy("source", "rest", order_col).agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - col("size")
    return step_sizes.withColumn("rest", col("rest") - preceding_size).filter(
        "rest >= 0 AND rest < size"
    )
