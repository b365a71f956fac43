"""Base class and helpers for streaming jobs, including backfills from stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate, pairwise, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from driftmend.sources.workspace import run_concurrently, count_part_files, write_table


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables in an ``output`` directory.

    Offsets and state are checkpointed in the same directory, so restarting a job resumes it. Spark
    may redeliver a micro-batch with the same ID, so ``write_batch`` must be idempotent.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that produce the rows of each micro-batch."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def publish(self) -> DataFrame:
        """Return the result for downstream consumers. Jobs that maintain a target write it here."""
        return self.result()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Start or resume the job, process all available data, and publish the result."""
        self.start(*streams).awaitTermination()
        return self.publish()

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. Without a ``trigger``, process all available data and stop."""
        return (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def read_feed(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using an explicit schema."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay(
    job: StreamJob, *tables: DataFrame, slices_per_run: Sequence[int] = (2, 1)
) -> DataFrame:
    """Backfill a job from stored tables, one per input stream, and publish its result.

    Rows are hash-partitioned into slices in the job's ``feed`` directory, so order is not
    preserved. Each entry of ``slices_per_run`` is the number of slices to write for one run, read
    in that many micro-batches. The job stops after each run and resumes from its checkpoint.
    """
    slice_count = sum(slices_per_run)

    def write_slice(table_idx: int, slice_idx: int) -> int:
        df = tables[table_idx]
        in_slice = (
            pmod(xxhash64(lit(table_idx), *df.columns), lit(slice_count)) == slice_idx
        )
        feed_dir = f"{job.output}/feed/{table_idx}"
        name = f"slice-{slice_idx}"
        write_table(df.filter(in_slice), feed_dir, name)
        return count_part_files(job.spark, f"{feed_dir}/{name}")

    for start, end in pairwise(accumulate(slices_per_run, initial=0)):
        slices = product(range(len(tables)), range(start, end))
        files_per_batch = max(
            run_concurrently(
                job.spark, *(partial(write_slice, *args) for args in slices)
            )
        )
        streams = [
            read_feed(
                job.spark, f"{job.output}/feed/{table_idx}", df.schema, files_per_batch
            )
            for table_idx, df in enumerate(tables)
        ]
        job.start(*streams).awaitTermination()
    return job.publish()
