"""Helpers for checkpointing and writing to storage that survives executor loss.

Intermediate results are written under ``spark.checkpoint.dir``, which must point to shared
storage on a cluster. Job output is written to fixed subdirectories of a caller-supplied directory.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from driftmend.errors import OptionError

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Subdirectory of marker files for the outputs this library wrote. Spark's readers ignore it.
OWNERSHIP_MARKER_DIR = "_driftmend"

MAX_CONCURRENT_ACTIONS = 8


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared storage root. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise OptionError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="driftmend-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in shared storage."""
    return f"{get_shared_root(spark)}/driftmend/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a reliable checkpoint so that downstream steps do not recompute the DataFrame."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def create_output_writer(rows: DataFrame, folder: str, name: str) -> DataFrameWriter:
    """Create a writer for the output ``name`` in ``folder`` that overwrites any previous run.

    Raises ``OptionError`` if the path exists but was not written by this library, or if it
    contains input files of ``rows``.
    """
    spark = rows.sparkSession
    path = f"{folder}/{name}"
    marker = f"{folder}/{OWNERSHIP_MARKER_DIR}/{name}"
    if not exists(spark, path):
        touch(spark, marker)
    elif not exists(spark, marker):
        raise OptionError(
            f"{path} exists and is not an earlier output; choose another folder"
        )
    elif _reads_from(rows, path):
        raise OptionError(f"{path} is an input of this job; choose another folder")
    logger.info("writing %s", path)
    return rows.write.mode("overwrite").option("path", path)


def _reads_from(rows: DataFrame, location: str) -> bool:
    file_system, path = resolve_hadoop_path(rows.sparkSession, location)
    dir_uri = urlsplit(file_system.makeQualified(path).toUri().toString() + "/")
    uris = map(urlsplit, rows.inputFiles())
    return any(
        uri.netloc == dir_uri.netloc and uri.path.startswith(dir_uri.path)
        for uri in uris
    )


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write or overwrite the Parquet table ``name`` in ``folder`` and read it back.

    The returned DataFrame has accurate size statistics, so Spark broadcasts it in a join exactly
    when its size is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    create_output_writer(rows, folder, name).save(format="parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def count_part_files(spark: SparkSession, folder: str) -> int:
    """Count the Spark part files in a directory."""
    file_system, pattern = resolve_hadoop_path(spark, f"{folder}/part-*")
    return len(file_system.globStatus(pattern))


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def touch(spark: SparkSession, file_path: str) -> None:
    """Create an empty marker file and its parent directories if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, file_path)
    file_system.createNewFile(path)


def write_output_metadata(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Write a metadata file for the outputs in ``folder``, next to their ownership markers."""
    file_system, path = resolve_hadoop_path(
        spark, f"{folder}/{OWNERSHIP_MARKER_DIR}/{name}"
    )
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_output_metadata(spark: SparkSession, folder: str, name: str) -> str:
    """Return the text written by ``write_output_metadata``, or an empty string if there is none."""
    file_system, path = resolve_hadoop_path(
        spark, f"{folder}/{OWNERSHIP_MARKER_DIR}/{name}"
    )
    if not file_system.exists(path):
        return ""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
