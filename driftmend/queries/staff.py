"""Table loaders, keys and shared comparison specs for the staff database."""

from pyspark.sql import DataFrame, SparkSession

from driftmend.sources.workspace import run_concurrently
from driftmend.spec import CompareSpec, TablePair

SOURCE_SCHEMA, TARGET_SCHEMA = "src", "tgt"

EMPLOYEES_SPEC = CompareSpec(["emp_no"])
TITLES_SPEC = CompareSpec(["emp_no", "title", "from_date"])
PAYROLL_SPEC = CompareSpec(["dept_no", "emp_no", "posted_at", "line_no"])
SPECS = {"employees": EMPLOYEES_SPEC, "titles": TITLES_SPEC, "payroll": PAYROLL_SPEC}

EMPLOYEE_SCHEMA = (
    "emp_no bigint, birth_date date, first_name string, middle_name string, last_name string, "
    "gender string, hire_date date, notes string"
)

# When the source and target snapshots were taken.
SNAPSHOT_TIMESTAMP = "TIMESTAMP_NTZ '2025-03-15 00:00:00'"

RECENT_OR_NO_MIDDLE_NAME = "hire_date >= DATE '2005-01-01' OR middle_name IS NULL"

COURIER_TO_LOADER_SPEC = CompareSpec.from_text(
    TITLES_SPEC.keys,
    key_sequence="2,3",
    lower="Courier,2024-01-01",
    upper="Loader,2023-01-01",
)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_pair(spark: SparkSession, data_dir: str, table_name: str) -> TablePair:
    """Load ``<table_name>_src`` and ``<table_name>_tgt`` as a table pair."""
    source_df, target_df = run_concurrently(
        spark,
        lambda: load(spark, data_dir, f"{table_name}_{SOURCE_SCHEMA}"),
        lambda: load(spark, data_dir, f"{table_name}_{TARGET_SCHEMA}"),
    )
    return TablePair(source_df, target_df, table_name, table_name)


def load_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the catalog's column and index metadata."""
    return load(spark, data_dir, "catalog_columns"), load(
        spark, data_dir, "catalog_indexes"
    )


def tables_by_schema(pair: TablePair) -> dict[str, DataFrame]:
    """Return the source and target DataFrames, keyed by schema name."""
    return {SOURCE_SCHEMA: pair.source, TARGET_SCHEMA: pair.target}
