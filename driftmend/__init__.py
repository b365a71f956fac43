"""Detect row-level differences between a table and its copy, and repair the copy, with Spark."""

from driftmend.jobs.compare import (
    compare_tables,
    reported_differences,
    resume_comparison,
)
from driftmend.jobs.database import compare_database, report_differences
from driftmend.jobs.patch import sync_from_reports
from driftmend.jobs.progress import compare_with_progress, rerun_from_log
from driftmend.jobs.release import published_tables, sync_database
from driftmend.jobs.repair import repair_copy
from driftmend.jobs.scripts import write_scripts
from driftmend.jobs.sync import sync_tables
from driftmend.operators.diff import row_diff
from driftmend.spec import CompareSpec, TablePair

__all__ = [
    "CompareSpec",
    "TablePair",
    "compare_database",
    "compare_tables",
    "compare_with_progress",
    "published_tables",
    "repair_copy",
    "report_differences",
    "reported_differences",
    "rerun_from_log",
    "resume_comparison",
    "row_diff",
    "sync_database",
    "sync_from_reports",
    "sync_tables",
    "write_scripts",
]
