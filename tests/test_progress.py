"""Tests for incremental progress reporting, reruns from a log and cross-site comparisons."""

from dataclasses import replace
from pathlib import Path

import pytest

from driftmend import CompareSpec, compare_with_progress, rerun_from_log
from driftmend.errors import OptionError, SchemaError, VerificationError
from driftmend.jobs.exchange import resolve_reply, write_reply, write_summary
from driftmend.jobs.progress import read_progress
from tests.support import create_table_pair, collect_sorted_rows

SCHEMA = "name string, n bigint, value string"
NAMES = ["", 'a" -u "b', "c, d\\", "e\nf", "g"]
SOURCE = [(name, 2**53 + 1, "confidential") for name in NAMES]
TARGET = [
    SOURCE[0],
    (*SOURCE[1][:2], None),
    SOURCE[2],
    SOURCE[3],
    SOURCE[4],
    ("z", 0, None),
]
SPEC = CompareSpec(["name", "n"], chunk_size=2)


def test_progress_is_published_incrementally_and_overwrites_previous_run(spark, output):
    snapshots = []

    def capture_progress(_) -> None:
        snapshots.append(
            collect_sorted_rows(
                spark.read.parquet(f"{output}/progress"), "round_no", "is_match"
            )
        )

    pair = create_table_pair(spark, SCHEMA, SOURCE, TARGET + SOURCE[4:] * 2)
    compare_with_progress(
        pair, SPEC, output, publications=2, on_publication=capture_progress
    )
    assert snapshots == [
        [(1, False), (2, False)],
        [(1, False), (2, False), (3, True), (4, False)],
    ]
    compare_with_progress(create_table_pair(spark, SCHEMA, [], TARGET), SPEC, output)
    assert read_progress(spark, output).isEmpty()


def test_reruns_mismatched_rounds_from_log(spark, output):
    pair = create_table_pair(spark, SCHEMA, SOURCE, TARGET)
    log = compare_with_progress(pair, SPEC, output, publications=1).select(
        "progress_line"
    )
    actual = collect_sorted_rows(
        rerun_from_log(log, pair, SPEC, output), "round_no", "name", "upper_boundary"
    )
    assert [row[:2] for row in actual] == [(1, NAMES[1]), (2, NAMES[1])]
    assert CompareSpec.from_text(SPEC.keys, upper=actual[1][2]).upper == (
        NAMES[2],
        str(2**53 + 1),
    )

    with pytest.raises(VerificationError, match="other rows than were logged"):
        rerun_from_log(
            log, create_table_pair(spark, SCHEMA, SOURCE, TARGET[1:]), SPEC, output
        )


def test_cross_site_exchange_omits_values_and_shares_only_mismatched_chunk_keys(
    spark, output
):
    pair = create_table_pair(spark, SCHEMA, SOURCE, TARGET)
    write_summary(pair.source, SPEC, output)
    assert collect_sorted_rows(write_reply(pair.target, SPEC, output), "chunk_idx") == [
        (1,),
        (1,),
        (3,),
        (3,),
    ]
    actual = collect_sorted_rows(
        resolve_reply(pair.source, SPEC, output), "name", "op", "chunk_idx"
    )
    assert actual == [(NAMES[1], "update", 1), ("z", "delete", 3)]
    assert not any(
        b"confidential" in file.read_bytes() for file in Path(output).rglob("*.*")
    )

    with pytest.raises(OptionError):
        write_reply(pair.target, replace(SPEC, ignore=["value"]), output)
    with pytest.raises(SchemaError):
        write_reply(pair.target.drop("value"), SPEC, output)
