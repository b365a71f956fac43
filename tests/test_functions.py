"""Tests for text serialization, hashing and key value functions."""

import random
import zlib
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import bit_xor, col, from_json, to_json
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from driftmend.functions.crc import advance_crc
from driftmend.functions.hashes import fingerprint, strict_digest
from driftmend.functions.literals import (
    key_values,
    format_shell_key,
    format_sql_row,
    parse_key_columns,
)
from driftmend.functions.parsing import lowest_value
from driftmend.functions.text import normalize_for_collation, serialize_row, value_text
from tests.support import create_df, collect_sorted_rows, settings


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_serializes_every_type_to_text(spark, ansi):
    text_by_expr = {
        "''": "",
        "-0.5BD": "-0.5",
        "CAST(0 AS decimal(20,10))": "0.0000000000",
        "2.00005D": "2.0001",
        "-0.00001D": "0.0000",
        "true": "1",
        "X'00ff'": "00FF",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00'": "2024-03-10 02:30:00.000000",
        "TIMESTAMP '2024-11-03 06:30:00.01Z'": "2024-11-03 06:30:00.010000",
        "array(1, NULL, 2)": "[1,2]",
        "map('b', 1, 'a', 2)": "[a#2,b#1]",
        "struct('x', string(NULL), 'y')": "x#y",
    }
    skipped = ["double('NaN')", "1e14D", "struct(string(NULL))", "int(NULL)"]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = spark.range(1).selectExpr(
            *(f"{v} AS c{i}" for i, v in enumerate([*text_by_expr, *skipped]))
        )
        assert df.select(serialize_row(df.schema, df.columns)).first()[0] == "#".join(
            text_by_expr.values()
        )


def test_strong_hashes_match_if_and_only_if_rows_are_equal(spark):
    def make_row(
        group_id, a=None, b=None, number=None, lists=None, pair=None, mapping=None
    ):
        return (group_id, a, b, number, lists, pair, mapping)

    equal_row_groups = [
        [{}],
        [{"a": "x"}],
        [{"b": "x"}],
        [{"a": ""}],
        [{"a": "N"}],
        [{"a": "x#", "b": "y"}],
        [{"a": "x", "b": "#y"}],
        [{"number": 0.0}, {"number": -0.0}],
        [{"number": float("nan")}, {"number": -float("nan")}],
        [{"number": 1e-300}],
        *(
            [{"lists": v}]
            for v in ([], [[]], [None], [[None]], [[1], [2]], [[1, 2]], [[2, 1]])
        ),
        *([{"pair": v}] for v in ((None, None), (1, None), (None, 1))),
        [{"mapping": [("a", 1), ("b", None)]}, {"mapping": [("b", None), ("a", 1)]}],
        [{"mapping": [("a", None), ("b", 1)]}],
    ]
    df = create_df(
        spark,
        "kind int, a string, b string, number double, lists array<array<int>>, "
        "pair struct<x: int, y: int>, mapping map<string, int>",
        [
            make_row(group_id, **values)
            for group_id, group in enumerate(equal_row_groups)
            for values in group
        ],
    )
    columns = df.columns[1:]
    hash_exprs = [*fingerprint(df.schema, columns), strict_digest(df.schema, columns)]
    group_ids, *hash_values = zip(*df.select("kind", *hash_exprs).collect())
    for values in hash_values:
        assert (
            len(set(values))
            == len(set(zip(group_ids, values)))
            == len(equal_row_groups)
        )


def test_combined_segment_crcs_match_crc_of_concatenation(spark):
    rng = random.Random(1)
    segments = [rng.randbytes(size) for size in (5, 0, 1, 3_000_001, 255, 11)]
    rows = [
        (zlib.crc32(s), sum(map(len, segments[i + 1 :])))
        for i, s in enumerate(segments)
    ]
    df = create_df(spark, "crc bigint, rest bigint", rows)
    combined_df = df.agg(bit_xor(advance_crc("crc", "rest")))
    assert combined_df.first()[0] == zlib.crc32(b"".join(segments))


def test_keys_of_all_types_round_trip_through_json(spark):
    naive_ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    utc_ts = naive_ts.replace(tzinfo=UTC)
    key = (2**63 - 1, "007", date(1965, 2, 3), naive_ts, utc_ts, Decimal("1.50"), b"\0")
    schema = "a bigint, b string, c date, d timestamp_ntz, e timestamp, f decimal(5,2), g binary"
    df = create_df(spark, schema, [key])
    deserialized = from_json(
        to_json(key_values(df.schema, df.columns)), "array<variant>"
    )
    assert collect_sorted_rows(
        df.select(*parse_key_columns(deserialized, df.schema, df.columns))
    ) == collect_sorted_rows(df)


def test_lowest_value_for_each_key_type(spark):
    expected = {
        LongType(): "-9223372036854775808",
        DecimalType(5, 2): "-999.99",
        DecimalType(2, 0): "-99",
        StringType(): "",
        BinaryType(): "",
        DateType(): "0001-01-01",
        TimestampType(): "0001-01-01 00:00:00.000000",
        TimestampNTZType(): "0001-01-01 00:00:00.000000",
    }
    text_exprs = [
        value_text(lowest_value(data_type), data_type) for data_type in expected
    ]
    assert list(spark.range(1).select(*text_exprs).first()) == list(expected.values())


def test_literals_escape_quotes_and_backslashes(spark):
    df = create_df(
        spark, "a bigint, b string, c string", [(2**53 + 1, "12", 'O\'H "x" \\ $0')]
    )
    values = key_values(df.schema, df.columns)
    sql, shell = df.select(format_sql_row(values), format_shell_key(values)).first()
    assert sql == """ROW(9007199254740993,'12','O''H "x" \\\\ $0')"""
    assert shell == '9007199254740993,"12","O\'H \\"x\\" \\\\ $0"'


def test_collation_normalization_only_lowercases_and_trims_trailing_spaces(spark):
    texts = [" ÉTÉ  ", "İI", "ΟΔΟΣ", "Tab\t"]
    df = create_df(spark, "text string", [(text,) for text in texts])
    normalized_df = df.select(normalize_for_collation(col("text")))
    assert [row[0] for row in normalized_df.collect()] == [
        text.rstrip(" ").lower() for text in texts
    ]
