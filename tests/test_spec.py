"""Test option parsing and validation, which happen before any data is read."""

from contextlib import nullcontext
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from driftmend import CompareSpec, TablePair, row_diff
from driftmend.errors import OptionError, SchemaError
from driftmend.functions.parsing import format_boundary_value
from driftmend.spec import normalize_ops
from tests.support import create_df, create_table_pair


@pytest.mark.parametrize(
    "options",
    [
        {"keys": []},
        {"keys": "id"},
        {"keys": ["a", "a"]},
        {"key_sequence": [0]},
        {"key_sequence": [4]},
        {"key_sequence": [2, 2]},
        {"lower": [1, 2]},
        {"lower": [1, None, 3]},
        {"key_sequence": [2, 3], "upper": [1, 2, 3]},
        {"coverage": "target"},
        {"match_on": "luck"},
    ],
    ids=str,
)
def test_rejects_invalid_options(options):
    with pytest.raises(OptionError):
        CompareSpec(**{"keys": ["a", "b", "c"]} | options)


def test_parses_options_from_text():
    spec = CompareSpec.from_text(
        ["id", "title", "day"],
        key_sequence="2,3",
        lower='"Clerk, Night Desk",1970-01-01',
        ignore="a, b",
        chunk_size=-1,
    )
    assert (spec.working_key, spec.tie_breakers) == (["title", "day"], ["id"])
    assert spec.lower == ("Clerk, Night Desk", "1970-01-01")
    assert (spec.upper, spec.ignore, spec.chunk_size) == ((), ("a", " b"), 2)
    with pytest.raises(OptionError):
        CompareSpec.from_text(["id"], key_sequence="first")


def test_normalize_ops_returns_sync_order_and_rejects_empty_or_unknown_ops():
    assert normalize_ops({"update", "delete"}) == ["delete", "update"]
    for invalid_ops in ([], ["upsert"]):
        with pytest.raises(OptionError):
            normalize_ops(invalid_ops)


@pytest.mark.parametrize(
    ("value", "data_type", "expected"),
    [
        (2**63 - 1, LongType(), "9223372036854775807"),
        ("1969-12-31T19:00:00-05:00", DateType(), "1969-12-31"),
        (date(1965, 2, 3), DateType(), "1965-02-03"),
        ("2020-01-31", TimestampNTZType(), "2020-01-31 00:00:00"),
        ("2020-01-31T08:30:00Z", TimestampType(), "2020-01-31 08:30:00"),
        (
            "2020-01-31 08:30:00.123456789 -0500 EST",
            TimestampType(),
            "2020-01-31 13:30:00.123456",
        ),
        (
            datetime(2020, 1, 31, 8, tzinfo=UTC),
            TimestampNTZType(),
            "2020-01-31 08:00:00",
        ),
    ],
)
def test_formats_boundary_values_for_column_type(value, data_type, expected):
    assert format_boundary_value(value, StructField("key", data_type)) == expected


@pytest.mark.parametrize(
    ("value", "data_type"),
    [
        ("12e4", LongType()),
        (" 7", LongType()),
        (128, ByteType()),
        ("1; DROP TABLE items", DecimalType()),
        ("2020-02-30", DateType()),
        ("2020-01-31 24:00:00", TimestampType()),
    ],
)
def test_rejects_boundary_values_invalid_for_column_type(value, data_type):
    with pytest.raises(OptionError):
        format_boundary_value(value, StructField("key", data_type))


def test_column_missing_from_target_raises_unless_ignored(spark):
    pair = create_table_pair(spark, "id int, a int, b int", [], [])
    missing_column_pair = pair.with_target(pair.target.drop("b"))
    assert CompareSpec(["id"], ignore=["b", "A"]).compared_columns(
        missing_column_pair
    ) == ["id", "a"]
    with pytest.raises(SchemaError, match="items_copy lacks the columns b"):
        CompareSpec(["id"]).check(missing_column_pair)


@pytest.mark.parametrize(
    ("key", "value"), [("id", "OP"), ("lower", "note"), ("id", "a.b")]
)
def test_rejects_reserved_or_dotted_column_names(spark, key, value):
    pair = create_table_pair(spark, f"{key} int, `{value}` int", [], [])
    with pytest.raises(SchemaError, match="rename the columns"):
        CompareSpec([key]).check(pair)


def test_rejects_collated_key(spark):
    pair = create_table_pair(spark, "name string", [], [])
    case_insensitive_df = pair.target.selectExpr("collate(name, 'UTF8_LCASE') AS name")
    with pytest.raises(SchemaError, match="keys compare exactly"):
        CompareSpec(["name"]).check(pair.with_target(case_insensitive_df))


@pytest.mark.parametrize(
    ("one", "other", "is_lossless"),
    [
        ("int", "bigint", True),
        ("bigint", "decimal(12,2)", True),
        ("int", "double", True),
        ("array<float>", "array<double>", True),
        ("string", "int", False),
        ("bigint", "double", False),
        ("decimal(38,0)", "decimal(5,2)", False),
        ("timestamp", "timestamp_ntz", False),
        ("struct<a: bigint>", "struct<a: float>", False),
    ],
)
def test_comparison_requires_lossless_type_widening(spark, one, other, is_lossless):
    pair = TablePair(
        *(
            create_df(spark, f"id int, value {data_type}", [])
            for data_type in (one, other)
        )
    )
    with (
        nullcontext()
        if is_lossless
        else pytest.raises(SchemaError, match="value has the types")
    ):
        row_diff(pair, CompareSpec(["id"]))


def test_parses_quoted_and_unquoted_boundaries():
    def parse_lower_bound(text: str, columns: str) -> tuple:
        schema = StructType().add("a", "string").add("b", "string").add("n", "long")
        return CompareSpec.from_text(
            list(columns), lower=text, layout=lambda: schema
        ).lower

    assert parse_lower_bound(r'"x, \"y\" \\","",7', "abn") == ('x, "y" \\', "", "7")
    assert parse_lower_bound('x, "y",7', "an") == ('x, "y"', "7")
    assert parse_lower_bound(",7", "an") == ("", "7")
    with pytest.raises(OptionError, match="ambiguous"):
        parse_lower_bound("x,y,z", "ab")
