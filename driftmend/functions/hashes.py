"""Row hashing functions.

``row_hash``
    The CRC-32 used in reports, which a MySQL server can also compute. It skips nulls and does
    not escape its separator, so distinct rows can collide.
``strict_digest``
    The SHA-256 of an unambiguous row serialization.
``fingerprint``
    The first 128 bits of ``strict_digest``, as two integers shuffled in place of the row's values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    conv,
    crc32,
    lit,
    octet_length,
    sha2,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from driftmend.functions.text import serialize_row, sorted_map_entries, value_text


def row_hash(schema: StructType, columns: Sequence[str]) -> Column:
    """Return the unsigned CRC-32 of the serialized row."""
    return crc32(serialize_row(schema, columns))


def key_hash(key_schema: StructType, seed: int = 0) -> Column:
    """Hash the key consistently across tables, even if their integer widths differ."""
    return xxhash64(
        lit(seed), *(col(key.name).try_cast(key.dataType) for key in key_schema)
    )


def fingerprint(schema: StructType, columns: Sequence[str]) -> tuple[Column, Column]:
    """Hash ``columns`` to two 64-bit integers that resist collisions, even for crafted input.

    Equality is null-safe at every nesting level, array order matters, NaN equals NaN and -0.0
    equals 0.0. Fingerprints are comparable only between columns of the same types.
    """
    digest = strict_digest(schema, columns)
    high_bits, low_bits = (conv(digest.substr(start, 16), 16, -10) for start in (1, 17))
    return high_bits.cast("bigint"), low_bits.cast("bigint")


def strict_digest(schema: StructType, columns: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of an unambiguous row serialization."""
    return sha2(
        concat(*(_encode_length_prefixed(col(c), schema[c].dataType) for c in columns)),
        256,
    )


def _encode_length_prefixed(value: Column, data_type: DataType) -> Column:
    """Encode as self-delimiting text: ``N`` for null, ``length:text``, or brackets if nested."""
    match data_type:
        case StructType():
            fields = [
                _encode_length_prefixed(value[field.name], field.dataType)
                for field in data_type
            ]
            encoded = when(value.isNotNull(), concat(lit("["), *fields, lit("]")))
        case ArrayType(elementType=element_type):
            elements = transform(
                value, lambda item: _encode_length_prefixed(item, element_type)
            )
            encoded = concat(lit("["), array_join(elements, ""), lit("]"))
        case MapType():
            return _encode_length_prefixed(*sorted_map_entries(value, data_type))
        case FloatType() | DoubleType():
            # Adding zero normalizes -0.0 to 0.0; the cast preserves full precision.
            return _encode_length_prefixed((value + 0.0).cast("string"), StringType())
        case VariantType():
            return _encode_length_prefixed(to_json(value), StringType())
        case _:
            text = value_text(value, data_type).cast("string")
            encoded = concat(octet_length(text).cast("string"), lit(":"), text)
    return coalesce(encoded, lit("N"))
