"""Type compatibility checks for column comparisons."""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructType,
)

_INTEGER_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 20}
_MAX_DECIMAL_DIGITS = 38
_DOUBLE_SAFE_TYPES = (ByteType, ShortType, IntegerType, FloatType)


def can_widen_losslessly(left: DataType, right: DataType) -> bool:
    """Return whether a Spark union widens both types to a common type without data loss."""
    match left, right:
        case (NullType(), _) | (_, NullType()) | (StringType(), StringType()):
            return True
        case IntegralType() | DecimalType(), IntegralType() | DecimalType():
            return (
                sum(map(max, _get_digit_counts(left), _get_digit_counts(right)))
                <= _MAX_DECIMAL_DIGITS
            )
        case (DoubleType(), narrow) | (narrow, DoubleType()):
            return isinstance(narrow, (DoubleType, *_DOUBLE_SAFE_TYPES))
        case ArrayType(), ArrayType():
            return can_widen_losslessly(left.elementType, right.elementType)
        case MapType(), MapType():
            can_widen_keys = can_widen_losslessly(left.keyType, right.keyType)
            return can_widen_keys and can_widen_losslessly(
                left.valueType, right.valueType
            )
        case StructType(), StructType() if left.names == right.names:
            return all(
                can_widen_losslessly(left[n].dataType, right[n].dataType)
                for n in left.names
            )
    return left == right


def _get_digit_counts(data_type: DataType) -> tuple[int, int]:
    """Return the number of digits before and after the decimal point for a numeric type."""
    if isinstance(data_type, DecimalType):
        return data_type.precision - data_type.scale, data_type.scale
    return _INTEGER_DIGITS[type(data_type)], 0
