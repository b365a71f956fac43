"""Distributed CRC-32 computation for text that is split across tasks.

A CRC is the remainder of a polynomial division over GF(2). Appending n bytes multiplies the
prefix's CRC by x^(8n), so the CRC of a concatenation is the XOR of the segment CRCs, each
advanced by the number of bytes that follow that segment.
"""

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The generator polynomial and x^8 (a one-byte shift), in CRC-32's bit-reversed notation.
CRC32_POLYNOMIAL = 0xEDB88320
ONE_BYTE_SHIFT = 0x00800000

LENGTH_BITS = 48


def _square_polynomial(polynomial: int) -> int:
    product = 0
    for bit in range(32):
        product = (
            (product >> 1)
            ^ (product & 1) * CRC32_POLYNOMIAL
            ^ (polynomial >> bit & 1) * polynomial
        )
    return product


# Precompute x^(8 * 2^i) for each bit i of a byte length.
_POWERS = list(
    accumulate(
        range(1, LENGTH_BITS),
        lambda power, _: _square_polynomial(power),
        initial=ONE_BYTE_SHIFT,
    )
)


def advance_crc(crc: str, following_bytes: str) -> Column:
    """Return a segment's contribution to the combined CRC. Both arguments name BIGINT columns."""
    powers = ", ".join(f"{power}L" for power in _POWERS)
    return expr(f"""
        IF({following_bytes} = 0, {crc},
           aggregate(
               filter(array({powers}), (power, bit) -> getbit({following_bytes}, bit) = 1),
               {crc},
               (advanced, power) -> aggregate(
                   sequence(0, 31),
                   0L,
                   (product, bit) -> shiftright(product, 1)
                                     ^ ((product & 1) * {CRC32_POLYNOMIAL})
                                     ^ (getbit(power, bit) * advanced))))
    """)
