"""What the queries should return, stated in plain DuckDB SQL over the same tables.

``<query>.sql`` is written for clarity, not for scale, and shares no code with the query. It may
use the helpers in ``views`` by their file names, and ``crc32(<column>)``, which DuckDB lacks.
"""

import re
import zlib
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).parent

_ALL_ONES = 0xFFFFFFFF
_CRC_TABLE = [zlib.crc32(bytes([byte]), _ALL_ONES) ^ _ALL_ONES for byte in range(256)]
_CRC32_SQL = rf"""xor({_ALL_ONES}, list_reduce(
    list_transform(regexp_extract_all(hex(encode(\1)), '..'), lambda h: ('0x' || h)::BIGINT),
    lambda crc, byte: xor(crc >> 8, ({_CRC_TABLE})[(xor(crc, byte) & 255) + 1]),
    {_ALL_ONES}))"""


@cache
def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in sorted(folder.glob("*.sql"))
    }


def _resolve_view_dependencies(sql: str, views: dict[str, str]) -> list[str]:
    """The views that a statement needs, each after those that it needs itself."""
    named = [name for name in views if re.search(rf"\b(?:FROM|JOIN) {name}\b", sql)]
    return [
        used
        for name in named
        for used in (*_resolve_view_dependencies(views[name], views), name)
    ]


def inline_sql_dependencies(sql: str) -> str:
    """A statement made self-contained, with the views and the CRC-32 that it uses spelled out."""
    views = _read_sql_files(_SQL_DIR / "views")
    used = [
        f"{name} AS (\n{views[name]})"
        for name in dict.fromkeys(_resolve_view_dependencies(sql, views))
    ]
    statement = f"WITH {', '.join(used)}\nSELECT * FROM (\n{sql})" if used else sql
    return re.sub(r"\bcrc32\(([\w.]+)\)", _CRC32_SQL, statement)


def load_reference_queries() -> dict[str, str]:
    """One self-contained statement per query name."""
    return {
        name: inline_sql_dependencies(sql)
        for name, sql in _read_sql_files(_SQL_DIR).items()
    }
