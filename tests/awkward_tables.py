"""A small staff database of edge-case test data.

All names, accounts and malformed lines are synthetic.
"""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from driftmend.queries.staff import EMPLOYEE_SCHEMA, SPECS
from tests.support import create_arrow_table

LOWEST = -(2**63)
HIGHEST = 2**63 - 1
BEYOND_DOUBLE = 2**53 + 1
OLD, RECENT = date(1965, 2, 3), date(2020, 1, 31)
# This local time does not exist in America/New_York, the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
NAN, INFINITY = float("nan"), float("inf")

_TITLES_SCHEMA = "emp_no bigint, title string, from_date date, to_date date"
_PAYROLL_SCHEMA = (
    "dept_no string, emp_no bigint, posted_at timestamp_ntz, line_no bigint, pay_code string, "
    "amount decimal(12,2), hours_worked double, approved boolean, memo string, receipt binary, "
    "labels array<string>, bank struct<branch: string, account: string>"
)


def make_employee_row(
    emp_no, first="Ana", middle=None, last="Bell", hired=RECENT, notes=None
):
    return (emp_no, OLD, first, middle, last, "F", hired, notes)


def _build_employee_rows():
    source = [
        make_employee_row(LOWEST + 1),
        make_employee_row(-5, first=None, middle="Cy"),
        make_employee_row(1, first="a#", middle="b"),
        make_employee_row(2, notes=""),
        make_employee_row(3, notes='NULL, "quoted"\\\t\r\nnext\rline\n '),
        make_employee_row(4, middle="Di"),
        make_employee_row(5, middle="Di", hired=None),
        make_employee_row(6, last="\u00e9", notes="NULL"),
        make_employee_row(7, first=" padded ", last="\\"),
        (8, None, None, None, None, None, None, None),
        make_employee_row(479950, first="Eve"),
        make_employee_row(BEYOND_DOUBLE, first="Moved"),
        make_employee_row(BEYOND_DOUBLE + 2, notes="long " * 5000),
        make_employee_row(HIGHEST - 1),
    ]
    target = [
        make_employee_row(LOWEST),
        make_employee_row(LOWEST + 1),
        make_employee_row(-5, first="Cy"),
        make_employee_row(1, first="a", middle="#b"),
        make_employee_row(2),
        make_employee_row(4, middle="Di", hired=OLD),
        make_employee_row(5, middle="Di"),
        make_employee_row(6, last="e\u0301"),
        (9, None, None, None, None, None, None, None),
        make_employee_row(479950, first="EVE"),
        make_employee_row(BEYOND_DOUBLE + 1, first="Moved"),
        make_employee_row(BEYOND_DOUBLE + 2, notes="long " * 4999),
        make_employee_row(HIGHEST - 1),
        make_employee_row(HIGHEST, first="Moved", last=None),
    ]
    return source, target


def _build_title_rows():
    shared = [(2, "Dispatcher", date(1968, 1, 1), None), (5, "\uff21", OLD, None)]
    source = [
        (2, "", OLD, None),
        (2, "Courier", date(2023, 12, 31), None),
        (2, "Courier", date(2024, 1, 1), None),
        (3, "Dispatcher", date(2015, 1, 1), RECENT),
        (3, "Loader", date(2023, 1, 1), None),
        (4, 'Keeper, "A\\B" O\'Hara', OLD, None),
        (5, "\U0001f600", OLD, None),
        (BEYOND_DOUBLE, "123", OLD, RECENT),
    ]
    target = [
        (1, "Courier", RECENT, None),
        (2, "Dispatcher", date(1967, 12, 31), None),
        (2, "Dispatcher", RECENT, None),
        (2, "dispatcher", date(1968, 1, 1), None),
        (3, "Dispatcher  ", date(2015, 1, 1), RECENT),
        (3, "Loader", date(2023, 1, 1), RECENT),
        (3, "Loader", date(2023, 1, 2), None),
        (BEYOND_DOUBLE + 1, "123", OLD, RECENT),
    ]
    return shared + source, shared + target


def make_payroll_row(
    line_no, dept="d128", at=DST_GAP_TIMESTAMP, amount="-0.50", hours=1.0, **overrides
):
    defaults = {
        "approved": True,
        "memo": None,
        "receipt": None,
        "labels": None,
        "bank": None,
    }
    key = (dept, 10000, at, line_no)
    return (
        *key,
        "BASE",
        amount and Decimal(amount),
        hours,
        *(defaults | overrides).values(),
    )


def _build_payroll_rows():
    row_pairs = [
        (make_payroll_row(1, hours=NAN), make_payroll_row(1, hours=NAN)),
        (make_payroll_row(2, hours=0.0), make_payroll_row(2, hours=-0.0)),
        (make_payroll_row(3, hours=INFINITY), make_payroll_row(3, hours=INFINITY)),
        (make_payroll_row(4, hours=0.00005), make_payroll_row(4, hours=0.0001)),
        (make_payroll_row(5, hours=-0.00004), make_payroll_row(5, hours=None)),
        (make_payroll_row(6, hours=1e14), make_payroll_row(6, hours=NAN)),
        (
            make_payroll_row(7, labels=["a", None]),
            make_payroll_row(7, labels=[None, "a"]),
        ),
        (make_payroll_row(8, labels=[]), make_payroll_row(8, labels=None)),
        (make_payroll_row(9, labels=[None]), make_payroll_row(9, labels=[])),
        (make_payroll_row(10, bank=(None, None)), make_payroll_row(10, bank=None)),
        (
            make_payroll_row(11, bank=("x", None)),
            make_payroll_row(11, bank=(None, "x")),
        ),
        (
            make_payroll_row(12, memo="", receipt=b""),
            make_payroll_row(12, receipt=b"\x00\xff"),
        ),
        (
            make_payroll_row(13, amount="9999999999.99"),
            make_payroll_row(13, amount=None, approved=None),
        ),
        (
            make_payroll_row(14, at=DST_GAP_TIMESTAMP.replace(microsecond=1)),
            make_payroll_row(14),
        ),
        (
            make_payroll_row(15, at=DST_GAP_TIMESTAMP.replace(microsecond=999999)),
            make_payroll_row(15),
        ),
        (make_payroll_row(15), make_payroll_row(15, memo="second version")),
        (
            make_payroll_row(16, at=datetime(2024, 9, 1)),
            make_payroll_row(16, dept="d'\\1"),
        ),
        (
            make_payroll_row(17, at=datetime(1969, 12, 31, 23, 59, 59, 500000)),
            make_payroll_row(17, dept=None),
        ),
    ]
    extra_rows = [
        make_payroll_row(1, hours=NAN),
        make_payroll_row(2, hours=0.0),
        make_payroll_row(None),
        make_payroll_row(18, at=None),
    ]
    target = [row for _, row in row_pairs] + extra_rows
    loaded_rows = [(*row, datetime(2025, 1, 1 + i % 5)) for i, row in enumerate(target)]
    return [row for row, _ in row_pairs], loaded_rows + loaded_rows[-2:]


def make_report_line(
    table, chunk_index, lower, upper, at="2025-03-09T01:59:59.5-05:00", **diff
):
    """Build a JSON report line. Passing ``diff`` (a list of keys per op) marks it as a mismatch."""
    record = {
        "match": not diff,
        "chunkidx": chunk_index,
        "timestampsrc": at,
        "elapsedmssrc": chunk_index % 7,
        "elapsedmstgt": 9,
        "tablesrc": table,
        "tabletgt": f"{table}_copy",
        "rowcntsrc": 10 + chunk_index % 3,
        "rowcnttgt": 10,
        "lastpkfieldupperboundary": upper,
        "lowerboundary": lower,
    }
    entries_by_op = {
        op: [{"rowhash": 1, "allpkcolumnvalues": key} for key in diff.get(op, [])]
        or None
        for op in ("insert", "update", "delete")
    }
    return json.dumps(record | ({"diff": entries_by_op} if diff else {}))


def _build_report_lines():
    quoted_key = [4, 'Keeper, "A\\B" O\'Hara', "1965-02-03"]
    rerun_at = "2025-03-10T02:30:00Z"
    first_line = make_report_line(
        "employees", 1, [LOWEST], 3, insert=[[3], [2]], update=[[3], [404]]
    )
    second_line = make_report_line(
        "employees", 2, [3], HIGHEST, insert=[[3], [BEYOND_DOUBLE]], delete=[[4]]
    )
    titles_line = make_report_line(
        "titles",
        123456,
        quoted_key[1:],
        "1970-01-01",
        insert=[quoted_key, quoted_key],
        update=[quoted_key],
    )
    numeric_key = [BEYOND_DOUBLE, "123", "1965-02-03"]
    numeric_line = make_report_line(
        "titles", 7, numeric_key[1:], "1966-01-01", insert=[numeric_key]
    )
    rerun_line = make_report_line(
        "employees", 1, [9], 2, rerun_at, delete=[[7], [9]], update=[[9], [2], [8]]
    )
    empty_diff_line = make_report_line("employees", 2, [2], 2, rerun_at, update=[])
    lines = [
        (1, "chunk", 1, first_line),
        (1, "chunk", 2, second_line),
        (1, "chunk", 2, second_line),
        (1, "chunk", 3, second_line[:-1]),
        (1, "chunk", 4, second_line + second_line),
        (1, "chunk", 6, f" {second_line} "),
        (1, "rowlevel", 1, first_line),
        (1, "rowlevel", 2, second_line),
        (1, "rowlevel", 2, second_line),
        (2, "chunk", 2, titles_line),
        (2, "rowlevel", 1, titles_line),
        (2, "rowlevel", 2, numeric_line),
        (3, "chunk", 1, rerun_line),
        (3, "chunk", 2, empty_diff_line),
        (3, "rowlevel", 1, rerun_line),
        (3, "rowlevel", 2, empty_diff_line),
    ]
    single_quoted = first_line.replace('"', "'")
    malformed_lines = [
        "",
        "null",
        "7",
        f"[{first_line}]",
        f"{first_line},{first_line}",
        f"{first_line} x",
        single_quoted,
    ]
    lines += [(3, "rowlevel", 3 + i, text) for i, text in enumerate(malformed_lines)]
    # Runs whose first missing line falls on either side of a 64-bit word boundary.
    for run_id, gap in ((4, 64), (5, 65), (6, 129)):
        line_numbers = [n for n in range(1, gap + 2 * (run_id < 6)) if n != gap]
        lines += [
            (run_id, "chunk", n, make_report_line("employees", n, [n], n + 1))
            for n in line_numbers
        ]
    return [
        (run_id, report, line_no, DST_GAP_TIMESTAMP, text)
        for run_id, report, line_no, text in lines
    ]


def _build_request_rows():
    def make_request(
        table="employees", source=None, target=None, chunk_size=None, **options
    ):
        option_values = [
            options.get(name) for name in ("lower", "upper", "sequence", "ignore")
        ]
        return (table, source, target, chunk_size, *option_values)

    timestamp_strings = [
        "2020-01-31",
        "2024-03-10 02:30:00",
        "2020-01-31T08:30:00.123456789Z",
        "2020-01-31T23:30:00-00:45",
        "2020-01-01 00:10:00.5 +0530 IST",
        "2020-02-30",
        "0000-00-00",
        "2020-01-31 24:00:00",
        "2020-01-31 08:30:60",
        "2020-01-31T08:30:00",
        "2020-01-31 08:30:00Z",
        "2020-1-31",
        " 2020-01-31",
        "",
    ]
    requests = [
        make_request(),
        make_request(
            lower=str(LOWEST),
            upper=str(HIGHEST),
            chunk_size=2**31 - 1,
            ignore="notes,emp_no",
        ),
        make_request(lower="+002", upper="2", chunk_size=-3),
        make_request(lower="9", upper="-9"),
        make_request(lower=str(HIGHEST), chunk_size=0),
        make_request(lower=str(HIGHEST + 1)),
        make_request(lower="5\n", upper=" 5"),
        make_request(ignore="first_name,middle_name,first_name"),
        make_request(ignore="first_name, last_name,Notes"),
        make_request(lower=",".join(timestamp_strings), upper="1e3,٣"),
        make_request("titles", sequence="03,1", lower="a"),
        make_request("titles", sequence="1,01", upper="a"),
        make_request("titles", sequence="99999999999999999999"),
        make_request("titles", sequence="+1,"),
        make_request("wide"),
        make_request("wide", sequence="5,4,3,2"),
        make_request("keyless", source="other"),
        make_request("", source="Employees", target="employees"),
        make_request(None, target="employees"),
        make_request("", source="", target=""),
    ]
    return [
        (request_id, DST_GAP_TIMESTAMP, *row) for request_id, row in enumerate(requests)
    ]


def _build_staging_lines():
    records = [
        "emp_no,birth_date,first_name,middle_name,last_name,gender,hire_date,notes",
        '1,1965-02-03,"a,""b""\n","", c ,F,,\\',
        '"+1",,again,,,,,',
        "2,2020-02-30,,,,,,",
        "2,,,,,,2020-02-29,",
        '3,"",,,,,,',
        "1e3,,,,,,,",
        ",,,,,,,",
        f"{HIGHEST + 1},,,,,,,",
        f'{BEYOND_DOUBLE},,,,,,,"{"x," * 20000}"',
        '4,,,,,,,"' + '""' * 20000 + '"',
        "5,,,,,,",
        "5,,,,,,,,",
        '5,,"open,,,,,',
        '5,,mis"placed,,,,,',
        '5,,"closed"early,,,,,',
        "",
    ]
    lines = [
        (1, record_no, "insert", DST_GAP_TIMESTAMP, record)
        for record_no, record in enumerate(records)
    ]
    return [*lines, lines[1], (2, 1, "update", DST_GAP_TIMESTAMP, "2,,newer,,,,,")]


def _build_change_rows():
    def make_change(change_id, op, day, row):
        changed_at = datetime(2025, 3, day)
        values = [None] * 7 if op == "delete" else row[1:]
        return (change_id, row[0], op, changed_at, changed_at, *values)

    changes = [
        make_change(1, "update", 14, make_employee_row(479950, first="Eve")),
        make_change(2, "delete", 14, make_employee_row(9)),
        make_change(3, "delete", 14, make_employee_row(8)),
        make_change(4, "update", 14, make_employee_row(2, notes="older")),
        make_change(5, "delete", 15, make_employee_row(1)),
        make_change(6, "insert", 17, make_employee_row(1, first="a", middle="#b")),
        make_change(7, "insert", 15, make_employee_row(100)),
        make_change(8, "delete", 15, make_employee_row(100)),
        make_change(9, "update", 18, make_employee_row(HIGHEST - 1)),
        make_change(10, "update", 17, make_employee_row(101, first="later day")),
        make_change(11, "update", 15, make_employee_row(101, first="higher id")),
    ]
    return changes + changes[:2]


def _build_catalog_rows():
    columns_by_table = {
        "employees": [column.split()[0] for column in EMPLOYEE_SCHEMA.split(", ")],
        "titles": ["emp_no", "title", "from_date", "to_date"],
        "wide": ["a", "b", "c", "d", "e"],
        "keyless": ["a"],
    }
    data_types = [
        "bigint",
        "varchar",
        "date",
        "datetime",
        "decimal",
        "point",
        "text",
        "year",
    ]
    column_rows = [
        ("src", table, "BASE TABLE", column, position + 1, data_types[position])
        for table in columns_by_table
        for position, column in enumerate(columns_by_table[table])
    ] + [
        ("tgt", "wide", "BASE TABLE", "A", 1, "bigint"),
        ("tgt", "wide", "BASE TABLE", "c", 2, "char"),
        ("tgt", "keyless", "VIEW", "a", 1, "bigint"),
        ("tgt", "extra", "BASE TABLE", "a", 1, "int"),
    ]
    primary_keys = {name: spec.keys for name, spec in SPECS.items()} | {
        "wide": columns_by_table["wide"]
    }
    index_rows = [
        ("src", table, "PRIMARY", position + 1, column)
        for table in primary_keys
        for position, column in enumerate(primary_keys[table])
    ] + [("src", "keyless", "primary", 1, "a"), ("tgt", "extra", "PRIMARY", 1, None)]
    return column_rows, index_rows


def write_edge_case_tables(output_dir: Path, emptied: tuple[str, ...] = ()) -> Path:
    """Write all tables as Parquet. Tables whose names end with a suffix in ``emptied`` are empty."""
    employees = _build_employee_rows()
    titles = _build_title_rows()
    payroll = _build_payroll_rows()
    catalog = _build_catalog_rows()
    table_id_schema = "table_schema string, table_name string"
    tables = {
        "employees_src": (EMPLOYEE_SCHEMA, employees[0]),
        "employees_tgt": (EMPLOYEE_SCHEMA, employees[1]),
        "titles_src": (_TITLES_SCHEMA, titles[0]),
        "titles_tgt": (_TITLES_SCHEMA, titles[1]),
        "payroll_src": (_PAYROLL_SCHEMA, payroll[0]),
        "payroll_tgt": (f"{_PAYROLL_SCHEMA}, loaded_at timestamp_ntz", payroll[1]),
        "catalog_columns": (
            f"{table_id_schema}, table_type string, column_name string, ordinal_position bigint, "
            "data_type string",
            catalog[0],
        ),
        "catalog_indexes": (
            f"{table_id_schema}, index_name string, seq_in_index bigint, column_name string",
            catalog[1],
        ),
        "diff_requests": (
            "request_id bigint, submitted_at timestamp_ntz, table_name string, "
            "source_table string, target_table string, chunk_size int, lower_boundary string, "
            "upper_boundary string, key_sequence string, ignore_fields string",
            _build_request_rows(),
        ),
        "report_lines": (
            "run_id bigint, report string, line_no bigint, received_at timestamp_ntz, line string",
            _build_report_lines(),
        ),
        "staging_lines": (
            "dump_id bigint, record_no bigint, op string, received_at timestamp_ntz, record string",
            _build_staging_lines(),
        ),
        "employee_changes": (
            "change_id bigint, emp_no bigint, op string, changed_at timestamp_ntz, "
            f"received_at timestamp_ntz, {EMPLOYEE_SCHEMA.removeprefix('emp_no bigint, ')}",
            _build_change_rows(),
        ),
    }
    for name, (schema, rows) in tables.items():
        arrow_table = create_arrow_table(schema, [] if name.endswith(emptied) else rows)
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return output_dir
