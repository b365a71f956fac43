"""End-to-end CLI tests, from detecting drift to verifying the repair."""

import re
import shlex
from datetime import date

import pytest

from driftmend.cli import main
from tests.stand_in import FakeDatabase
from tests.support import create_df, collect_sorted_rows, read_output_text

SCHEMA = "id int, name string, note string"


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and stdout."""
    return lambda command: (main(shlex.split(command), spark), capsys.readouterr().out)


def test_compare_script_sync_transfer_and_compare_again(spark, tmp_path, run):
    source_rows = [(1, "a", None), (2, "b", None), (3, "c", None), (4, "d", None)]
    target_rows = [
        (1, "out of range", None),
        (2, "b", "ignored"),
        (4, "D", None),
        (5, "e", None),
    ]
    create_df(spark, SCHEMA, source_rows).write.parquet(f"{tmp_path}/people.parquet")
    create_df(spark, SCHEMA, target_rows).createOrReplaceGlobalTempView("people_copy")
    base_args = f"--source {tmp_path} -s people -k id -l 2 -I note"
    drifted_args = f"{base_args} --target catalog:global_temp -t people_copy"

    assert run(f"check {drifted_args}") == (
        1,
        "3 target rows differ from 3 source rows\n",
    )
    exit_code, stdout = run(f"compare {drifted_args} --progress -o {tmp_path}/reports")
    assert (exit_code, stdout.split(";")[0]) == (1, "1 of 1 chunks mismatch")
    expected_progress = "[false] [    1] -l 2 -u 4 [RowcntSrc: 3, RowcntTgt: 3]\n"
    assert read_output_text(f"{tmp_path}/reports/progress") == expected_progress

    report_path = f"{tmp_path}/reports/rowlevel"
    source_args = f"--source {tmp_path} --table people -k id"
    run(f"script {source_args} -f {report_path} --ops delete -o {tmp_path}/sql")
    assert read_output_text(f"{tmp_path}/sql/scripts") == (
        "-- target\n"
        "DELETE t FROM `people_copy` AS t JOIN (VALUES ROW(5)) AS listed (`id`) USING (`id`);\n"
    )

    assert run(f"sync {drifted_args} -o {tmp_path}/synced") == (
        0,
        "1 inserts, 1 updates, 1 deletes\n",
    )
    run(f"transfer --source {tmp_path}/synced --table people -o {tmp_path}/far")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/far/people_diff_insert")
    ) == [(3, "c", None)]
    repaired_args = f"{base_args} --target {tmp_path}/synced -t target"
    assert run(f"compare {repaired_args} -o {tmp_path}/reports")[0] == 0
    assert run(f"check {repaired_args}") == (0, "3 target rows match 3 source rows\n")


def test_apply_repairs_reordered_key_range_from_report(spark, tmp_path, run):
    schema = "id int, role string, since date, until date"
    early, late = date(1965, 2, 3), date(2020, 1, 31)
    out_of_range_rows = [(1, "Buyer", early, None), (1, "Loader", late, None)]
    source_rows = [
        (2, "Buyer", late, None),
        (3, "Clerk, 2nd", early, None),
        (4, "Loader", early, late),
    ]
    target_rows = [
        *out_of_range_rows,
        source_rows[0],
        (4, "Loader", early, None),
        (5, "Fitter", early, None),
    ]
    for side, rows in (("source", source_rows), ("target", target_rows)):
        create_df(spark, schema, rows).write.parquet(f"{tmp_path}/{side}/roles")
    source_args = f"--source {tmp_path}/source -s roles -k id,role,since"
    drifted_args = f"{source_args} --target {tmp_path}/target -t roles"
    range_args = (
        "-S 2,3 -l Buyer,1969-12-31T19:00:00-05:00 -u Loader,1987-03-10T00:00:00Z -c 2"
    )

    assert run(f"compare {drifted_args} {range_args} -o {tmp_path}/reports")[0] == 1
    apply_result = run(
        f"apply {drifted_args} -f {tmp_path}/reports/rowlevel -o {tmp_path}/synced"
    )
    assert apply_result == (0, "1 inserts, 1 updates, 1 deletes\n")
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/synced/target"))
        == out_of_range_rows + source_rows
    )
    assert (
        run(f"check {source_args} --target {tmp_path}/synced -t target {range_args}")[0]
        == 0
    )


def test_resumed_comparison_includes_results_from_previous_runs(spark, tmp_path, run):
    rows = [(1, 1, "a"), (1, 2, "b"), (2, 1, "c")]
    for name, table_rows in (("items", rows), ("copy", rows[1:])):
        create_df(spark, "a int, b int, name string", table_rows).write.parquet(
            f"{tmp_path}/{name}"
        )
    base_args = f"--source {tmp_path} --target {tmp_path} -s items -t copy -k a,b -c 2"
    compare_command = f"compare {base_args} -o {tmp_path}/reports"

    run(f"{compare_command} --max-rounds 1")
    assert run(f"{compare_command} --resume -I name")[0] == 2
    exit_code, stdout = run(f"{compare_command} --resume --progress")
    assert (exit_code, stdout.split(";")[0]) == (1, "1 of 3 chunks mismatch")
    last_bounds = re.findall(
        r"-l .* -u \S+", read_output_text(f"{tmp_path}/reports/progress")
    )[-1]
    assert run(f"check {base_args} {last_bounds}") == (
        0,
        "1 target rows match 1 source rows\n",
    )


def test_progress_bounds_round_trip_as_cli_arguments(spark, tmp_path, run):
    names = ["", "Clerk, Night Desk", 'Keeper, "A\\B"', "z,"]
    create_df(spark, SCHEMA, [(-7, name, None) for name in names]).write.parquet(
        f"{tmp_path}/items"
    )
    base_args = f"--source {tmp_path} --target {tmp_path} --table items -k id,name -c 2"
    exit_code, stdout = run(f"watch {base_args} --publications 2 -o {tmp_path}/watched")
    assert (exit_code, len(stdout.splitlines())) == (0, 3)
    for bounds in re.findall(r"(-l .*) \[Rowcnt", stdout):
        assert run(f"check {base_args} {bounds}") == (
            0,
            "2 target rows match 2 source rows\n",
        )
    assert run(f"check {base_args} -S 1 -l 1,2")[0] == 2


def test_sync_from_files_reads_jdbc_target_once(spark, tmp_path, run, monkeypatch):
    rows = [("a", n, None) for n in range(50)]
    create_df(spark, "name string, n bigint, value string", rows).write.parquet(
        f"{tmp_path}/items"
    )
    database = FakeDatabase(spark, rows[:-1])
    monkeypatch.setattr(
        "driftmend.cli.Database", lambda spark, url, properties: database
    )
    run(
        f"sync --source {tmp_path} --target jdbc:t --table items -k name,n -l a,40 -o {tmp_path}"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/target")) == rows
    assert database.fetched == len(rows[:-1])


def test_script_and_transfer_repair_jdbc_target(spark, tmp_path, run, monkeypatch):
    source_rows = [
        ("O'Hara", 1, "new"),
        ("O'Hara", 2**53 + 1, None),
        ("Pym", 1, "same"),
    ]
    target_rows = [
        ("O'Hara", 2**53, "left over"),
        ("O'Hara", 2**53 + 1, ""),
        source_rows[2],
    ]
    databases = {
        "jdbc:source": FakeDatabase(spark, source_rows),
        "jdbc:target": FakeDatabase(spark, target_rows),
    }
    monkeypatch.setattr(
        "driftmend.cli.Database", lambda spark, url, properties: databases[url]
    )
    base_args = f"--source jdbc:source --table items -k name,n -o {tmp_path}"

    def run_script_on(side: str) -> None:
        script = read_output_text(f"{tmp_path}/scripts")
        for section in re.findall(rf"(?ms)^-- {side}$(.*?)(?=^--|\Z)", script):
            databases[f"jdbc:{side}"].execute(*section.split(";")[:-1])

    assert run(f"compare {base_args} --target jdbc:target")[0] == 1
    run(f"script {base_args} -f {tmp_path}/rowlevel")
    run_script_on("source")
    monkeypatch.setattr(
        "driftmend.cli.LiveTable.primary_key", lambda table: ["name", "n"]
    )
    run(f"transfer {base_args} --target jdbc:target")
    run_script_on("target")
    assert (
        databases["jdbc:target"].run("FROM items ORDER BY ALL").fetchall()
        == source_rows
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("-k id", "give either --table"),
        ("-k id --table a -s b", "give either --table"),
        ("--table a", "give --keys"),
        ("--table a -k id,day -S 2,1 -l 1", "one value for each of (day, id)"),
    ],
)
def test_rejects_invalid_options_before_opening_tables(
    spark, capsys, options, complaint
):
    assert (
        main(
            shlex.split(f"compare --source none --target none -o none {options}"), spark
        )
        == 2
    )
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize("predicate", ["unknown > 1", "1 / (id - id) > 0"])
def test_query_failure_is_reported_as_error_not_mismatch(
    spark, tmp_path, run, predicate
):
    spark.range(1).write.parquet(f"{tmp_path}/items")
    base_args = f"--source {tmp_path} --target {tmp_path} --table items -k id -l=-5"
    assert run(f"check {base_args} -F '{predicate}'") == (2, "")
