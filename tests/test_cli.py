"""End-to-end CLI tests, from ingesting a drop folder to printing reports."""

from __future__ import annotations

import shlex

import pytest

from parcel_ledger.cli import main
from parcel_ledger.sources.warehouse import Warehouse
from tests.builders import (
    write_drop_files,
    raw_values,
    make_valid_line,
    workbook,
    write_store,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> tuple[int, str]:
        exit_code = main(shlex.split(command))
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_end_to_end_from_workbooks_to_reports(spark, run, tmp_path, caplog):
    readable_workbook = workbook(
        raw_values(**make_valid_line(net_amount="12.5")), raw_values(net_amount="?")
    )
    inbox = write_drop_files(
        tmp_path / "inbox",
        {"a.xlsx": readable_workbook, "copy.xlsx": readable_workbook},
    )
    store_arg = f"--store {tmp_path}/store"
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"

    assert run(f"run {inbox} {store_arg} {warehouse_arg}")[0] == 0
    assert "curated_invoice_lines fails not_null on net_amount" in caplog.text
    assert (
        Warehouse(spark, f"{tmp_path}/warehouse")
        .read("audit", "quality_report")
        .count()
        == 45
    )
    assert "12.500000" in run(f"show weekly_spend {warehouse_arg}")[1]
    assert "12.500000" in run(f"query account_statement {store_arg}")[1]
    assert (
        "has 1 rows"
        in run(f"follow shipment_cost {store_arg} --output {tmp_path}/live")[1]
    )
    assert (
        "has 1 rows"
        in run(f"refresh shipment_cost {store_arg} --output {tmp_path}/merged")[1]
    )
    statement = "SELECT max(status), sum(net_amount) FROM staged_loads JOIN curated_invoice_lines"
    assert (
        "SUCCESS"
        in run(f'sql "{statement} USING (load_event_id)" {store_arg} {warehouse_arg}')[
            1
        ]
    )

    exit_code, output = run(f"check {store_arg}")
    assert exit_code == 1 and "3 checks failed" in output
    exit_code, output = run(f"build {store_arg} {warehouse_arg}")
    assert exit_code == 1 and "cannot be read: '?'" in output
    assert run(f"build {store_arg} {warehouse_arg} --quarantine")[0] == 0

    # Synthetic corrupt files.
    corrupt_files = {f"broken {n}.xlsx": b"no archive" for n in range(25)}
    write_drop_files(tmp_path / "inbox", corrupt_files)
    for command in (
        f"ingest {inbox} {store_arg}",
        f"run {inbox} {store_arg} {warehouse_arg}",
    ):
        exit_code, output = run(command)
        assert exit_code == 1 and all(
            f"FAILED {name}: BadZipFile" in output for name in corrupt_files
        )
    statement = "SELECT count(*) FROM ingest_results WHERE outcome = 'FAILED'"
    assert "|50 " in run(f'sql "{statement}" {store_arg} {warehouse_arg}')[1]

    exit_code, output = run(f"compact {store_arg}")
    assert exit_code == 0 and len(output.splitlines()) == 6
    assert "FAILED" in run(f"query ingest_status {store_arg}")[1]


@pytest.mark.parametrize(
    "command",
    [
        "ingest {0} --store {0}",
        "ingest-new {0} --store {0} --checkpoint {0}",
        "publish --store {0} --warehouse {0}",
        "show weekly_spend --warehouse {0}",
    ],
)
def test_missing_path_is_reported_without_traceback(run, tmp_path, command):
    exit_code, output = run(command.format(tmp_path / "missing"))
    assert exit_code == 2 and output.startswith("error:")


@pytest.mark.parametrize("statement", ["SELEC 1", "SELECT typo FROM staged_loads"])
def test_invalid_sql_is_reported_in_one_line(run, tmp_path, statement):
    store_path = write_store(tmp_path, [])
    exit_code, output = run(
        f'sql "{statement}" --store {store_path} --warehouse {store_path}/published'
    )
    assert (
        exit_code == 2 and output.startswith("error:") and len(output.splitlines()) == 1
    )
