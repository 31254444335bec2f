"""Test that incremental refreshes and streaming jobs match a full rebuild, even after failures."""

from __future__ import annotations

import posixpath
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from parcel_ledger.errors import LedgerError
from parcel_ledger.plans.refresh import (
    ShipmentCostTable,
    WeeklySpendTable,
    merge_new_loads,
)
from parcel_ledger.queries import reports
from parcel_ledger.queries.inputs import load_lines
from parcel_ledger.queries.lines import CURATED_INVOICE_LINES_SQL
from parcel_ledger.schemas import (
    INVOICE_ROW_SCHEMA,
    LOAD_EVENT_SCHEMA,
    LOAD_UPDATE_SCHEMA,
)
from parcel_ledger.sources import upsert_table
from parcel_ledger.sources.tables import read_table, table_path
from parcel_ledger.sources.upsert_table import UpsertTable
from parcel_ledger.streaming import committed
from parcel_ledger.streaming import lines as streams
from parcel_ledger.streaming.load_state import stream_load_state
from parcel_ledger.streaming.runner import read_stream
from tests.builders import make_load_event, make_df, make_raw_rows, make_valid_line
from tests.comparison import assert_matches_sql
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


def split_into_thirds(df):
    return [df.filter(pmod("bronze_row_id", lit(3)) == bucket) for bucket in range(3)]


def fail_after_next_upsert(patch):
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    patch.setattr(UpsertTable, "upsert", upsert_then_fail)


def test_upserts_are_atomic_ordered_and_idempotent(spark, tmp_path):
    schema = StructType.fromDDL("key string, value int")
    table = UpsertTable(spark, str(tmp_path), schema, ["key"])
    assert table.read().collect() == []

    table.upsert(make_df(spark, [("a", 1), (None, 1)], schema), 1)
    table.upsert(make_df(spark, [("a", 9)], schema), 1)
    # Simulate partial output from a job that crashed mid-write.
    (tmp_path / "batch-3").mkdir()
    (tmp_path / "batch-3" / "part-0.parquet").write_bytes(b"half a file")
    assert set(table.read().collect()) == {("a", 1, 1), (None, 1, 1)}

    table.upsert(make_df(spark, [(None, 3), ("b", 3)], schema), 3)
    with pytest.raises(ValueError, match="too late"):
        table.upsert(make_df(spark, [("a", 2)], schema), 2)
    committed_folders = sorted(
        f"file:{marker.parent}" for marker in tmp_path.glob("batch-*/_SUCCESS")
    )
    assert table.compact() == committed_folders and len(committed_folders) == 2
    assert (tmp_path / "batch-3" / "part-0.parquet").exists()
    table.upsert(make_df(spark, [("b", 4)], schema), 4)
    assert set(table.read().collect()) == {("a", 1, 1), (None, 3, 3), ("b", 4, 4)}
    assert table.versions().count() == 4


def count_scanned_rows(df) -> int:
    """Return the number of rows the Parquet scan outputs after data skipping."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    scan.executeColumnar().count()
    return scan.metrics().apply("numOutputRows").value()


def test_compaction_bounds_folder_count_and_lookup_uses_data_skipping(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert_table, "MAX_LIVE_FOLDERS", 3)
    unsorted_df = spark.range(400_000).select((col("id") * 7919 % 400_000).alias("id"))
    table = UpsertTable(spark, str(tmp_path), unsorted_df.schema, ["id"])
    table.upsert(unsorted_df.coalesce(1), 0)
    for batch_id in range(1, 9):
        table.upsert(spark.range(batch_id, 10), batch_id)
    folders = {posixpath.dirname(file) for file in table.versions().inputFiles()}
    assert len(folders) <= 3 and any("/batch-0-" in folder for folder in folders)
    assert all(map(table.has_batch, range(9))) and table.read().count() == 400_000

    matched_df = table.lookup(
        make_df(spark, [(0,), (3,), (9,), (399_999,), (-1,)], "id long")
    )
    assert sorted(matched_df.collect()) == [(0, 0), (3, 3), (9, 8), (399_999, 0)]
    assert count_scanned_rows(matched_df) < 50_000


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (ShipmentCostTable, reports.SHIPMENT_COST_SQL),
        (WeeklySpendTable, reports.WEEKLY_SPEND_SQL),
    ],
    ids=["shipment_cost", "weekly_spend"],
)
def test_incremental_refresh_matches_full_rebuild(
    spark, folder, tmp_path, monkeypatch, kind, sql
):
    lines_df = load_lines(spark, folder)
    first_df, second_df, third_df = split_into_thirds(lines_df)
    table = kind(spark, str(tmp_path))
    table.apply(first_df, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_next_upsert(patch)
        table.apply(second_df, 2)

    table = kind(spark, str(tmp_path))
    table.apply(second_df, 2)
    table.compact()
    for batch_id, batch_df in [(3, third_df), (3, third_df), (4, lines_df.limit(0))]:
        table.apply(batch_df, batch_id)
    assert table.read().agg(F.max("last_batch")).first()[0] == 3
    assert_matches_sql(table.read().drop("last_batch"), sql, folder)


@pytest.mark.parametrize(
    ("kind", "amount"),
    [
        (ShipmentCostTable, "total_shipment_cost"),
        (WeeklySpendTable, "total_net_amount"),
    ],
)
def test_each_load_is_merged_once_and_only_after_it_succeeds(
    spark, store, tmp_path, monkeypatch, kind, amount
):
    def record_loads(*load_events):
        store.record_loads(make_df(spark, load_events, LOAD_EVENT_SCHEMA))

    def merge():
        report_df = merge_new_loads(store, kind(spark, str(tmp_path / "report")))
        return [(row[amount], row.last_batch) for row in report_df.collect()]

    rows = [
        make_raw_rows([make_valid_line(net_amount=10**n)], f"L{n}", first_id=n)[0]
        for n in range(3)
    ]
    store.append_rows(make_df(spark, rows, INVOICE_ROW_SCHEMA))
    assert merge() == []
    record_loads(make_load_event("L0", "STARTED"), make_load_event("L1"))
    assert merge() == merge() == [(10, 0)]

    record_loads(make_load_event("L0"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_next_upsert(patch)
        merge()
    record_loads(make_load_event("L2"), make_load_event("L1", rows_read=1))
    assert merge() == [(111, 2)]

    def add_late_row(row_id):
        late_rows = make_raw_rows(
            [make_valid_line(net_amount=1000)], "L1", first_id=row_id
        )
        store.append_rows(make_df(spark, late_rows, INVOICE_ROW_SCHEMA))

    add_late_row(7)
    assert merge() == merge() == [(1111, 3)]
    add_late_row(5)
    with pytest.raises(LedgerError, match="below ids already merged"):
        merge()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.stream_curated_lines, CURATED_INVOICE_LINES_SQL),
        (streams.stream_weekly_spend, reports.WEEKLY_SPEND_SQL),
        (streams.stream_shipment_cost, reports.SHIPMENT_COST_SQL),
        (streams.stream_duplicate_charges, reports.DUPLICATE_CHARGES_SQL),
    ],
    ids=["curated_lines", "weekly_spend", "shipment_cost", "duplicate_charges"],
)
def test_streaming_matches_full_rebuild(spark, folder, tmp_path, monkeypatch, job, sql):
    source_path = str(tmp_path / "arrivals")
    loads_df = read_table(spark, folder, "load_event")
    first_df, second_df, third_df = split_into_thirds(
        read_table(spark, folder, "invoice_row")
    )

    def run_stream():
        stream_df = read_stream(
            spark, source_path, INVOICE_ROW_SCHEMA, files_per_batch=1
        )
        return job(stream_df, loads_df, str(tmp_path / "table"))

    first_df.write.parquet(source_path)
    run_stream()
    for batch_df in (second_df, third_df):
        batch_df.write.mode("append").parquet(source_path)
    if job is not streams.stream_curated_lines:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            fail_after_next_upsert(patch)
            run_stream()
    run_stream()
    assert_matches_sql(run_stream(), sql, folder)


@pytest.mark.parametrize(
    ("job", "amount"),
    [
        (streams.stream_curated_lines, "net_amount"),
        (streams.stream_shipment_cost, "total_shipment_cost"),
    ],
)
def test_rows_from_in_progress_load_are_included_after_it_succeeds(
    spark, store, tmp_path, job, amount
):
    def run_stream(status, *row_ids):
        store.record_loads(
            make_df(spark, [make_load_event("L1", status)], LOAD_EVENT_SCHEMA)
        )
        for row_id in row_ids:
            new_rows = make_raw_rows(
                [make_valid_line(net_amount=10**row_id)], first_id=row_id
            )
            store.append_rows(make_df(spark, new_rows, INVOICE_ROW_SCHEMA))
        stream_df = read_stream(
            spark, table_path(store.root, "invoice_row"), INVOICE_ROW_SCHEMA
        )
        return sum(
            row[amount]
            for row in job(stream_df, store.loads(), f"{tmp_path}/a [b]").collect()
        )

    totals = [
        run_stream("STARTED", 0),
        run_stream("SUCCESS"),
        run_stream("SUCCESS", 1),
        run_stream("SUCCESS"),
    ]
    assert totals == [0, 1, 11, 11]


def test_committed_rows_handle_out_of_order_input_and_crash_after_write(
    spark, tmp_path, monkeypatch
):
    def run_stream(
        load_id_by_row_id: dict[int, str], statuses: dict[str, str]
    ) -> list[str]:
        rows = [
            make_raw_rows([{}], load_id, row_id)[0]
            for row_id, load_id in load_id_by_row_id.items()
        ]
        load_events = [
            make_load_event(*load_status) for load_status in statuses.items()
        ]
        sources = []
        for name, records, schema in (
            ("rows", rows, INVOICE_ROW_SCHEMA),
            ("loads", load_events, LOAD_EVENT_SCHEMA),
        ):
            make_df(spark, records, schema).write.mode("append").parquet(
                str(tmp_path / name)
            )
            sources.append(read_stream(spark, str(tmp_path / name), schema))
        result_rows = committed.stream_committed_rows(
            *sources, str(tmp_path / "table")
        ).collect()
        return [row.state for row in sorted(result_rows)]

    def write_then_fail(*args):
        original_write_folder(*args)
        raise InterruptedError

    initial_states = run_stream(
        {1: "L1", 2: "L2", 3: "L3"}, {"L1": "STARTED", "L4": "SUCCESS"}
    )
    assert initial_states == ["WAITING"] * 3
    original_write_folder = committed.write_folder
    with monkeypatch.context() as patch:
        patch.setattr(committed, "write_folder", write_then_fail)
        with pytest.raises(InterruptedError):
            run_stream({4: "L4"}, {"L1": "SUCCESS", "L2": "FAILED"})
        with pytest.raises(StreamingQueryException):
            run_stream({}, {})
    assert run_stream({}, {"L1": "SUCCESS"}) == [
        "RELEASED",
        "REJECTED",
        "WAITING",
        "RELEASED",
    ]


def test_stream_ignores_uncommitted_partial_writes(spark, tmp_path):
    rows_df = make_df(spark, make_raw_rows([make_valid_line()]), INVOICE_ROW_SCHEMA)
    rows_df.write.parquet(f"{tmp_path}/arrivals")
    # Simulate a write that crashed before it was marked complete.
    uncommitted_folder = Path(tmp_path, "table/lines/arrived-0-dead/state=RELEASED")
    uncommitted_folder.mkdir(parents=True)
    (uncommitted_folder / "part-0.parquet").write_bytes(b"half a file")
    stream_df = read_stream(spark, f"{tmp_path}/arrivals", INVOICE_ROW_SCHEMA)
    loads_df = make_df(spark, [make_load_event()], LOAD_EVENT_SCHEMA)
    (shipment,) = streams.stream_shipment_cost(
        stream_df, loads_df, f"{tmp_path}/table"
    ).collect()
    assert shipment.line_count == 1


def test_duplicate_alert_is_emitted_on_second_occurrence(spark, tmp_path):
    source_path = str(tmp_path / "arrivals")
    loads_df = make_df(spark, [make_load_event()], LOAD_EVENT_SCHEMA)
    duplicate_counts = []
    for row_id in (1, 2, 3):
        charge_df = make_df(
            spark,
            make_raw_rows([make_valid_line()], first_id=row_id),
            INVOICE_ROW_SCHEMA,
        )
        charge_df.write.mode("append").parquet(source_path)
        stream_df = read_stream(spark, source_path, INVOICE_ROW_SCHEMA)
        alerts_df = streams.stream_duplicate_charges(
            stream_df, loads_df, str(tmp_path / "alerts")
        )
        duplicate_counts.append([alert.dup_count for alert in alerts_df.collect()])
    assert duplicate_counts == [[], [2], [3]]


def test_load_state_handles_duplicate_and_out_of_order_updates(spark, tmp_path):
    batches = [
        [
            (2, "L1", "SUCCESS"),
            (2, "L1", "SUCCESS"),
            (3, "L2", "STARTED"),
            (6, "L3", "FAILED"),
        ],
        [
            (2, "L1", "SUCCESS"),
            (9, "L1", "STARTED"),
            (4, "L2", "FAILED"),
            (5, "L3", "SUCCESS"),
        ],
        [(7, None, "SUCCESS"), (8, "L2", "success"), (1, "L4", "STARTED")],
    ]
    source_path = str(tmp_path / "arrivals")
    for batch in batches:
        make_df(
            spark,
            [
                dict(zip(["update_id", "load_event_id", "status"], record))
                for record in batch
            ],
            LOAD_UPDATE_SCHEMA,
        ).write.mode("append").parquet(source_path)
        states_df = stream_load_state(
            read_stream(spark, source_path, LOAD_UPDATE_SCHEMA), str(tmp_path / "out")
        )
    assert sorted(
        states_df.select("load_event_id", "status", "record_count").collect()
    ) == [
        ("L1", "SUCCESS", 2),
        ("L2", "FAILED", 2),
        ("L3", "FAILED", 2),
        ("L4", "STARTED", 1),
    ]
