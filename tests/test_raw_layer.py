"""Test that each raw layer load step persists its result and is safe to rerun."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from datetime import timedelta
from uuid import UUID

import pytest

from parcel_ledger.errors import MissingInputError
from parcel_ledger.plans import raw_layer
from parcel_ledger.queries.inputs import read_inbox_workbooks
from parcel_ledger.queries.loads import raw_json_roundtrip
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.tables import read_table
from tests.builders import BASE_TIMESTAMP, make_raw_rows, collect_records, write_tables
from tests.odd_tables import write_edge_case_tables

LATER_TIMESTAMP = BASE_TIMESTAMP + timedelta(days=100)


@pytest.fixture
def store(spark, tmp_path):
    return RawStore.open(spark, write_edge_case_tables(tmp_path)).branch()


def test_open_raises_when_raw_tables_are_missing(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "typo"):
        with pytest.raises(MissingInputError):
            RawStore.open(spark, str(folder))


def test_register_files_deduplicates_by_hash_and_keeps_first_filename(
    spark, store, tmp_path
):
    inbox_df = read_inbox_workbooks(spark, str(tmp_path))
    before = {row["file_hash_sha256"]: row for row in collect_records(store.files())}
    new_files = {
        digest: (row["path"], len(row["content"]), LATER_TIMESTAMP)
        for row in reversed(collect_records(inbox_df, "path"))
        if (digest := hashlib.sha256(row["content"]).hexdigest()) not in before
    }

    after = collect_records(raw_layer.register_files(store, inbox_df, LATER_TIMESTAMP))
    assert new_files and len({row["file_id"] for row in after}) == len(after) == len(
        before
    ) + len(new_files)
    for row in after:
        if row.pop("is_new"):
            actual = (
                row["original_filename"],
                row["file_size_bytes"],
                row["first_seen_at"],
            )
            assert actual == new_files[row["file_hash_sha256"]]
        else:
            assert row == before[row["file_hash_sha256"]]
    after_rerun = collect_records(
        raw_layer.register_files(store, inbox_df, LATER_TIMESTAMP)
    )
    assert [row["is_new"] for row in after_rerun] == [False] * len(after)


def test_start_loads_creates_attempts_for_files_without_successful_load(store):
    for _ in range(2):
        before = store.loads().collect()
        loaded_ids = {load.file_id for load in before if load.status == "SUCCESS"}
        attempt_counts = Counter(load.file_id for load in before)
        pending_ids = {file.file_id for file in store.files().collect()} - loaded_ids

        new_attempts = raw_layer.start_loads(store, LATER_TIMESTAMP).collect()
        actual = sorted((a.file_id, a.attempt_number) for a in new_attempts)
        assert actual == sorted(
            (file_id, attempt_counts[file_id] + 1) for file_id in pending_ids
        )
        assert {a[3:9] for a in new_attempts} == {(None, "STARTED", 0, 0, None, "v1")}
        assert all(str(UUID(a.load_event_id)) == a.load_event_id for a in new_attempts)
        assert Counter(store.loads().collect()) == Counter(
            before + [a[:9] for a in new_attempts]
        )


def test_completing_failing_and_merging_loads_are_idempotent(spark, store, tmp_path):
    decoded_df = read_table(spark, str(tmp_path), "decoded_row")
    updates_df = read_table(spark, str(tmp_path), "load_update")
    steps = [
        lambda store, timestamp: raw_layer.complete_loads(store, decoded_df, timestamp),
        lambda store, timestamp: raw_layer.fail_loads(store, updates_df, timestamp),
        lambda store, _: raw_layer.merge_load_updates(store, updates_df),
    ]
    for step in steps:
        branch = store.branch()
        first_result = collect_records(step(branch, BASE_TIMESTAMP), "load_event_id")
        assert first_result != collect_records(store.loads(), "load_event_id")
        assert (
            collect_records(step(branch, LATER_TIMESTAMP), "load_event_id")
            == first_result
        )


def test_append_raw_rows_assigns_unique_ids_and_is_idempotent(spark, store, tmp_path):
    incoming_df = read_table(spark, str(tmp_path), "incoming_row")
    before = collect_records(store.rows(), "bronze_row_id")
    first_outcomes = Counter(
        r.outcome
        for r in raw_layer.append_raw_rows(
            store, incoming_df, LATER_TIMESTAMP
        ).collect()
    )
    rerun_outcomes = Counter(
        r.outcome
        for r in raw_layer.append_raw_rows(
            store, incoming_df, LATER_TIMESTAMP
        ).collect()
    )

    after = collect_records(store.rows(), "bronze_row_id")
    assert len(first_outcomes) == 7
    assert rerun_outcomes["INSERTED"] == rerun_outcomes["REPEATED"] == 0
    assert after[: len(before)] == before
    assert [row["ingested_at"] for row in after[len(before) :]] == [
        LATER_TIMESTAMP
    ] * first_outcomes["INSERTED"]
    assert len({row["bronze_row_id"] for row in after}) == len(after)


def test_json_roundtrip_is_lossless(spark, tmp_path, sample_folder):
    edge_cases = [
        "",
        " ",
        "007",
        "null",
        None,
        '"\\\r\n\x00\u2028\U0001f4e6',
        "x" * 99_999,
    ]
    arrays = [[], [None], edge_cases]
    rows = [
        row
        | {
            "raw_values": values,
            "ingested_at": BASE_TIMESTAMP + timedelta(microseconds=123_456),
        }
        for row, values in zip(make_raw_rows([{}] * 3), arrays)
    ]
    for folder in (write_tables(tmp_path, invoice_row=rows), sample_folder):
        restored = collect_records(raw_json_roundtrip(spark, folder), "bronze_row_id")
        assert all(
            json.loads(row.pop("raw_json")) == row["raw_values"] for row in restored
        )
        assert restored == collect_records(
            read_table(spark, folder, "invoice_row"), "bronze_row_id"
        )
