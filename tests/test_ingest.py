"""Test exactly-once ingestion of workbooks into the raw store, including failure recovery."""

from __future__ import annotations

import os
from uuid import UUID

import pytest
from pyspark.errors import StreamingQueryException

from parcel_ledger.layout import EXPORT_WIDTH
from parcel_ledger.plans.ingest import (
    IngestOptions,
    ingest_files,
    ingest_invoices,
    ingest_status,
)
from parcel_ledger.plans.models import visible_rows
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.streaming import ingest as streaming
from tests.builders import (
    BASE_TIMESTAMP,
    write_drop_files,
    collect_records,
    workbook,
    write_store,
)

# Synthetic content that simulates a corrupt file.
CORRUPT_WORKBOOK = b"not a workbook"


def collect_visible_rows(store: RawStore) -> list[tuple]:
    """Return the row number and first cell of each visible row, ordered by bronze_row_id."""
    rows = collect_records(visible_rows(store), "bronze_row_id")
    return [(row["row_number"], row["raw_values"][0]) for row in rows]


def collect_outcomes(results_df) -> dict[str, tuple]:
    return {row.path: (row.outcome, row.rows_inserted) for row in results_df.collect()}


def collect_load_statuses(store: RawStore) -> list[str]:
    return sorted(row.status for row in store.loads().collect())


def test_ingest_handles_duplicates_failures_and_reruns(store, tmp_path):
    valid_workbook = workbook([" a "], [" "], ["a"], ["b"])
    inbox = write_drop_files(
        tmp_path / "inbox",
        {
            "a_082325.xlsx": valid_workbook,
            "b.xlsx": valid_workbook,
            "blank.xlsx": workbook(),
            "broken 1.xlsx": CORRUPT_WORKBOOK,
            "broken 2.xlsx": CORRUPT_WORKBOOK,
        },
    )
    first_run_df = ingest_invoices(store, inbox)
    assert collect_outcomes(first_run_df) == {
        "a_082325.xlsx": ("SUCCESS", 3),
        "b.xlsx": ("SKIPPED", 0),
        "blank.xlsx": ("SUCCESS", 0),
        "broken 1.xlsx": ("FAILED", 0),
        "broken 2.xlsx": ("FAILED", 0),
    }
    original, duplicate, *_ = results = collect_records(first_run_df, "path")
    assert (duplicate["file_id"], duplicate["load_event_id"]) == (
        original["file_id"],
        "SKIPPED_ALREADY_SUCCESS",
    )
    loads = store.loads().collect()
    assert {load.load_event_id for load in loads} == {
        r["load_event_id"] for r in results if r != duplicate
    }
    assert all(
        UUID(load.load_event_id).version == UUID(load.file_id).version == 8
        for load in loads
    )
    assert all(load.finished_at > load.started_at for load in loads)
    assert all(bool(load.error_message) == (load.status == "FAILED") for load in loads)
    assert sorted(
        (f[1], f.detected_billing_period) for f in store.files().collect()
    ) == [
        ("a_082325.xlsx", "082325"),
        ("blank.xlsx", None),
        ("broken 1.xlsx", None),
    ]
    assert collect_visible_rows(store) == [(1, "a"), (2, "a"), (3, "b")]
    assert {len(row.raw_values) for row in store.rows().collect()} == {EXPORT_WIDTH}

    write_drop_files(tmp_path / "inbox", {"b.xlsx": workbook(["new bytes"])})
    assert collect_outcomes(ingest_invoices(store, inbox)) == {
        "a_082325.xlsx": ("SKIPPED", 0),
        "b.xlsx": ("SUCCESS", 1),
        "blank.xlsx": ("SKIPPED", 0),
        "broken 1.xlsx": ("FAILED", 0),
        "broken 2.xlsx": ("FAILED", 0),
    }
    assert collect_visible_rows(store) == [
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (1, "new bytes"),
    ]
    assert collect_load_statuses(store) == ["FAILED"] * 4 + ["SUCCESS"] * 3


def test_interrupted_run_leaves_no_visible_rows(store, tmp_path, monkeypatch):
    inbox = write_drop_files(tmp_path / "inbox", {"a.xlsx": workbook(["a"], ["b"])})

    def append_then_fail(rows_df):
        RawStore.append_rows(store, rows_df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "append_rows", append_then_fail)
        ingest_invoices(store, inbox)
    assert (
        collect_load_statuses(store),
        store.rows().count(),
        collect_visible_rows(store),
    ) == (["STARTED"], 2, [])

    assert collect_outcomes(ingest_invoices(store, inbox)) == {"a.xlsx": ("SUCCESS", 2)}
    assert collect_outcomes(ingest_invoices(store, inbox)) == {"a.xlsx": ("SKIPPED", 0)}
    assert ingest_status(store).first()[1:] == ("a.xlsx", "SUCCESS", 1, 2, 2)
    assert sorted(row.bronze_row_id for row in store.rows().collect()) == [1, 2, 3, 4]


def test_file_modified_or_deleted_after_hashing_is_not_loaded(
    store, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    write_drop_files(inbox, {"a.xlsx": workbook(["old"]), "b.xlsx": workbook(["b"])})

    def register_then_modify_inbox(files_df):
        RawStore.append_files(store, files_df)
        write_drop_files(inbox, {"a.xlsx": workbook(["new"])})
        (inbox / "b.xlsx").unlink(missing_ok=True)

    monkeypatch.setattr(store, "append_files", register_then_modify_inbox)
    failed_outcome = ("FAILED", 0)
    assert collect_outcomes(ingest_invoices(store, str(inbox))) == {
        "a.xlsx": failed_outcome,
        "b.xlsx": failed_outcome,
    }
    assert collect_outcomes(ingest_invoices(store, str(inbox))) == {
        "a.xlsx": ("SUCCESS", 1)
    }
    assert collect_visible_rows(store) == [(1, "new")]


def test_archives_only_loaded_files_without_overwriting(store, tmp_path):
    valid_workbook = workbook(["a"])
    inbox = tmp_path / "inbox"
    month_folder = tmp_path / "in store [1]" / "2025-08"
    existing_files = dict.fromkeys(
        ["a.xlsx", "c.xlsx", "c__20250826_120000.xlsx"], b"archived earlier"
    )
    write_drop_files(month_folder, existing_files)
    loaded_files = {
        "a.xlsx": valid_workbook,
        "_b.xlsx": workbook(),
        "c.xlsx": workbook(["c"]),
    }
    write_drop_files(
        inbox, loaded_files | {"copy.xlsx": valid_workbook, "x.xlsx": CORRUPT_WORKBOOK}
    )

    ingest_invoices(
        store,
        str(inbox),
        IngestOptions(archive=str(month_folder.parent), run_at=BASE_TIMESTAMP),
    )
    results = {row.path: row for row in store.ingest_results().collect()}
    assert {
        path: (row.archived_to, bool(row.error_message))
        for path, row in results.items()
    } == {
        "a.xlsx": ("2025-08/a__20250826_120000.xlsx", False),
        "_b.xlsx": ("2025-08/_b.xlsx", False),
        "c.xlsx": ("2025-08/c__20250826_120000-2.xlsx", False),
        "copy.xlsx": (None, False),
        "x.xlsx": (None, True),
    }
    assert sorted(path.name for path in inbox.iterdir()) == ["copy.xlsx", "x.xlsx"]
    assert all(
        (month_folder / name).read_bytes() == content
        for name, content in existing_files.items()
    )
    for name, content in loaded_files.items():
        assert (month_folder.parent / results[name].archived_to).read_bytes() == content


def test_branch_reads_base_store_without_modifying_it(spark, tmp_path):
    base = RawStore(spark, write_store(tmp_path / "base", [{}, {}]))
    paths_before = sorted((tmp_path / "base").rglob("*"))
    branch = base.branch()
    ingest_invoices(
        branch, write_drop_files(tmp_path / "inbox", {"a.xlsx": workbook(["a"])})
    )
    assert collect_visible_rows(branch) == [(1, None), (2, None), (1, "a")]
    assert sorted((tmp_path / "base").rglob("*")) == paths_before


def test_stream_ingests_each_file_exactly_once(store, tmp_path, monkeypatch):
    inbox = tmp_path / "in [1]"
    checkpoint = str(tmp_path / "checkpoint")
    write_drop_files(
        inbox,
        {
            "a.xlsx": workbook(["a"]),
            "x.xlsx": CORRUPT_WORKBOOK,
            "old/b.xlsx": workbook(["b"]),
        },
    )

    def ingest_then_fail(*args, **kwargs):
        ingest_files(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(streaming, "ingest_files", ingest_then_fail)
        streaming.ingest_new_files(store, str(inbox), checkpoint)
    streaming.ingest_new_files(store, str(inbox), checkpoint)
    assert (collect_load_statuses(store), collect_visible_rows(store)) == (
        ["FAILED", "SUCCESS"],
        [(1, "a")],
    )

    late_files = {"copy.xlsx": workbook(["a"]), "late.xlsx": workbook(["late"])}
    write_drop_files(
        inbox, late_files | {"_odd.xlsx": workbook(["odd"]), "empty.xlsx": b""}
    )
    os.utime(inbox / "late.xlsx", (1e9, 1e9))
    success_outcome = ("SUCCESS", 1)
    skipped_or_failed = {"copy.xlsx": ("SKIPPED", 0), "empty.xlsx": ("FAILED", 0)}
    for expected in (
        skipped_or_failed
        | {"late.xlsx": success_outcome, "_odd.xlsx": success_outcome},
        {},
    ):
        assert (
            collect_outcomes(streaming.ingest_new_files(store, str(inbox), checkpoint))
            == expected
        )
        assert collect_visible_rows(store) == [(1, "a"), (1, "late"), (1, "odd")]
        assert collect_load_statuses(store) == ["FAILED"] * 2 + ["SUCCESS"] * 3


@pytest.mark.parametrize("archive", [None, "archive"])
def test_stream_ingests_new_content_with_reused_filename(store, tmp_path, archive):
    options = IngestOptions(archive=archive and str(tmp_path / archive))
    for text in ("old", "new"):
        inbox = write_drop_files(tmp_path / "inbox", {"weekly.xlsx": workbook([text])})
        results_df = streaming.ingest_new_files(
            store, inbox, str(tmp_path / "checkpoint"), options
        )
        assert collect_outcomes(results_df) == {"weekly.xlsx": ("SUCCESS", 1)}
    assert collect_visible_rows(store) == [(1, "old"), (1, "new")]


def test_stream_does_not_launch_one_task_per_file(spark, store, tmp_path, monkeypatch):
    tracker = spark.sparkContext.statusTracker()
    file_count = 40 * spark.sparkContext.defaultParallelism
    inbox = write_drop_files(
        tmp_path / "inbox", {f"{n}.xlsx": CORRUPT_WORKBOOK for n in range(file_count)}
    )
    task_counts, batch_sizes = [], []

    def count_tasks(_store, files_df, *_):
        if job_group := spark.sparkContext.getLocalProperty("spark.jobGroup.id"):
            batch_sizes.append(files_df.count())
            jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
            stages = [
                tracker.getStageInfo(stage_id)
                for job in jobs
                for stage_id in job.stageIds
            ]
            task_counts.extend(stage.numTasks for stage in stages if stage)

    monkeypatch.setattr(streaming, "ingest_files", count_tasks)
    streaming.ingest_new_files(store, inbox, str(tmp_path / "checkpoint"))
    assert batch_sizes == [file_count] and max(task_counts) <= file_count / 4
