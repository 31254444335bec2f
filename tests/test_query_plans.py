"""Test the physical plan properties that jobs rely on to scale to large datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from parcel_ledger.operators import combine, graph, outliers, reports, shipments
from parcel_ledger.operators.lines import curated_lines
from parcel_ledger.plans import ingest, publish, quality
from parcel_ledger.queries.inputs import load_fields, load_lines
from parcel_ledger.queries.lines import curated_invoice_lines, invoice_cells
from parcel_ledger.queries.profiling import approx_column_cardinality, column_profile
from parcel_ledger.queries.sheet_rows import clean_sheet_rows
from parcel_ledger.schemas import INVOICE_ROW_SCHEMA, LOAD_EVENT_SCHEMA
from parcel_ledger.sources import scratch
from parcel_ledger.sources.raw_store import RawStore
from parcel_ledger.sources.upsert_table import UpsertTable
from parcel_ledger.streaming import committed
from parcel_ledger.streaming.runner import read_stream
from tests.builders import (
    make_load_event,
    write_drop_files,
    make_df,
    make_raw_rows,
    make_file_record,
    make_valid_line,
    workbook,
    write_store,
    write_tables,
)


@pytest.fixture
def explain(capsys):
    def get_query_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_query_plan


@pytest.fixture
def written_plans(explain, monkeypatch):
    """Capture the query plans of intermediate tables written during the test."""
    plans = []
    original_write = scratch._write_and_read

    def explain_and_write(df, folder):
        plans.append(explain(df, "formatted"))
        return original_write(df, folder)

    monkeypatch.setattr(scratch, "_write_and_read", explain_and_write)
    return plans


@pytest.fixture
def lines(spark, sample_folder):
    return load_lines(spark, sample_folder)


def test_type_casting_avoids_python_udfs_and_shuffles_only_load_ids(lines, explain):
    plan = explain(lines, "formatted")
    (shuffle_input,) = re.findall(r"\) Exchange\nInput .*: (.*)", plan)
    assert re.findall(r"(\w+)#", shuffle_input) == ["load_event_id", "status"]
    assert not re.search(r"Python|InArrow", plan)


def test_curated_lines_codegen_stays_under_jit_method_size_limit(
    spark, sample_folder, explain
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        generated_code = explain(
            curated_lines(load_fields(spark, sample_folder)), "codegen"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8_000


@pytest.mark.usefixtures("as_if_large")
def test_raw_arrays_are_not_shuffled_when_loads_exceed_broadcast_threshold(
    lines, explain
):
    plan = explain(reports.weekly_spend(lines), "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert "SortMergeJoin" in plan and shuffle_inputs
    assert not any("raw_values" in columns for columns in shuffle_inputs)


@pytest.mark.usefixtures("as_if_large")
def test_ingest_avoids_shuffling_content_and_reopens_only_new_files(
    store, tmp_path, written_plans, monkeypatch
):
    reopened = []
    original_with_content = ingest.with_content
    monkeypatch.setattr(
        ingest,
        "with_content",
        lambda df: reopened.extend(df.collect()) or original_with_content(df),
    )
    inbox = write_drop_files(
        tmp_path / "inbox", dict.fromkeys(["a.xlsx", "copy.xlsx"], workbook(["a"]))
    )
    for _ in range(2):
        ingest.ingest_invoices(store, inbox)
    shuffle_inputs = re.findall(r"Exchange\nInput .*", "".join(written_plans))
    assert shuffle_inputs and not any(
        "content#" in columns for columns in shuffle_inputs
    )
    assert [file.location for file in reopened] == [f"file:{inbox}/a.xlsx"]


def test_quality_report_scans_raw_rows_once_without_exploding_cells(
    spark, sample_folder, written_plans
):
    quality.quality_report(RawStore(spark, sample_folder))
    plans = "".join(written_plans)
    assert plans.count("invoice_row.parquet") == 1 and "posexplode" not in plans


def test_upsert_lookup_filters_before_merging_versions(spark, tmp_path, explain):
    df = spark.range(100)
    table = UpsertTable(spark, str(tmp_path), df.schema, ["id"])
    for batch_id in (1, 2):
        table.upsert(df, batch_id)
    plan = explain(table.lookup(spark.range(3)))
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_reports_use_column_pruning_and_predicate_pushdown(
    spark, sample_folder, explain
):
    curated_df = curated_invoice_lines(spark, sample_folder)
    plan = explain(reports.accessorial_summary(curated_df), "formatted")
    assert "EqualTo(charge_type,ACCESSORIAL)" in plan
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":") == 5


def test_sheet_cells_are_read_once_and_never_broadcast(
    spark, sample_folder, explain, written_plans
):
    plan = explain(clean_sheet_rows(spark, sample_folder), "formatted") + "".join(
        written_plans
    )
    assert plan.count("decoded_row.parquet") == 1
    assert not re.search(r"BroadcastExchange\nInput .*cells", plan)


def test_outlier_scoring_avoids_cross_join_and_global_window(lines, explain):
    plan = explain(outliers.shipment_cost_outliers(reports.shipment_cost(lines)))
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin|Window", plan)


def test_top_shipments_apply_window_group_limit_before_shuffle(lines, explain):
    plan = explain(shipments.top_shipments_per_account(reports.shipment_cost(lines)))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.fixture
def tiny_skew_limits(spark, as_if_large):
    config_keys = [
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    for key in config_keys:
        spark.conf.set(key, "100")
    yield
    for key in config_keys:
        spark.conf.unset(key)


@pytest.mark.usefixtures("tiny_skew_limits")
def test_aqe_splits_skewed_join_on_single_large_load(spark, tmp_path, explain):
    folder = write_store(
        tmp_path, [make_valid_line(tracking_number=n) for n in range(10)]
    )
    raw_df = spark.read.parquet(f"{folder}/invoice_row.parquet")
    multi_file_folder = tmp_path / "many"
    spark.read.parquet(f"{folder}/load_event.parquet").write.parquet(
        f"{multi_file_folder}/load_event.parquet"
    )
    raw_df.repartition(4).write.parquet(f"{multi_file_folder}/invoice_row.parquet")
    result_df = load_lines(spark, str(multi_file_folder)).select("tracking_number")
    assert len(result_df.collect()) == 10
    assert "skew=true" in explain(result_df)


@pytest.mark.usefixtures("tiny_skew_limits")
def test_aqe_splits_skewed_joins_on_high_degree_node(spark, explain):
    star_df = spark.range(1, 4000).selectExpr(
        "id node", "0L reached", "1L depth", "false arrived"
    )
    paths_df = scratch.materialize(star_df)
    roots_df = scratch.materialize(spark.range(10).selectExpr("id node", "id root"))
    contracted_df = graph._replace_endpoint_with_root(
        paths_df.withColumnRenamed("node", "high"), "reached", roots_df
    )
    for joined_df in (graph._advance_paths(paths_df, paths_df), contracted_df):
        assert len(joined_df.collect()) == 3999
        assert "skew=true" in explain(joined_df)


@pytest.fixture
def long_history(spark):
    """Lower the broadcast threshold so that Spark does not broadcast any table automatically."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def find_costly_ops_on_raw_arrays(plan: str) -> set[str]:
    """Return the expensive operators (Exchange, Sort) whose input includes `raw_values`."""
    return set(re.findall(r"\) (Exchange|Sort)\b.*\nInput .*raw_values#", plan))


@pytest.mark.usefixtures("long_history")
@pytest.mark.parametrize(("bound", "steps"), [(1000, set()), (0, {"Exchange"})])
def test_committed_row_buffer_shuffles_rows_only_above_broadcast_threshold(
    spark, tmp_path, explain, monkeypatch, bound, steps
):
    plans = []
    original_write = committed.CommittedRowBuffer._write

    def explain_and_write(buffer, df, name):
        plans.append(explain(df, "formatted"))
        original_write(buffer, df, name)

    monkeypatch.setattr(committed.CommittedRowBuffer, "_write", explain_and_write)
    monkeypatch.setattr(combine, "BROADCAST_KEY_BYTES", bound)
    load_ids = ["L1", "L2", "L3", None]
    rows = [
        row | {"load_event_id": load_id}
        for row, load_id in zip(make_raw_rows([{}] * 4), load_ids)
    ]
    make_df(spark, rows, INVOICE_ROW_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in")
    buffer = committed.CommittedRowBuffer(
        read_stream(spark, f"{tmp_path}/in", INVOICE_ROW_SCHEMA), f"{tmp_path}/to"
    )
    for load_id in load_ids[:2]:
        buffer.advance(make_df(spark, [make_load_event(load_id)], LOAD_EVENT_SCHEMA))
    pending_df = buffer.waiting()
    assert (
        find_costly_ops_on_raw_arrays("".join(plans) + explain(pending_df, "formatted"))
        == steps
    )
    assert sorted(row.bronze_row_id for row in buffer.released().collect()) == [1, 2]
    assert sorted(row.bronze_row_id for row in pending_df.collect()) == [3, 4]


@pytest.mark.usefixtures("long_history")
@pytest.mark.parametrize(("bound", "steps"), [(1000, set()), (0, {"Exchange"})])
def test_build_shuffles_raw_rows_only_above_broadcast_threshold(
    spark, tmp_path, warehouse, explain, monkeypatch, bound, steps
):
    plans = []
    original_replace = warehouse.replace
    wide_models = publish.all_models()[:1]

    def explain_and_replace(layer, name, df):
        plans.append(explain(df, "formatted"))
        return original_replace(layer, name, df)

    monkeypatch.setattr(warehouse, "replace", explain_and_replace)
    monkeypatch.setattr(publish, "all_models", lambda _names: wide_models)
    monkeypatch.setattr(combine, "BROADCAST_KEY_BYTES", bound)
    lines = [make_valid_line(), make_valid_line(net_amount=None)]
    rows = [
        row | {"load_event_id": load_id}
        for n, load_id in enumerate(["L1", "L2", "unknown", None])
        for row in make_raw_rows(lines, first_id=2 * n + 1)
    ]
    loads = [make_load_event(), make_load_event("L2", "FAILED", file_id="F1")]
    tables = {
        "file_registry": [make_file_record()],
        "load_event": loads,
        "invoice_row": rows,
    }
    store = RawStore(spark, write_tables(tmp_path / "store", **tables))
    rejected_df = publish.set_aside_bad_lines(store, warehouse)
    assert publish.build_with_checks(store, warehouse, without=rejected_df).succeeded
    assert find_costly_ops_on_raw_arrays("".join(plans)) == steps
    wide_df = warehouse.read("silver", "wide_invoice_lines")
    row_ids = [
        [row.bronze_row_id for row in df.collect()] for df in (wide_df, rejected_df)
    ]
    assert row_ids == [[1], [2]]


@pytest.mark.usefixtures("long_history")
def test_cells_are_exploded_without_shuffling_raw_rows(spark, tmp_path, explain):
    rows = [
        row | {"raw_values": [" a ", None]}
        for row in make_raw_rows([{}]) + make_raw_rows([{}], "L2", 2)
    ]
    loads = [make_load_event(), make_load_event(), make_load_event("L2", "STARTED")]
    cells_df = invoice_cells(
        spark, write_tables(tmp_path, load_event=loads, invoice_row=rows)
    )
    assert find_costly_ops_on_raw_arrays(explain(cells_df, "formatted")) == set()
    actual = cells_df.select("bronze_row_id", "col_index", "cell_value").collect()
    assert sorted(actual) == [(1, 1, "a"), (1, 2, None)]


@pytest.fixture
def one_large_load(tmp_path):
    """Write a store with 12,000 committed rows in a single load and Parquet row group."""
    template = make_raw_rows([{}])[0] | {"raw_values": [" a ", None]}
    rows = [template | {"bronze_row_id": n, "row_number": n} for n in range(1, 12_001)]
    uncommitted_row = template | {"bronze_row_id": 12_001, "load_event_id": "L2"}
    loads = [make_load_event(), make_load_event("L2", "STARTED")]
    return write_tables(
        tmp_path, load_event=loads, invoice_row=[*rows, uncommitted_row]
    )


@pytest.mark.usefixtures("long_history")
def test_cells_from_single_file_are_evenly_partitioned(spark, one_large_load, explain):
    cells_df = invoice_cells(spark, one_large_load)
    sizes = [
        row["count"] for row in cells_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) >= 8
    assert max(sizes) < 1.5 * sum(sizes) / len(sizes)
    plan = explain(cells_df, "formatted")
    assert find_costly_ops_on_raw_arrays(plan) == {"Exchange"}
    assert not re.search(r"\) Exchange\b.*\nInput .*cell_value#", plan)
    actual = cells_df.select("bronze_row_id", "col_index", "cell_value").collect()
    assert sorted(actual) == [
        (n, *cell) for n in range(1, 12_001) for cell in [(1, "a"), (2, None)]
    ]


@pytest.mark.usefixtures("long_history")
@pytest.mark.parametrize("profile", [column_profile, approx_column_cardinality])
def test_profiling_does_not_shuffle_or_sort_raw_rows(
    spark, one_large_load, explain, profile
):
    assert (
        find_costly_ops_on_raw_arrays(
            explain(profile(spark, one_large_load), "formatted")
        )
        == set()
    )
