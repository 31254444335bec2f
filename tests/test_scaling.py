"""Test that operators for large groups and graphs match brute-force results and avoid skew."""

from __future__ import annotations

import statistics
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, input_file_name, lit, spark_partition_id

from parcel_ledger.operators import duplicates
from parcel_ledger.operators.combine import join_group_summary
from parcel_ledger.operators.graph import connected_components, find_roots
from parcel_ledger.operators.ranking import exact_median, with_running_totals
from parcel_ledger.schemas import INVOICE_ROW_SCHEMA, LOAD_EVENT_SCHEMA
from parcel_ledger.streaming.committed import CommittedRowBuffer
from parcel_ledger.streaming.runner import read_stream
from tests.builders import (
    make_load_event,
    make_df,
    make_lines_df,
    make_raw_rows,
    make_valid_line,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def values() -> list[tuple]:
    """Return (id, group, value) rows skewed toward the null group, with many groups of 1-2 rows."""
    rng = Random(0)
    groups = [None] * 200 + list(range(60))
    return [
        (n, rng.choice(groups), rng.choice([None, *range(-3, 40)])) for n in range(600)
    ]


@pytest.fixture
def rows(spark, values):
    return make_df(spark, values, "id int, group int, value int")


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[-1] for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_group_summary_join_spreads_skewed_key_across_partitions(rows, values):
    group_sizes = Counter(group for _, group, _ in values)
    joined_df = join_group_summary(
        rows,
        rows.groupBy("group").count(),
        ["group"],
        group_size="count",
        spread_by="id",
    )
    assert sorted(joined_df.collect()) == [
        (*row, group_sizes[row[1]]) for row in values
    ]
    assert largest_task_share(joined_df) < 0.25


def test_stream_spreads_large_load_across_partitions(spark, tmp_path):
    input_path = str(tmp_path / "arrivals")
    make_df(spark, make_raw_rows([{}] * 400), INVOICE_ROW_SCHEMA).coalesce(
        1
    ).write.parquet(input_path)
    buffer = CommittedRowBuffer(
        read_stream(spark, input_path, INVOICE_ROW_SCHEMA), str(tmp_path / "gate")
    )
    buffer.advance(make_df(spark, [make_load_event()], LOAD_EVENT_SCHEMA))
    rows_per_file = Counter(buffer.released().select(input_file_name()).collect())
    assert rows_per_file.total() == 400 and max(rows_per_file.values()) < 100


def test_file_pairs_for_skewed_charge_are_spread_across_partitions(spark, monkeypatch):
    task_shares = []
    original_file_pairs = duplicates._file_pairs

    def file_pairs_spy(tiles_df):
        task_shares.append(
            largest_task_share(original_file_pairs(tiles_df).select("file_id_a"))
        )
        return original_file_pairs(tiles_df)

    monkeypatch.setattr(duplicates, "FILES_PER_BLOCK", 25)
    monkeypatch.setattr(duplicates, "_file_pairs", file_pairs_spy)
    lines_df = make_lines_df(spark, [make_valid_line()] * 300).withColumn(
        "file_id", F.hex("bronze_row_id")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    try:
        assert duplicates.overlapping_files(lines_df).count() == 300 * 299 // 2
        assert task_shares[0] < 0.3
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_running_totals_continue_across_partitions(rows, values):
    expected = {}
    for group in {row[1] for row in values}:
        group_rows = [row for row in reversed(values) if row[1] == group]
        totals = accumulate(value or 0 for _, _, value in group_rows)
        expected |= {
            row[0]: entry for row, entry in zip(group_rows, enumerate(totals, start=1))
        }

    sum_exprs = {"place": lit(1), "total": col("value")}
    result_df = with_running_totals(rows, ["group"], [desc("id")], sum_exprs)
    assert {row.id: (row.place, row.total) for row in result_df.collect()} == expected
    assert largest_task_share(result_df) < 0.5


def test_exact_median(rows, values):
    non_null_rows = [row for row in values if row[2] is not None]
    assert dict(exact_median(rows, ["group"], "value", "median").collect()) == {
        group: statistics.median(row[2] for row in non_null_rows if row[1] == group)
        for _, group, _ in non_null_rows
    }


def test_find_roots_handles_long_chains_trees_and_cycles(spark):
    rng = Random(0)
    chain = {n: n + 1 for n in range(300)}
    random_graph = {n: rng.randrange(1000, 1205) for n in range(1000, 1200)}
    cyclic_graph = {-n: -(n % 40) - 1 for n in range(1, 60)}
    parents = chain | random_graph | cyclic_graph

    expected = set()
    for node in parents:
        path = [node]
        while path[-1] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if path[-1] not in parents:
            expected.add((node, path[-1], len(path) - 1))
    roots_df = find_roots(make_df(spark, parents.items(), "node int, parent int"))
    assert sorted(roots_df.collect()) == sorted(expected)


def test_connected_components_handles_shuffled_path_star_and_random_graph(spark):
    rng = Random(0)
    path = rng.sample(range(120), 120)
    edges = [*zip(path, path[1:]), *((299, leaf) for leaf in range(200, 260))]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    result_df = connected_components(
        make_df(spark, [*edges, (7, 7), (7, None)], "a int, b int")
    )
    assert sorted(result_df.collect()) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
