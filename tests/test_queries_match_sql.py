"""Test that each query matches its reference SQL statement, where one is defined."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from parcel_ledger.cli import find_queries
from tests.builders import write_tables
from tests.comparison import assert_matches_sql
from tests.odd_tables import write_edge_case_tables

QUERIES = find_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def _submit_query_checks(
    spark, folder: str, query_names
) -> Iterator[dict[str, Future]]:
    """Run query checks concurrently, since planning dominates the runtime of small queries."""

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, folder)
        if name in STATEMENTS:
            assert_matches_sql(result_df, STATEMENTS[name], folder)
        else:
            result_df.toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, spark, sample_folder):
        yield from _submit_query_checks(spark, sample_folder, STATEMENTS)

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_query_matches(self, checks, name):
        checks[name].result()


class TestOddTables:
    """Run queries on edge-case tables with large-data settings and a time zone far from UTC."""

    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, spark, as_if_large, tmp_path_factory):
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        yield from _submit_query_checks(
            spark, write_edge_case_tables(tmp_path_factory.mktemp("odd")), QUERIES
        )
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_runs_and_matches(self, checks, name):
        checks[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, spark, tmp_path_factory):
        yield from _submit_query_checks(
            spark, write_tables(tmp_path_factory.mktemp("empty")), QUERIES
        )

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_runs_and_matches(self, checks, name):
        checks[name].result()


@pytest.mark.parametrize(
    "wrong",
    [
        "SELECT 2 AS n, 0.5::DOUBLE AS x",
        "SELECT 1 AS n, 0.6::DOUBLE AS x",
        "SELECT 1 AS n, NULL::DOUBLE AS x",
        "SELECT 1::BIGINT AS n, 0.5::DOUBLE AS x",
        "SELECT 1 AS n, 0.5::DOUBLE AS x FROM range(2)",
    ],
)
def test_assert_matches_sql_detects_mismatches(spark, tmp_path, wrong):
    result_df = spark.sql("SELECT 1 AS n, 0.5D AS x")
    assert_matches_sql(result_df, "SELECT 1 AS n, 0.5::DOUBLE AS x", tmp_path)
    with pytest.raises(AssertionError):
        assert_matches_sql(result_df, wrong, tmp_path)
