"""Test that sketch-based estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from parcel_ledger.operators import reports, shipments
from parcel_ledger.queries.profiling import (
    EXACT_COLUMN_CARDINALITY_SQL,
    approx_column_cardinality,
)
from parcel_ledger.queries.shipments import (
    SORTED_ACCOUNT_COSTS_SQL,
    approx_cost_quantiles,
)
from parcel_ledger.queries.spend import (
    EXACT_SHIPMENT_COUNTS_SQL,
    approx_shipment_counts,
)
from tests.builders import make_lines_df, make_valid_line
from tests.comparison import fetch_sql_rows
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(params=["large", "odd"])
def folder(request, large_folder, tmp_path):
    return (
        large_folder if request.param == "large" else write_edge_case_tables(tmp_path)
    )


def test_approx_shipment_counts_are_within_tolerance(spark, folder):
    exact_rows = fetch_sql_rows(EXACT_SHIPMENT_COUNTS_SQL, folder)
    estimates = sorted(approx_shipment_counts(spark, folder).collect())
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=3)


def test_approx_column_cardinality_is_within_tolerance(spark, folder):
    exact_rows = fetch_sql_rows(EXACT_COLUMN_CARDINALITY_SQL, folder)
    estimates = sorted(approx_column_cardinality(spark, folder).collect())
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert estimate[:3] == exact[:3]
        assert 1 <= estimate.distinct_values == pytest.approx(exact[3], rel=0.05, abs=3)


def test_approx_cost_quantiles_are_within_rank_tolerance(spark, folder):
    costs_by_account = fetch_sql_rows(SORTED_ACCOUNT_COSTS_SQL, folder)
    estimates = {
        row.account_number: row
        for row in approx_cost_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(costs_by_account)
    for account, costs in costs_by_account:
        _, count, *quantiles = estimates[account]
        assert count == len(costs) and quantiles == sorted(quantiles)
        tolerance = 0.005 * count + 1
        for probability, cost in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = bisect_left(costs, cost) + 1
            max_rank = bisect_right(costs, cost)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision(spark):
    cost = Decimal("123456789012.345678")
    shipment_df = reports.shipment_cost(
        make_lines_df(spark, [make_valid_line(net_amount=cost)])
    )
    assert shipments.approx_cost_quantiles(shipment_df).collect() == [
        ("A1", 1, cost, cost, cost)
    ]
