"""Test reports against manually calculated results for twelve invoice lines."""

from __future__ import annotations

from datetime import date

import pytest

from parcel_ledger.errors import UnreadableValueError
from parcel_ledger.layout import DATE_FIELDS, MEASURE_FIELDS
from parcel_ledger.operators import outliers, reports
from parcel_ledger.operators.lines import curated_lines, parse_fields
from parcel_ledger.operators.report_order import sort_report
from parcel_ledger.queries.lines import curated_invoice_lines
from tests.builders import (
    make_load_event,
    make_fields_df,
    make_lines_df,
    make_raw_rows,
    write_tables,
)

COLUMNS = (
    "invoice_date transaction_date invoice_number tracking_number charge_category_code "
    "charge_category_detail_code charge_description_code charge_description net_amount"
)
INVOICES = """
    2025-08-23 2025-08-18 I1 K1 SHP MAN 3   Ground      10.00
    2025-08-23 2025-08-18 I1 K1 SHP MAN FSC Fuel         1.50
    2025-08-23 -          I1 K1 SHP MAN RES Residential  4.00
    2025-08-23 -          I1 K1 SHP MAN RES Residential  4
    2025-08-24 2025-08-19 I1 K2 SHP WWS 003 Ground      20.00
    2025-08-24 -          I1 -  MIS -   RES Residential  5.00
    2025-08-25 2025-08-20 I2 K1 ADJ -   FSC Fuel        -0.50
    2025-08-25 -          I2 K2 ADJ -   ZZZ Correction  -3.00
    2025-08-25 2025-08-21 I2 K3 RTN -   3   Return       7.00
    2025-08-25 2025-08-21 I2 K4 -   -   -   -            -
    -          2025-08-22 I2 -  ADJ -   ZZZ Correction  -2.00
    2025-08-25 2025-08-21 I2 K3 RTN -   PFC Surcharge    0.00
"""


def august(day: int) -> date:
    return date(2025, 8, day)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [zip(COLUMNS.split(), row.split()) for row in INVOICES.strip().splitlines()]
    records = [{name: value for name, value in row if value != "-"} for row in rows]
    return make_lines_df(spark, [{"account_number": "A1", **line} for line in records])


def read(report_fn, lines_df) -> list[tuple]:
    return [
        tuple(row)
        for row in sort_report(report_fn.__name__, report_fn(lines_df)).collect()
    ]


def test_charge_type_uses_first_matching_rule(lines):
    assert [row.charge_type for row in lines.orderBy("bronze_row_id").collect()] == (
        "BASE FUEL ACCESSORIAL ACCESSORIAL OTHER ACCESSORIAL "
        "FUEL ADJUSTMENT RETURN OTHER ADJUSTMENT ACCESSORIAL"
    ).split()


def test_weekly_spend(lines):
    assert read(reports.weekly_spend, lines) == [
        (august(25), 5, 4, 3.5, -3.5, 7, 0, -0.5, 0, -3, 7, 0),
        (august(18), 6, 2, 44.5, 0, 44.5, 10, 1.5, 13, 0, 0, 20),
    ]


def test_shipment_cost(lines):
    assert sorted(read(reports.shipment_cost, lines)) == [
        ("K1", august(23), "I1", "A1", 19, -0.5, 19.5, 5),
        ("K2", august(24), "I1", "A1", 17, -3, 20, 2),
        ("K3", august(25), "I2", "A1", 7, 0, 7, 2),
        ("K4", august(25), "I2", "A1", None, 0, 0, 1),
    ]


def test_accessorial_summary_excludes_lines_without_tracking_number(lines):
    assert read(reports.accessorial_summary, lines) == [
        ("RES", "Residential", 2, 8, 4),
        ("PFC", "Surcharge", 1, 0, 0),
    ]


def test_credit_lines_sort_by_date_descending_nulls_first(lines):
    assert [row[-1] for row in read(reports.credit_lines, lines)] == [-2, -3, -0.5]


def test_duplicate_charges_match_null_dates_and_equal_amounts(lines):
    assert read(reports.duplicate_charges, lines) == [
        ("I1", "A1", "K1", None, "RES", "Residential", 4, 2, 8)
    ]


def test_load_audit_summary(lines):
    (audit,) = read(reports.load_audit_summary, lines)
    assert audit[4:] == (12, 10, 2, 3, august(23), august(25), 46, -5.5, 51.5)


def make_lines_with_costs(spark, costs):
    lines = [{"tracking_number": n, "net_amount": cost} for n, cost in enumerate(costs)]
    return make_lines_df(spark, [line | {"billed_weight": 1} for line in lines])


def make_shipments_with_costs(spark, costs):
    return reports.shipment_cost(make_lines_with_costs(spark, costs))


@pytest.mark.parametrize(
    ("costs", "found"),
    [
        (["10.10"] * 9 + ["20.30", None], ["9"]),
        (["10.10"] * 8 + ["10.11", "20.30"], []),
        (["20.30"] * 9 + ["10.10"], []),
        ([None] * 3, []),
    ],
)
def test_outliers_require_z_score_of_at_least_three(spark, costs, found):
    shipments_df = make_shipments_with_costs(spark, costs)
    for find_outliers in (
        outliers.shipment_cost_outliers,
        outliers.repeated_outlier_screen,
    ):
        assert [
            row.tracking_number for row in find_outliers(shipments_df).collect()
        ] == found


@pytest.mark.parametrize(
    ("costs", "found"),
    [
        (["25000.10"] * 27 + ["25000.11"] * 3, 3),
        (["999999999999.000001"] * 27 + ["999999999999.000002"] * 3, 3),
        (["25000.10"] * 26 + ["25000.10001"] + ["25000.11"] * 3, 0),
    ],
)
def test_outlier_threshold_is_stable_with_large_mean_and_small_variance(
    spark, costs, found
):
    shipments_df = make_shipments_with_costs(spark, costs)
    assert outliers.shipment_cost_outliers(shipments_df).count() == found
    assert outliers.repeated_outlier_screen(shipments_df).count() == found
    assert (
        outliers.find_peer_cost_outliers(make_lines_with_costs(spark, costs)).count()
        == found
    )


def test_peer_groups_require_at_least_thirty_shipments_in_same_zone(spark):
    costs_by_zone = {"2": [5] * 27 + [15] * 3, "3": [5] * 28 + [15], "8": [500] * 30}
    lines = [
        {
            "tracking_number": f"{zone}-{n}",
            "zone": zone,
            "net_amount": cost,
            "billed_weight": 1,
        }
        for zone, costs in costs_by_zone.items()
        for n, cost in enumerate(costs)
    ]
    assert sorted(
        outliers.find_peer_cost_outliers(make_lines_df(spark, lines)).collect()
    ) == [(f"2-{n}", None, "2", None, 15, 30, 6, 3) for n in (27, 28, 29)]


def test_equal_costs_have_zero_stddev_and_null_z_scores(spark):
    scored_df = outliers.score_shipments(
        make_shipments_with_costs(spark, ["0.1"] * 21).repartition(7)
    )
    assert {(row.std_cost, row.z_score) for row in scored_df.collect()} == {(0, None)}


def test_strict_mode_error_identifies_unparseable_value(spark):
    fields_df = make_fields_df(spark, [{"net_amount": "1"}, {"shipment_date": "45892"}])
    assert parse_fields(fields_df, MEASURE_FIELDS, strict=True).count() == 2
    with pytest.raises(
        UnreadableValueError, match="shipment_date of raw row 2 .* '45892'"
    ):
        parse_fields(fields_df, DATE_FIELDS, strict=True)
    with pytest.raises(UnreadableValueError, match="package_quantity"):
        curated_lines(make_fields_df(spark, [{"package_quantity": "1.0"}]), strict=True)


def test_strict_mode_ignores_rows_from_failed_loads(spark, tmp_path):
    rows = make_raw_rows([{"net_amount": "1"}]) + make_raw_rows(
        [{"net_amount": "?"}], "L2", first_id=2
    )
    loads = [make_load_event("L1"), make_load_event("L2", "FAILED")]
    folder = write_tables(tmp_path, invoice_row=rows, load_event=loads)
    assert curated_invoice_lines(spark, folder, strict=True).count() == 1
