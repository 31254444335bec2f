"""Test audit and spend queries on small inputs with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from parcel_ledger.queries import audits, learning, publishing, shipments, spend
from tests.builders import (
    BASE_TIMESTAMP,
    make_load_event,
    make_raw_rows,
    make_valid_line,
    write_tables,
)

SHIPMENT_FIELDS = {"charge_category_code": "SHP", "charge_category_detail_code": "MAN"}


@pytest.fixture
def answer(spark, tmp_path):
    """Return a query runner over loads L1, L2, ..., a day apart, with row IDs from 10, 20, ..."""

    def run_query(query, *loads: list[dict], **options) -> list[tuple]:
        load_times = {
            load_number: BASE_TIMESTAMP + timedelta(days=load_number)
            for load_number in range(1, len(loads) + 1)
        }
        rows = [
            row | {"ingested_at": timestamp}
            for (load_number, timestamp), lines in zip(load_times.items(), loads)
            for row in make_raw_rows(
                lines, f"L{load_number}", first_id=10 * load_number
            )
        ]
        load_events = [
            make_load_event(f"L{load_number}", started_at=timestamp)
            for load_number, timestamp in load_times.items()
        ]
        folder = write_tables(
            tmp_path / "store", invoice_row=rows, load_event=load_events
        )
        result_df = query(spark, folder, **options)
        return [tuple(row) for row in result_df.orderBy(*result_df.columns).collect()]

    return run_query


def make_line(
    tracking_number: str | None,
    amount: object,
    month_day: str | None = "08-23",
    **fields,
) -> dict:
    invoice_date = month_day and f"2025-{month_day}"
    return make_valid_line(
        tracking_number=tracking_number,
        net_amount=amount,
        invoice_date=invoice_date,
        **fields,
    )


def test_credit_matches_earliest_unmatched_charge_of_same_amount(answer):
    charges = [
        make_line("K1", 5, "08-10"),
        make_line("K1", 5, "08-01"),
        make_line("K1", 7),
        make_line("K2", 3),
    ]
    credits = [
        make_line("K1", -5, None),
        make_line("K1", -5, "08-30"),
        make_line("K1", -5, "08-04"),
    ]
    assert answer(
        audits.match_credits_to_charges, charges, [*credits, make_line(None, -3)]
    ) == [
        (20, "K1", -5, None, None),
        (21, "K1", -5, 10, 20),
        (22, "K1", -5, 11, 3),
    ]


def test_duplicates_are_classified_as_within_or_across_loads(answer):
    duplicate = make_line("K1", 5)
    untracked = make_line(None, 5)
    loads = [duplicate, duplicate, make_line("K1", 6), untracked, untracked], [
        duplicate,
        duplicate,
    ]
    assert answer(audits.duplicate_overbilling, *loads) == [
        (11, 10, "L1", "A1", "K1", 5, "WITHIN_LOAD"),
        (20, 10, "L2", "A1", "K1", 5, "ACROSS_LOADS"),
        (21, 10, "L2", "A1", "K1", 5, "WITHIN_LOAD"),
    ]


def test_overlap_ratio_uses_distinct_charges_of_smaller_file(answer):
    a, b, c, d, e = (make_line("K1", amount) for amount in (1, 2, 4, 8, 16))
    assert answer(audits.overlapping_files, [a, a, b, c], [a, b], [c, d], [e]) == [
        ("F1", "F2", 3, 2, 2, 1.0, 3),
        ("F1", "F3", 3, 2, 1, 0.5, 4),
    ]


def test_invoice_is_reconciled_against_most_frequent_stated_total(answer):
    lines = [
        make_line("K1", net, invoice_number=f"I{n}", invoice_amount=total)
        for n, net, total in [
            (1, 4, 10),
            (1, 6, 10),
            (1, 0, 9),
            (2, 1, 8),
            (2, 1, 7),
            (3, 1, None),
        ]
    ]
    assert answer(audits.invoice_reconciliation, lines[:4], lines[4:]) == [
        ("A1", "I1", 3, 1, 10, 10, 0, "MATCH"),
        ("A1", "I2", 2, 2, 7, 2, -5, "MISMATCH"),
        ("A1", "I3", 1, 1, None, 1, None, "UNKNOWN"),
    ]


def test_spend_cube_distinguishes_subtotals_from_null_keys(answer):
    august = date(2025, 8, 1)
    lines = [
        make_line("K1", 1, incentive_amount=5),
        make_line("K1", 2, account_number=None),
    ]
    null_account_totals = (1, 1, 2, None)
    a1_totals = (1, 1, 1, 5)
    grand_totals = (2, 1, 3, 5)
    assert [row[1:] for row in answer(spend.spend_cube, lines)] == [
        (0, None, august, "OTHER", *null_account_totals),
        (0, "A1", august, "OTHER", *a1_totals),
        (1, None, august, None, *null_account_totals),
        (1, "A1", august, None, *a1_totals),
        (2, None, None, "OTHER", *null_account_totals),
        (2, "A1", None, "OTHER", *a1_totals),
        (3, None, None, None, *null_account_totals),
        (3, "A1", None, None, *a1_totals),
        (4, None, august, "OTHER", *grand_totals),
        (5, None, august, None, *grand_totals),
        (6, None, None, "OTHER", *grand_totals),
        (7, None, None, None, *grand_totals),
    ]


def test_late_arriving_file_revises_weekly_spend(answer):
    late_lines = [
        make_line("K1", -1),
        make_line("K2", 4),
        make_line("K3", 9, "08-25"),
        make_line("K4", 9, None),
    ]
    assert answer(spend.replay_spend_history, [make_line("K1", 5)], late_lines) == [
        (date(2025, 8, 18), date(2025, 8, 27), 1, 1, 1, 1, 5),
        (date(2025, 8, 18), date(2025, 8, 28), 2, 2, 3, 2, 8),
        (date(2025, 8, 25), date(2025, 8, 28), 1, 1, 1, 1, 9),
    ]


def test_forecast_treats_missing_week_as_zero(answer):
    # The linear fit to 3, 0 and 9 has mean 4 and slope 3.
    lines = [
        make_line("K1", 3, "08-04"),
        make_line("K2", 9, "08-18"),
        make_line("K3", 5, account_number="A2"),
    ]
    week_starts = [date(2025, 8, 25) + timedelta(weeks=offset) for offset in range(4)]
    assert answer(learning.forecast_weekly_spend, lines) == [
        *(
            ("A1", week_start, 3, pytest.approx(amount))
            for week_start, amount in zip(week_starts, (10, 13, 16, 19))
        ),
        *(("A2", week_start, 1, 5) for week_start in week_starts),
    ]


def test_latest_invoice_version_fully_replaces_earlier_versions(answer, warehouse):
    a = make_line("K1", 1)
    b = make_line(None, 10)
    c = make_line("K2", None)
    other_lines = [
        make_line("K3", 7, invoice_number="I2"),
        make_line("K4", 7, invoice_number=None),
    ]
    loads = [a, a, b, *other_lines], [a, a, a, c], [b]
    assert answer(
        publishing.restate_reissued_invoices, *loads, warehouse=warehouse.root
    ) == [
        ("A1", "I1", 1, "L1", False, 3, 12, 3, 0, 12),
        ("A1", "I1", 2, "L2", False, 4, 3, 2, 1, -9),
        ("A1", "I1", 3, "L3", True, 1, 10, 1, 4, 7),
        ("A1", "I2", 1, "L1", True, 1, 7, 1, 0, 7),
    ]
    restated_rows = warehouse.read("silver", "restated_invoice_lines").collect()
    assert sorted(row.bronze_row_id for row in restated_rows) == [13, 14, 30]


def test_spend_bridge_applies_volume_then_mix_then_price(answer):
    def make_shipment(tracking_number, cost, month_day, zone):
        return make_line(tracking_number, cost, month_day, zone=zone, billed_weight=1)

    july = [make_shipment("K1", 10, "07-01", 2), make_shipment("K2", 30, "07-31", 8)]
    august = [make_shipment(f"K{n}", 11, "08-15", 2) for n in (3, 4)] + [
        make_shipment("K5", 7, "08-15", 5)
    ]
    october = [make_shipment("K6", 1, "10-01", 2)]
    assert answer(shipments.spend_change_bridge, july + august + october) == [
        ("A1", None, date(2025, 8, 1), 2, 3, 40, 60, 27, 29)
    ]


def test_flags_fuel_rate_more_than_one_percentage_point_above_median(answer):
    fuel_charges = {"K1": 9, "K2": 10, "K3": 10, "K4": 11, "K5": Decimal("11.01")}
    lines = [
        make_line(tracking_number, 100, charge_description_code=3, **SHIPMENT_FIELDS)
        for tracking_number in [*fuel_charges, "K6"]
    ]
    lines += [
        make_line(*charge, charge_description_code="FSC", **SHIPMENT_FIELDS)
        for charge in fuel_charges.items()
    ]
    lines.append(
        make_line("K1", 50, charge_category_code="ADJ", charge_description_code="FSC")
    )
    assert [
        (row[0], row[3], *row[5:]) for row in answer(audits.fuel_surcharge_audit, lines)
    ] == [
        (tracking_number, amount, 5, 0.1, 10, tracking_number == "K5")
        for tracking_number, amount in fuel_charges.items()
    ]


def test_transit_times_exclude_missing_and_invalid_delivery_dates(answer):
    delivery_dates = [
        "8/10/2025",
        "8/11/2025",
        "8/13/2025",
        "8/18/2025",
        "8/9/2025",
        "soon",
        None,
    ]
    lines = [
        make_line(
            f"K{n}",
            2,
            billed_weight=1,
            zone=2,
            shipment_date="2025-08-10",
            delivery_date=delivery_date,
        )
        for n, delivery_date in enumerate(delivery_dates)
    ]
    assert answer(
        shipments.delivery_performance, [*lines, make_line("K9", 5, billed_weight=1)]
    ) == [(None, "2", date(2025, 8, 1), 7, 14, 2, 1, 4, 3.0, 1, 8)]
