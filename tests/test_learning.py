"""The models agree with direct solutions, or beat simple baselines on held-out data."""

from __future__ import annotations

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest

from parcel_ledger.learning import adjustments, anomalies, charge_types, rates, segments
from parcel_ledger.queries import learning as queries
from tests.builders import make_lines_df, collect_records, make_valid_line
from tests.comparison import connect

CUTOFF = date(2025, 6, 1)


def table(folder: str, sql: str) -> pd.DataFrame:
    with connect(folder) as conn:
        return conn.sql(sql).df()


def make_base_charge(weight, zone, amount, service="3", **fields) -> dict:
    return make_valid_line(
        charge_category_code="SHP",
        charge_category_detail_code="MAN",
        charge_description_code=service,
        billed_weight=weight,
        zone=zone,
        net_amount=amount,
        **fields,
    )


def test_base_rates_match_least_squares(spark, sample_folder):
    charges = table(sample_folder, queries.BASE_CHARGES_SQL)
    fitted = queries.fit_base_rates(spark, sample_folder).toArrow().to_pandas()
    assert sorted(fitted.bronze_row_id) == sorted(charges.bronze_row_id)
    for _, group in charges.merge(fitted).groupby("tariff"):
        features = np.c_[
            np.ones(len(group)), group.weight, group.zone, group.weight * group.zone
        ]
        expected = features @ np.linalg.lstsq(features, group.amount)[0]
        np.testing.assert_allclose(group.expected_amount, expected, atol=1e-7)
        np.testing.assert_allclose(group.list_amount.astype(float), group.amount)
        assert set(group.group_lines) == {len(group)}


def test_base_rates_handle_degenerate_and_extreme_tariffs(spark):
    singleton = [make_base_charge(2, "002", 7, "1", incentive_amount=1)]
    constant_features = [
        make_base_charge("1.1", 5, amount, "2") for amount in (1, 2, 6)
    ]
    saturated = [
        make_base_charge(w, z, a) for w, z, a in [(1, 2, 5), (2, 2, 9), (1, 3, 4)]
    ]
    max_weight = [make_base_charge("999999999999.999999", 3, 8)] * 150
    invalid = [
        make_base_charge(0, 2, 1),
        make_base_charge(1, "2a", 1),
        make_base_charge(1, 2, -1),
    ]
    lines_df = make_lines_df(
        spark, singleton + constant_features + saturated + max_weight + invalid
    )
    records = collect_records(rates.fit_base_rates(lines_df), "bronze_row_id")
    fitted = [row["expected_amount"] for row in records]
    assert fitted == pytest.approx([8, 3, 3, 3, 5, 9, 4, *[8] * 150], abs=1e-6)


def test_suggested_types_are_as_accurate_as_mode_by_description_baseline(
    spark, large_folder
):
    lines = table(large_folder, queries.LABELLED_LINES_SQL)
    training = lines[lines.trains]
    suggested = queries.suggest_charge_types(spark, large_folder).toArrow().to_pandas()
    assert sorted(suggested.bronze_row_id) == sorted(lines[~lines.trains].bronze_row_id)
    assert set(suggested.suggested_type) <= set(training.charge_type)
    assert suggested.confidence.between(0, 1).all()

    held_out = suggested.merge(lines).query("charge_type != 'OTHER'")
    type_modes = training.groupby("charge_description").charge_type.agg(
        lambda t: t.mode()[0]
    )
    baseline = held_out.charge_description.map(type_modes).fillna(
        training.charge_type.mode()[0]
    )
    accuracy = (held_out.suggested_type == held_out.charge_type).mean()
    assert accuracy >= (baseline == held_out.charge_type).mean() - 0.001


def test_unseen_descriptions_are_classified_by_tokens(spark):
    def make_described_charge(code, description, billed="2025-01-01"):
        return make_valid_line(
            charge_description_code=code,
            charge_description=description,
            invoice_date=billed,
        )

    training = [make_described_charge("FSC", "Fuel Levy")] * 3 + [
        make_described_charge("RES", "Home Delivery")
    ] * 5
    unseen = [
        make_described_charge("?", "Extra FUEL"),
        make_described_charge("?", None),
        make_described_charge("FSC", "home visit", billed=None),
    ]
    suggested_df = charge_types.suggest_charge_types(
        make_lines_df(spark, training + unseen), CUTOFF
    )
    assert [
        row["suggested_type"] for row in collect_records(suggested_df, "bronze_row_id")
    ] == [
        "FUEL",
        "ACCESSORIAL",
        "ACCESSORIAL",
    ]
    untrained_df = charge_types.suggest_charge_types(
        make_lines_df(spark, unseen), CUTOFF
    )
    assert [row[2:] for row in untrained_df.collect()] == [(None, None)] * 3


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_adjustment_probabilities_are_calibrated_and_beat_weight_baseline(
    spark, large_folder
):
    labelled = table(large_folder, queries.LABELLED_SHIPMENTS_SQL)
    predicted = queries.predict_adjustments(spark, large_folder).toArrow().to_pandas()
    joined = predicted.merge(labelled)
    assert len(joined) == len(predicted) == len(labelled)
    training = joined[joined.is_training]
    held_out = joined[~joined.is_training]
    assert training.probability.mean() == pytest.approx(
        training.adjusted.mean(), abs=0.002
    )
    baseline_auc = area_under_roc(held_out.weight, held_out.adjusted)
    assert area_under_roc(held_out.probability, held_out.adjusted) > baseline_auc + 0.03


@pytest.mark.parametrize(("billed", "probability"), [("2025-01-01", 0), (None, None)])
def test_adjustments_handle_single_class_or_empty_training_set(
    spark, billed, probability
):
    lines_df = make_lines_df(spark, [make_base_charge(1, None, 5, invoice_date=billed)])
    assert (
        adjustments.predict_adjustments(lines_df, CUTOFF).first().probability
        == probability
    )


def test_accounts_are_assigned_to_nearest_centroid(spark, large_folder):
    accounts = queries.segment_accounts(spark, large_folder).toArrow().to_pandas()
    shares = accounts[list(segments.SHARE_COLUMNS)]
    np.testing.assert_allclose(shares.sum(axis=1), 1)
    centroids = shares.groupby(accounts.segment).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.base_share.is_monotonic_increasing
    )
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == accounts.segment).all()


@pytest.mark.parametrize("mixes", [1, 3, 4])
def test_distinct_charge_mixes_get_separate_segments_up_to_cluster_limit(spark, mixes):
    codes = [["FSC"], ["RES"], ["RES"] * 60 + ["?"], ["RES"] * 61 + ["?"]][:mixes]
    lines = [
        make_valid_line(account_number=f"{mix}{suffix}", charge_description_code=code)
        for mix in range(mixes)
        for suffix in "ab"
        for code in codes[mix]
    ]
    assignments = segments.segment_accounts(make_lines_df(spark, lines)).collect()
    assert len({(row.account_number[0], row.segment) for row in assignments}) == mixes
    assert {row.segment for row in assignments} == set(range(mixes))


def test_injected_multivariate_anomalies_rank_first(spark):
    rng = Random(0)
    lines = []
    for number in range(400):
        weight = rng.randint(1, 60)
        zone = rng.randint(2, 8)
        price = round((4 + weight * zone / 4) * rng.uniform(0.95, 1.05), 2)
        lines.append(make_base_charge(weight, zone, price, tracking_number=number))
        if number % 2:
            lines.append(
                make_valid_line(tracking_number=number, charge_description_code="RES")
            )
    lines += [
        make_base_charge(1, 2, 100, tracking_number="light but dear"),
        make_base_charge(60, 8, 5, tracking_number="heavy but cheap"),
        make_valid_line(tracking_number="no rating or cost", net_amount=None),
    ]
    ranked = collect_records(
        anomalies.learned_shipment_anomalies(make_lines_df(spark, lines)), "review_rank"
    )
    assert [row["review_rank"] for row in ranked] == list(range(1, 404))
    assert {row["tracking_number"] for row in ranked[:2]} == {
        "light but dear",
        "heavy but cheap",
    }
    assert {row["main_reason"] for row in ranked[:2]} <= {
        "total_shipment_cost",
        "billed_weight",
    }
    scores = [row["anomaly_score"] for row in ranked]
    assert scores == sorted(scores, reverse=True)


def test_extreme_credit_is_top_anomaly(spark):
    lines = [
        make_base_charge(n % 7 + 1, 2, n + 5, tracking_number=n) for n in range(50)
    ]
    lines.append(make_base_charge(1, 2, "-999999999999", tracking_number="absurd"))
    ranked = collect_records(
        anomalies.learned_shipment_anomalies(make_lines_df(spark, lines)), "review_rank"
    )
    assert ranked[0]["tracking_number"] == "absurd"
