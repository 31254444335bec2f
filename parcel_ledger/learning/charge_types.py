"""Predict charge types from line descriptions, for codes that the rules do not cover."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from parcel_ledger.functions.charges import CHARGE_RULES, UNCLASSIFIED
from parcel_ledger.functions.measures import zero_if_null, sum_where
from parcel_ledger.operators.combine import join_group_summary
from parcel_ledger.sources.scratch import materialize

DESCRIPTION_COLUMNS = ("charge_description", "charge_classification_code")

# Pseudo-count, in lines, given to the coarser estimate when smoothing a more specific one.
_BACKOFF_WEIGHT = 0.5


def _extract_features(descriptions: DataFrame) -> DataFrame:
    """Explode into one row per feature: full description, classification code and each word."""

    def make_feature(kind: str, text: Column) -> Column:
        return struct(lit(kind).alias("kind"), text.alias("text"))

    description, code = map(col, DESCRIPTION_COLUMNS)
    words = regexp_extract_all(lower(description), lit(r"[\p{L}\p{N}]+"), 0)
    features = concat(
        array(make_feature("description", description), make_feature("code", code)),
        transform(
            array_distinct(coalesce(words, array())), lambda w: make_feature("word", w)
        ),
    )
    return descriptions.select("wording_id", *CHARGE_RULES, inline(features)).dropna(
        subset="text"
    )


def _compute_log_likelihoods(
    descriptions: DataFrame, class_counts: Mapping[str, int]
) -> DataFrame:
    """Compute per-class log likelihoods and exact-description counts for each ``wording_id``."""
    features = _extract_features(descriptions)
    feature_counts = features.groupBy("kind", "text").agg(
        F.count("*").alias("wordings"),
        *[F.sum(label).alias(label) for label in class_counts],
    )
    overall_rate = sum(map(col, class_counts)) / sum(class_counts.values())
    known_features = join_group_summary(
        features.select("wording_id", "kind", "text"),
        feature_counts.filter(overall_rate > 0),
        ["kind", "text"],
        group_size="wordings",
        spread_by="wording_id",
    )
    is_full_description = col("kind") == "description"
    aggregations = []
    for label, count in class_counts.items():
        likelihood = (col(label) + overall_rate) / (count + 1)
        aggregations.append(
            sum_where(~is_full_description, log(likelihood)).alias(
                f"{label}_log_likelihood"
            )
        )
        aggregations.append(
            sum_where(is_full_description, label).alias(f"{label}_by_description")
        )
    return known_features.groupBy("wording_id").agg(*aggregations)


def _with_probabilities(df: DataFrame, weights: Mapping[str, Column]) -> DataFrame:
    """Normalize the per-class weights into ``<type>_p`` probability columns."""
    probability_columns = [f"{name}_p" for name in weights]
    weighted_df = df.withColumns(dict(zip(probability_columns, weights.values())))
    total = sum(map(col, probability_columns))
    return weighted_df.withColumns(
        {name: col(name) / total for name in probability_columns}
    )


def _classify(descriptions: DataFrame, class_counts: Mapping[str, int]) -> DataFrame:
    """Add ``suggested_type`` and ``confidence`` to each distinct (description, code) pair."""
    df = descriptions.join(
        _compute_log_likelihoods(descriptions, class_counts), "wording_id", "left"
    )
    log_scores = {
        label: zero_if_null(f"{label}_log_likelihood") + math.log(count)
        for label, count in class_counts.items()
    }
    df = df.withColumn("top_score", array_max(array(*log_scores.values())))
    df = _with_probabilities(
        df,
        {label: exp(score - col("top_score")) for label, score in log_scores.items()},
    )
    for suffix in ("_by_description", ""):
        weights = {
            label: zero_if_null(label + suffix) + _BACKOFF_WEIGHT * col(f"{label}_p")
            for label in class_counts
        }
        df = _with_probabilities(df, weights)

    candidates = [
        struct((-col(f"{label}_p")).alias("doubt"), lit(label).alias("name"))
        for label in class_counts
    ]
    best = array_min(array(*candidates))
    return df.withColumns(
        {"suggested_type": best["name"], "confidence": -best["doubt"]}
    )


def suggest_charge_types(lines: DataFrame, train_before: date) -> DataFrame:
    """Train on classified lines billed before ``train_before`` and predict types for the rest.

    Naive Bayes over description words and the classification code handles unseen descriptions.
    Training examples with the same description, or the same description and code, take precedence.
    Training and inference run once per distinct (description, code) pair rather than per line.
    """
    charge_type = col("charge_type")
    is_training = (charge_type != UNCLASSIFIED) & (
        col("invoice_date") < lit(train_before)
    )
    labelled_lines = materialize(
        lines.select(
            "bronze_row_id",
            charge_type,
            *DESCRIPTION_COLUMNS,
            when(is_training, charge_type).alias("label"),
        )
    )
    descriptions = materialize(
        labelled_lines.groupBy(*DESCRIPTION_COLUMNS).agg(
            F.min("bronze_row_id").alias("wording_id"),
            F.count("*").alias("lines"),
            *[count_if(col("label") == label).alias(label) for label in CHARGE_RULES],
        )
    )
    totals = descriptions.agg(
        *[F.sum(label).alias(label) for label in CHARGE_RULES]
    ).first()
    class_counts = {label: count for label, count in totals.asDict().items() if count}

    unlabelled_lines = labelled_lines.filter(col("label").isNull())
    if class_counts:
        predictions = _classify(descriptions, class_counts)
        suggestions = join_group_summary(
            unlabelled_lines,
            predictions.select(
                *DESCRIPTION_COLUMNS, "lines", "suggested_type", "confidence"
            ),
            DESCRIPTION_COLUMNS,
            group_size="lines",
            spread_by="bronze_row_id",
        )
    else:
        suggestions = unlabelled_lines.withColumns(
            {
                "suggested_type": lit(None).cast("string"),
                "confidence": lit(None).cast("double"),
            }
        )
    return suggestions.select(
        "bronze_row_id", "charge_type", "suggested_type", "confidence"
    )
