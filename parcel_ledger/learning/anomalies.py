"""Rank shipments for review using multivariate anomaly detection."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count_if,
    covar_pop,
    desc,
    greatest,
    lit,
    signum,
    sqrt,
    struct,
)

from parcel_ledger.functions.charges import is_accessorial
from parcel_ledger.functions.measures import zero_if_null, sum_where
from parcel_ledger.functions.parsing import parse_zone
from parcel_ledger.operators.ranking import with_row_number
from parcel_ledger.operators.shipments import COST_COLUMN, build_shipments_with_rating
from parcel_ledger.sources.scratch import materialize

FEATURE_COLUMNS = (
    COST_COLUMN,
    "billed_weight",
    "zone_number",
    "surcharge_amount",
    "surcharge_count",
)

# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
_MAX_INLIER_SQUARED_DISTANCE = 20.5
_REFITS = 2
# Added to every variance so that constant features still have a nonzero scale.
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class _MultivariateNormal:
    """A multivariate normal model of the array column ``scaled``."""

    centre: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(cls, shipments: DataFrame) -> _MultivariateNormal:
        features = [col("scaled")[i] for i in range(len(FEATURE_COLUMNS))]
        pairs = combinations_with_replacement(features, 2)
        means, upper_triangle = shipments.agg(
            array(*[zero_if_null(avg(feature)) for feature in features]),
            array(*[zero_if_null(covar_pop(*pair)) for pair in pairs]),
        ).first()
        covariance = np.zeros((len(FEATURE_COLUMNS), len(FEATURE_COLUMNS)))
        covariance[np.triu_indices(len(FEATURE_COLUMNS))] = upper_triangle
        # With missing features, pairwise covariances are computed over different rows, which can
        # produce slightly negative eigenvalues.
        eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
        precision = (
            eigenvectors / (eigenvalues.clip(min=0) + _MIN_VARIANCE) @ eigenvectors.T
        )
        return cls(np.array(means), precision)

    def _project(self, matrix: np.ndarray) -> list[Column]:
        """Multiply the matrix by the deviations from the mean, using 0 for missing features."""
        deviations = [
            zero_if_null(col("scaled")[i] - mean)
            for i, mean in enumerate(self.centre.tolist())
        ]
        return [
            sum(
                deviation * coefficient
                for deviation, coefficient in zip(deviations, row)
                if coefficient
            )
            for row in matrix.tolist()
        ]

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance from the mean."""
        return sum(
            F.pow(z, 2) for z in self._project(np.linalg.cholesky(self.precision).T)
        )

    def least_expected_trait(self) -> Column:
        """Return the feature with the largest absolute standardized residual given the others."""
        residuals = self._project(
            self.precision / np.sqrt(np.diag(self.precision))[:, None]
        )
        candidates = [
            struct(F.abs(residual).alias("size"), lit(feature).alias("trait"))
            for feature, residual in zip(FEATURE_COLUMNS, residuals)
        ]
        return greatest(*candidates)["trait"]


def learned_shipment_anomalies(lines: DataFrame) -> DataFrame:
    """Compute each shipment's ``anomaly_score``, 1-based ``review_rank`` and ``main_reason``.

    The score is the Mahalanobis distance over log-scaled cost, weight, zone and surcharges, so it
    detects anomalies that a cost-only check misses, such as a light parcel priced like a heavy one.
    The model is refitted on inliers only, so that outliers cannot mask themselves by skewing it.
    Each fit runs a single aggregation.
    """
    shipments = build_shipments_with_rating(
        lines,
        ["billed_weight", "zone"],
        sum_where(is_accessorial()).alias("surcharge_amount"),
        count_if(is_accessorial()).alias("surcharge_count"),
    ).withColumn("zone_number", parse_zone(col("zone")))
    # asinh is log-like but defined at zero. Spark's version overflows on large negative amounts.
    scaled_features = array(
        *[signum(c) * asinh(F.abs(c)) for c in FEATURE_COLUMNS]
    ).alias("scaled")
    output_columns = ["tracking_number", "account_number", *FEATURE_COLUMNS]
    shipments = materialize(shipments.select(*output_columns, scaled_features))

    model = _MultivariateNormal.fit(shipments)
    for _ in range(_REFITS):
        model = _MultivariateNormal.fit(
            shipments.filter(model.squared_distance() < _MAX_INLIER_SQUARED_DISTANCE)
        )

    scored_df = shipments.select(
        *output_columns,
        F.round(sqrt(model.squared_distance()), 6).alias("anomaly_score"),
        model.least_expected_trait().alias("main_reason"),
    )
    return with_row_number(
        scored_df, "review_rank", [], [desc("anomaly_score"), "tracking_number"]
    )
