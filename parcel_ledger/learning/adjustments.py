"""Predict which shipments will incur carrier adjustments, so that finance can accrue for them."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, log1p, when

from parcel_ledger.functions.measures import zero_if_null
from parcel_ledger.functions.parsing import parse_zone
from parcel_ledger.operators.shipments import get_rated_shipments
from parcel_ledger.sources.scratch import materialize

# Model inputs that are available when a parcel is first billed.
INPUT_COLUMNS = (
    "billed_weight",
    "entered_weight",
    "zone",
    "service_code",
    "has_dimensions",
)

# Precision of the normal prior on each standardized coefficient. Only matters for small datasets.
_PRIOR_PRECISION = 40.0
_SERVICE_BUCKETS = 64


def _with_features(shipments: DataFrame) -> DataFrame:
    log_billed_weight = log1p("billed_weight")
    log_entered_weight = when(col("entered_weight") > 0, log1p("entered_weight"))
    missing_dimensions = (~col("has_dimensions")).cast("double")
    zone = parse_zone(col("zone"))
    numeric_features = {
        "weight": log_billed_weight,
        "weight_squared": log_billed_weight * log_billed_weight / 10,
        "uplift": zero_if_null(log_billed_weight - log_entered_weight),
        "unweighed": log_entered_weight.isNull(),
        "unmeasured": missing_dimensions,
        "unmeasured_weight": missing_dimensions * log_billed_weight,
        "distance": zero_if_null(log1p(zone)),
        "unzoned": zone.isNull(),
    }
    hasher = FeatureHasher(
        numFeatures=_SERVICE_BUCKETS, inputCols=["service_code"], outputCol="service"
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "service"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(shipments.withColumns(numeric_features))
    )


def predict_adjustments(lines: DataFrame, train_before: date) -> DataFrame:
    """Predict the probability that each rated shipment incurs a positive adjustment.

    Fits a logistic regression on shipments first billed before ``train_before``. Identical examples
    are aggregated into one weighted row to reduce the data scanned per iteration. Expects the
    output of ``parse_and_classify_lines``, because the published curated table omits dimensions.
    """
    is_positive_adjustment = (col("charge_category_code") == "ADJ") & (
        col("net_amount") > 0
    )
    rated_shipments = get_rated_shipments(
        lines.withColumn("has_dimensions", col("package_dimensions").isNotNull()),
        INPUT_COLUMNS,
        (count_if(is_positive_adjustment) > 0).alias("adjusted"),
    )
    is_training = coalesce(col("invoice_date") < lit(train_before), lit(False))
    output_columns = ["tracking_number", "adjusted", "is_training"]
    shipments = materialize(
        rated_shipments.withColumn("is_training", is_training).select(
            *output_columns, *INPUT_COLUMNS
        )
    )

    train_df = shipments.filter("is_training")
    train_count, adjusted_count = train_df.agg(count("*"), count_if("adjusted")).first()
    if adjusted_count in (0, train_count):
        constant_probability = lit(
            adjusted_count / train_count if train_count else None
        ).cast("double")
        return shipments.select(
            *output_columns, constant_probability.alias("probability")
        )

    weighted_examples = train_df.groupBy(
        *INPUT_COLUMNS, col("adjusted").cast("double").alias("label")
    ).count()
    estimator = LogisticRegression(
        weightCol="count", regParam=_PRIOR_PRECISION / train_count
    )
    predictions = estimator.fit(_with_features(weighted_examples)).transform(
        _with_features(shipments)
    )
    return predictions.select(
        *output_columns, vector_to_array(col("probability"))[1].alias("probability")
    )
