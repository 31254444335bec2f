"""Cluster accounts with similar billing profiles for peer comparison."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from parcel_ledger.errors import ModelFitError
from parcel_ledger.functions.charges import CHARGE_TYPES
from parcel_ledger.functions.measures import safe_divide
from parcel_ledger.sources.scratch import materialize

SHARE_COLUMNS = {f"{name.lower()}_share": name for name in CHARGE_TYPES}

MAX_STARTS = 10
MAX_ITERATIONS = 300


def _fit_kmeans(profiles: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if it does not converge or leaves a cluster empty."""
    kmeans = KMeans(
        k=segments,
        initSteps=segments + 1,
        maxIter=MAX_ITERATIONS,
        tol=1e-6,
        weightCol="count",
    )
    for attempt in range(MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).fit(profiles)
        nonempty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        if nonempty_clusters == segments and model.summary.numIter < MAX_ITERATIONS:
            return model
    raise ModelFitError(
        f"None of {MAX_STARTS} starts converged on {segments} segments."
    )


def segment_accounts(lines: DataFrame, segments: int = 4, seed: int = 0) -> DataFrame:
    """Cluster accounts by the share of their lines in each charge type.

    Accounts are weighted equally. Segments are numbered in centroid order, starting with the
    lowest share of base charges. Fewer segments than requested are returned only if there are too
    few distinct charge profiles. Raises ``ModelFitError`` if no attempt converges with every
    segment populated.
    """
    share_exprs = [
        safe_divide(count_if(col("charge_type") == charge_type), count("*")).alias(
            col_name
        )
        for col_name, charge_type in SHARE_COLUMNS.items()
    ]
    account_lines = lines.filter(col("account_number").isNotNull())
    accounts = materialize(
        account_lines.groupBy("account_number").agg(
            count("*").alias("line_count"), *share_exprs
        )
    )
    profiles = (
        accounts.groupBy(*SHARE_COLUMNS).count().sortWithinPartitions(*SHARE_COLUMNS)
    )
    segments = min(segments, profiles.count())
    if segments < 2:
        return accounts.withColumn("segment", lit(0))

    assembler = VectorAssembler(inputCols=list(SHARE_COLUMNS), outputCol="features")
    model = _fit_kmeans(assembler.transform(profiles), segments, seed)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(assembler.transform(accounts)).select(
        *accounts.columns, segment_ids[col("prediction")].alias("segment")
    )
