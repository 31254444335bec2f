"""Profile each column position of the headerless export to detect schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    least,
    length,
    lit,
    posexplode,
    split,
    struct,
    when,
)

from parcel_ledger.functions.measures import zero_if_null, sum_where
from parcel_ledger.functions.parsing import parse_date, parse_decimal
from parcel_ledger.functions.periods import month_start, utc_date
from parcel_ledger.operators.combine import union_all
from parcel_ledger.schemas import LINEAGE_COLUMNS

# Spark applies whole-stage codegen to a scan only if it reads a limited number of columns.
_COLUMNS_PER_SCAN = 32


def profile_columns(cells_df: DataFrame) -> DataFrame:
    """Return non-null, date and decimal counts and the most frequent value for each position.

    Cells are counted by value first, so each distinct string is parsed once.
    """
    value, count = col("cell_value"), col("count")
    is_not_null = value.isNotNull()
    most_frequent = F.min(when(is_not_null, struct(-count, value)))
    by_position = cells_df.groupBy("col_index", value).count().groupBy("col_index")
    return by_position.agg(
        F.sum(count).alias("cell_count"),
        sum_where(is_not_null, count).alias("filled_count"),
        sum_where(parse_date(value).isNotNull(), count).alias("date_count"),
        sum_where(parse_decimal(value).isNotNull(), count).alias("decimal_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["cell_value"].alias("top_value"),
        zero_if_null(F.max(when(is_not_null, count))).alias("top_count"),
    )


def summarize_wide_columns(wide_df: DataFrame) -> DataFrame:
    """Return the position, non-null count, min and max of each data column in a wide table."""
    column_names = wide_df.columns[len(LINEAGE_COLUMNS) :]
    cells_df = union_all(
        wide_df.select(
            posexplode(array(*column_names[offset : offset + _COLUMNS_PER_SCAN]))
        ).select((col("pos") + offset).alias("position"), col("col").alias("value"))
        for offset in range(0, len(column_names), _COLUMNS_PER_SCAN)
    ).dropna()
    # Counting by value first uses a hash aggregate; a string min alone would sort every cell.
    stats_df = (
        cells_df.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("filled_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    columns_df = wide_df.sparkSession.tvf.posexplode(
        split(lit(",".join(column_names)), ",")
    )
    summary_df = columns_df.toDF("position", "column_name").join(
        stats_df, "position", "left"
    )
    return summary_df.fillna({"filled_count": 0})


def approx_column_cardinality(
    cells_df: DataFrame, standard_error: float = 0.0125
) -> DataFrame:
    """Return non-null and approximate distinct counts for each position and ingest month.

    Only fixed-size sketches are shuffled, never the values.
    """
    ingest_month = month_start(utc_date("ingested_at")).alias("ingest_month")
    grouped_cells = cells_df.filter(col("cell_value").isNotNull()).groupBy(
        ingest_month, "col_index"
    )
    approx_distinct = approx_count_distinct("cell_value", standard_error)
    return grouped_cells.agg(
        F.count("*").alias("filled_count"),
        least(approx_distinct, F.count("*")).alias("distinct_values"),
    )
