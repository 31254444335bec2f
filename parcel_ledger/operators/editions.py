"""Versioning of reissued or reloaded invoices. An *edition* is an invoice's lines in one load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    when,
    xxhash64,
)

from parcel_ledger.functions.charges import CHARGE_KEY
from parcel_ledger.functions.measures import TOTAL_TYPE, zero_if_null
from parcel_ledger.operators.combine import join_group_summary
from parcel_ledger.operators.ranking import with_row_number
from parcel_ledger.sources.scratch import materialize, storing_only_the_result

INVOICE_KEY = ["account_number", "invoice_number"]
EDITION_KEY = [*INVOICE_KEY, "load_event_id"]


@storing_only_the_result
def invoice_editions(lines: DataFrame, loads: DataFrame) -> DataFrame:
    """Number each invoice's editions by load start time and diff each against the previous one.

    Lines are matched one-to-one, so a charge going from two occurrences to three counts as one
    added line. ``is_current`` is true only for the latest edition.
    """
    edition_number = col("edition_number")
    charges = materialize(
        lines.dropna(subset=INVOICE_KEY)
        .groupBy("load_event_id", *CHARGE_KEY)
        .agg(count("*").alias("copies"))
    )
    start_times = loads.groupBy("load_event_id").agg(
        F.min("started_at").alias("started_at")
    )
    edition_sizes = (
        charges.groupBy(*EDITION_KEY).count().join(start_times, "load_event_id")
    )
    editions = materialize(
        with_row_number(
            edition_sizes,
            "edition_number",
            INVOICE_KEY,
            ["started_at", "load_event_id"],
        )
    )
    edition_charges = join_group_summary(
        charges.withColumn("charge", xxhash64(*CHARGE_KEY)),
        editions,
        EDITION_KEY,
        group_size="count",
        spread_by="charge",
    )

    # Add each charge to its own edition and subtract it from the next, so the sum is the delta.
    sign = col("sign")
    copies = col("copies")
    delta = col("change")
    charge_deltas = (
        edition_charges.withColumn("sign", explode(lit([1, -1])))
        .withColumn(
            "edition_number",
            when(sign > 0, edition_number).otherwise(edition_number + 1),
        )
        .groupBy("edition_number", *CHARGE_KEY)
        .agg(
            F.sum(when(sign > 0, copies)).alias("copies"),
            F.sum(sign * copies).alias("change"),
        )
    )
    edition_deltas = charge_deltas.groupBy(*INVOICE_KEY, "edition_number").agg(
        F.sum(copies).alias("line_count"),
        zero_if_null(F.sum(copies * col("net_amount")))
        .cast(TOTAL_TYPE)
        .alias("total_net_amount"),
        F.sum(greatest(delta, lit(0))).alias("added_lines"),
        F.sum(greatest(-delta, lit(0))).alias("removed_lines"),
        zero_if_null(F.sum(delta * col("net_amount")))
        .cast(TOTAL_TYPE)
        .alias("amount_change"),
    )
    join_keys = [*INVOICE_KEY, "edition_number"]
    superseded = editions.select(*INVOICE_KEY, edition_number - 1, lit(True)).toDF(
        *join_keys, "is_replaced"
    )
    return (
        editions.join(edition_deltas, join_keys)
        .join(superseded, join_keys, "left")
        .select(
            *INVOICE_KEY,
            edition_number.cast("int"),
            "load_event_id",
            isnull("is_replaced").alias("is_current"),
            *edition_deltas.drop(*join_keys).columns,
        )
    )


def filter_current_edition_lines(lines: DataFrame, editions: DataFrame) -> DataFrame:
    """Keep lines that belong to a current edition or have no invoice."""
    superseded = editions.filter(~col("is_current")).select(*EDITION_KEY, "is_current")
    edition_status = (
        lines.groupBy(*EDITION_KEY).count().join(superseded, EDITION_KEY, "left")
    )
    current_lines = join_group_summary(
        lines,
        edition_status.filter(isnull("is_current")),
        EDITION_KEY,
        group_size="count",
        spread_by="bronze_row_id",
    )
    return current_lines.select(*lines.columns)
