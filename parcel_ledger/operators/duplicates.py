"""Detection of duplicate charge lines and overlapping files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
)

from parcel_ledger.functions.charges import CHARGE_KEY, is_tracked
from parcel_ledger.functions.measures import TOTAL_TYPE, safe_divide
from parcel_ledger.operators.combine import join_group_summary
from parcel_ledger.session import get_shuffle_partitions
from parcel_ledger.sources.scratch import materialize, staged, storing_only_the_result

# Target block size when splitting the list of files that contain a charge.
FILES_PER_BLOCK = 256


def _filter_duplicate_charges(rows: DataFrame) -> DataFrame:
    """Keep rows with a duplicated charge key, adding ``copies`` and ``original_row_id``."""
    charge_counts = rows.groupBy(*CHARGE_KEY).agg(
        F.min("bronze_row_id").alias("original_row_id"), count("*").alias("copies")
    )
    duplicate_keys = charge_counts.filter(col("copies") > 1)
    return join_group_summary(
        rows, duplicate_keys, CHARGE_KEY, group_size="copies", spread_by="bronze_row_id"
    )


def duplicate_overbilling(lines: DataFrame) -> DataFrame:
    """Return duplicate charge lines, excluding the first occurrence of each charge.

    A duplicate is WITHIN_LOAD if the same load has an earlier occurrence, which suggests double
    billing. Otherwise it is ACROSS_LOADS, which suggests redelivered rows.
    """
    row_id = col("bronze_row_id")
    detail_cols = ["load_event_id", "account_number", "tracking_number", "net_amount"]
    with staged(
        lines.filter(is_tracked()).select(row_id, "load_event_id", *CHARGE_KEY)
    ) as tracked:
        occurrences = materialize(
            _filter_duplicate_charges(tracked).select(
                row_id, "original_row_id", *detail_cols
            )
        )

    charge_load_key = ["original_row_id", "load_event_id"]
    load_summary = occurrences.groupBy(*charge_load_key).agg(
        F.min(row_id).alias("first_in_load"), count("*").alias("copies_in_load")
    )
    duplicates = join_group_summary(
        occurrences.filter(row_id != col("original_row_id")),
        load_summary,
        charge_load_key,
        group_size="copies_in_load",
        spread_by="bronze_row_id",
    )
    copy_kind = when(row_id > col("first_in_load"), "WITHIN_LOAD").otherwise(
        "ACROSS_LOADS"
    )
    return duplicates.select(
        row_id, "original_row_id", *detail_cols, copy_kind.alias("copy_kind")
    )


def _build_file_pair_tiles(file_charges: DataFrame) -> DataFrame:
    """Partition each shared charge's file pairs into tiles of two short, sorted file ID arrays.

    A charge found in few files needs one tile. Otherwise its files are hash-partitioned into
    blocks, with one tile per pair of blocks, so no task has to collect the full file list.
    """
    block_count = ceil(col("copies") / FILES_PER_BLOCK).cast("int")
    blocks = (
        file_charges.withColumn("last_block", block_count - 1)
        .withColumn("block", pmod(F.hash("file_id"), block_count))
        .groupBy("original_row_id", "net_amount", "last_block", "block")
        .agg(sort_array(collect_list("file_id")).alias("files"))
    )
    row_blocks = blocks.select(
        "original_row_id",
        "net_amount",
        col("block").alias("row"),
        explode(sequence("block", "last_block")).alias("column"),
        col("files").alias("row_files"),
    )
    column_blocks = blocks.select(
        "original_row_id",
        explode(sequence(lit(0), "block")).alias("row"),
        col("block").alias("column"),
        col("files").alias("column_files"),
    )
    return row_blocks.join(column_blocks, ["original_row_id", "row", "column"])


def _file_pairs(tiles: DataFrame) -> DataFrame:
    """Aggregate identical tiles, then explode each into one row per file pair."""
    on_diagonal = (col("row") == col("column")).alias("on_diagonal")
    tile_totals = tiles.groupBy("row_files", "column_files", on_diagonal).agg(
        count("*").alias("charges"), F.sum("net_amount").alias("amount")
    )
    left, right = col("one"), col("other")
    return (
        tile_totals.repartition(
            get_shuffle_partitions(tiles.sparkSession), "row_files", "column_files"
        )
        .withColumn("one", explode("row_files"))
        .withColumn("other", explode("column_files"))
        .filter(~col("on_diagonal") | (left < right))
        .withColumns(
            {"file_id_a": least(left, right), "file_id_b": greatest(left, right)}
        )
    )


@storing_only_the_result
def overlapping_files(lines: DataFrame) -> DataFrame:
    """Find pairs of files that share charges, such as a reissued export and its original.

    Charges found in the same set of files are aggregated before pairs are generated. A file sent
    n times therefore produces each of its result rows once, rather than once per charge.
    """
    deduplicated = (
        lines.filter(is_tracked())
        .groupBy("file_id", *CHARGE_KEY)
        .agg(F.min("bronze_row_id").alias("bronze_row_id"))
    )
    file_charges = materialize(deduplicated)
    charge_counts = materialize(file_charges.groupBy("file_id").count())

    pairs = (
        _file_pairs(_build_file_pair_tiles(_filter_duplicate_charges(file_charges)))
        .groupBy("file_id_a", "file_id_b")
        .agg(
            F.sum("charges").alias("shared_charges"),
            F.sum("amount").cast(TOTAL_TYPE).alias("shared_amount"),
        )
    )
    for side in "ab":
        pairs = pairs.join(
            charge_counts.toDF(f"file_id_{side}", f"charges_{side}"), f"file_id_{side}"
        )
    return pairs.select(
        "file_id_a",
        "file_id_b",
        "charges_a",
        "charges_b",
        "shared_charges",
        safe_divide("shared_charges", least("charges_a", "charges_b")).alias("overlap"),
        "shared_amount",
    )
