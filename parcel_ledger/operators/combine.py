"""Union and join helpers, including null-safe joins and salting for skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from parcel_ledger.sources.scratch import materialize

# Keys with more rows than this are salted into buckets of roughly this size.
ROWS_PER_PART = 100_000
# Caps both the number of salted keys and the buckets per key. Any key or bucket left oversized
# by the cap still holds under 1/10,000 of the rows.
_SPREAD_LIMIT = 10_000
# Maximum total size of the join keys to broadcast in order to avoid shuffling wide rows.
BROADCAST_KEY_BYTES = 64 << 20
_ROW_HEADER_BYTES = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality, matching ``groupBy`` semantics."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def can_broadcast(table: DataFrame, key: str) -> bool:
    """Return whether broadcasts are enabled and the keys fit the size limit. Triggers a Spark job.

    Spark's own size check ignores the cost of shuffling the other side of the join.
    """
    if table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    size_bytes = F.sum(octet_length(col(key).cast("string")) + _ROW_HEADER_BYTES)
    return (table.agg(size_bytes).first()[0] or 0) <= BROADCAST_KEY_BYTES


def anti_join(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti join without sorting ``rows``, shuffling only if the keys cannot be broadcast."""
    keys = excluded.select(key)
    strategy = "broadcast" if can_broadcast(keys, key) else "shuffle_hash"
    return rows.join(keys.hint(strategy), key, "left_anti")


def join_group_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    *,
    group_size: str,
    spread_by: str,
    how: str = "inner",
    wide_rows: bool = False,
) -> DataFrame:
    """Join each row to its group's summary, salting hot keys to avoid skew.

    ``summary`` must have one row per key, including null keys, with the key's row count in the
    ``group_size`` column. Rows in large groups are salted by the hash of ``spread_by``, and their
    summary row is replicated for each salt. Small groups are not split.
    Set ``wide_rows`` to use a shuffle hash join built on the summary and avoid sorting ``rows``.
    """

    def join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        return join_null_safe(
            left, right.hint("shuffle_hash") if wide_rows else right, on, how
        )

    summary = materialize(summary)
    large_groups = summary.filter(col(group_size) > ROWS_PER_PART)
    if large_groups.isEmpty():
        return join(rows, summary, keys)

    salt_count = least(ceil(F.max(group_size) / ROWS_PER_PART), lit(_SPREAD_LIMIT))
    hot_keys = (
        large_groups.groupBy(xxhash64(*keys).alias("_key_hash"))
        .agg(F.max(group_size).alias("_size"), salt_count.cast("int").alias("_parts"))
        .orderBy(desc("_size"), "_key_hash")
        .limit(_SPREAD_LIMIT)
        .drop("_size")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.join(
            broadcast(hot_keys), xxhash64(*keys) == col("_key_hash"), "left"
        )
        return joined.fillna({"_parts": 1}).drop("_key_hash")

    salted = with_salt_count(rows).withColumn(
        "_salt", pmod(F.hash(spread_by), "_parts")
    )
    all_salts = explode(sequence(lit(0), col("_parts") - 1))
    replicated = with_salt_count(summary).withColumn("_salt", all_salts)
    return join(
        salted.drop("_parts"), replicated.drop("_parts"), [*keys, "_salt"]
    ).drop("_salt")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, *, spread_by: str
) -> DataFrame:
    """Left join to a lookup table with one row per key, salting any hot keys in ``rows``.

    Keys are counted, looked up once each, and joined back using ``join_group_summary``.
    """
    summary = rows.groupBy(key).agg(count("*").alias("_rows")).join(lookup, key, "left")
    joined = join_group_summary(
        rows, summary, [key], group_size="_rows", spread_by=spread_by
    )
    return joined.drop("_rows")
