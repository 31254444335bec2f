"""Split skewed candidate groups caused by shared boilerplate without losing any similar pair.

Millions of documents that share a long passage can land in one bucket, even though few meet the
similarity threshold. Prefix filtering finds those with no false negatives: with shingles ordered
by ascending frequency, two similar sets share one within the first ``1 - similarity`` of each.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    size,
    when,
    xxhash64,
)

from parcel_ledger.llm.frames import stored
from parcel_ledger.llm.linking import drop_singleton_groups
from parcel_ledger.operators.combine import join_group_summary

# A group is skewed if it has more than CROWD_MEMBERS members. Within skewed groups, a shingle is
# common if it occurs in more than COMMON_HOLDERS sets.
CROWD_MEMBERS = 4096
COMMON_HOLDERS = 512


def _prefix_groups(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(group, id)`` for each set's rarest shingles, with a null group for common ones.

    The group key is a hash of the sets containing the shingle, so shingles shared by the same sets
    collapse into one group.
    """
    postings = shingle_sets.select(
        "id",
        xxhash64("id", "shingles").alias("set"),
        size("shingles").cast("long").alias("size"),
        "shingles",
    ).select("id", "set", "size", explode("shingles").alias("shingle"))
    doc_freqs = postings.groupBy("shingle").agg(
        count("*").alias("holders"), bit_xor("set").alias("group")
    )
    shingle_counts = (
        join_group_summary(
            postings, doc_freqs, ["shingle"], group_size="holders", spread_by="set"
        )
        .groupBy("id", "set", "size", "holders", "group")
        .count()
    )
    running_total = F.sum("count").over(
        Window.partitionBy("id", "set").orderBy("holders", "group")
    )
    ranked = shingle_counts.withColumn(
        "from_here", col("size") - running_total + col("count")
    )
    return ranked.filter(
        (col("from_here") * threshold.denominator >= col("size") * threshold.numerator)
        & (col("holders") > 1)
    ).select(when(col("holders") <= COMMON_HOLDERS, col("group")).alias("group"), "id")


def split_skewed_groups(
    members: DataFrame,
    get_shingles: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
) -> DataFrame:
    """Split skewed groups from ``drop_singleton_groups``, keeping each similar pair in a group.

    ``get_shingles`` returns the distinct ``(id, shingles)`` rows for a DataFrame of ids. Members of
    skewed groups are reassigned to small groups by their rare shingles. Only those made up almost
    entirely of common shingles, such as near-duplicates of one text, also keep their old group.
    """
    is_skewed = col("n") > CROWD_MEMBERS
    if members.filter(is_skewed).isEmpty():
        return members
    skewed_ids = stored(
        members.filter(is_skewed).groupBy("id").agg(F.max("bytes").alias("bytes"))
    )
    prefixes = stored(
        _prefix_groups(get_shingles(skewed_ids.select("id")), threshold).distinct()
    )
    retained = members.filter(is_skewed).join(
        prefixes.filter(isnull("group")), "id", "left_semi"
    )
    regrouped = prefixes.filter(isnotnull("group")).join(skewed_ids, "id")
    unchanged = members.filter(~is_skewed).unionByName(retained)
    return drop_singleton_groups(
        regrouped.unionByName(unchanged.select(*regrouped.columns))
    )
