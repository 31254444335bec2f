"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    ceil,
    col,
    count,
    desc_nulls_first,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from parcel_ledger.functions.measures import zero_if_null
from parcel_ledger.llm.frames import nest_columns, stored, unnest_columns
from parcel_ledger.llm.texts import WORD_PATTERN
from parcel_ledger.operators.combine import join_group_summary, join_null_safe
from parcel_ledger.operators.ranking import with_running_totals, with_row_number


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return zero_if_null(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning the weights in ``cycle`` round-robin.

    Sources are ordered by code point, with null last.
    """
    sources = documents.select("source").distinct()
    ranked = with_row_number(sources, "rank", [], [asc_nulls_last("source")])
    weight = lit([float(value) for value in cycle])[(col("rank") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def apportion(
    parties: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Add ``seats``, each party's share of its group's seat total (``house``), by highest quotient.

    A party's quotient for its ``k``-th seat is ``votes / (2k - 1)``, with ties broken by ascending
    ``party_col``. Each row must also include its group's ``all_votes`` and ``n_parties``. Rounding
    changes an allocation by at most half a seat, so only about one seat per party is uncertain and
    needs ranking. The cost is therefore independent of the total number of seats.
    """
    share = zero_if_null(try_divide("votes", "all_votes"))
    margin = col("n_parties") / 2 + 1
    min_seats = greatest(floor(share * (col("house") - margin) + 0.5), lit(0))
    max_seats = floor(share * (col("house") + margin) + 0.5)

    # A party's first candidate row represents all of its guaranteed seats.
    is_guaranteed = col("seat") == min_seats
    candidates = parties.withColumn(
        "seat", explode(sequence(min_seats, max_seats))
    ).withColumns(
        {
            "claimed": when(is_guaranteed, min_seats).otherwise(1),
            "quotient": when(~is_guaranteed, col("votes") / (2 * col("seat") - 1)),
        }
    )
    order_by = [desc_nulls_first("quotient"), asc_nulls_last(party_col)]
    ranked = with_running_totals(
        candidates, group_cols, order_by, {"filled": col("claimed")}
    )
    allocated_seats = when(col("filled") <= col("house"), col("claimed")).otherwise(0)
    return ranked.groupBy(*parties.columns).agg(F.sum(allocated_seats).alias("seats"))


def _with_target_sizes(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate ``budget`` times the total size by weight, redistributing capped sources' excess."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    # Assuming only the preceding sources are capped, each source gives a lower bound on tokens per
    # unit of weight. The source for which the assumption holds gives the maximum.
    ranked = with_running_totals(
        sources.filter(weight > 0),
        [],
        [cap / weight, "source"],
        {"caps": cap, "weights": weight},
    )
    remaining_tokens = lit(total_size) * budget - (col("caps") - cap)
    remaining_weight = greatest(lit(total_weight) - (col("weights") - weight), weight)
    tokens_per_weight = ranked.agg(F.max(remaining_tokens / remaining_weight)).first()[
        0
    ]
    return sources.withColumn(
        "target", least(cap.cast("double"), weight * (tokens_per_weight or 0.0))
    )


def _shard_quotas(
    shards: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    block_tokens: int,
) -> DataFrame:
    """Apportion token blocks across sources, then across the shards of each source."""
    source_sizes = shards.groupBy("source").agg(
        F.sum("shard_size").alias("source_size"), count("*").alias("n_shards")
    )
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    max_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = stored(
        join_null_safe(source_sizes, max_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    sources = _with_target_sizes(sources, budget, max_epochs)

    total_target, n_sources = sources.agg(
        zero_if_null(F.sum("target")), count("*")
    ).first()
    source_vote_cols = {
        "votes": col("target"),
        "all_votes": lit(total_target),
        "n_parties": lit(n_sources),
        "house": lit(round(total_target / block_tokens)),
    }
    source_quotas = apportion(sources.withColumns(source_vote_cols), [], "source")
    shard_vote_cols = {
        "votes": col("shard_size"),
        "all_votes": col("source_size"),
        "n_parties": col("n_shards"),
        "house": col("seats"),
    }
    joined = join_group_summary(
        shards, source_quotas, ["source"], group_size="n_shards", spread_by="shard"
    )
    quotas = apportion(
        joined.withColumns(shard_vote_cols).drop("seats"), ["source"], "shard"
    )
    return quotas.select(
        "source", "shard", "shard_size", "source_size", "target", "seats"
    )


def _tokens_read(position: Column) -> Column:
    """Count a document's tokens read up to ``position``, wrapping around at the shard's end."""
    shard_size = greatest("shard_size", lit(1))
    size = col("size")
    epochs = call_function("div", position, shard_size)
    return epochs * size + least(
        greatest(position % shard_size - col("before"), lit(0)), size
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    block_tokens: int = 16,
    shard_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens to sample from each document for a weighted mix of sources.

    ``budget`` times the corpus size is allocated according to ``weights``, a table of ``source``
    and ``weight``. Each target is capped at ``max_epochs`` times its source's size, and the excess
    is redistributed. ``size`` is a row's token count and defaults to its word count. Adds ``size``,
    ``source_size``, ``target`` (per source) and ``taken`` (tokens sampled, including repeats).

    Each source is hashed into shards of about ``shard_rows`` rows to spread large sources across
    tasks. Blocks of ``block_tokens`` are apportioned to sources, then to their shards. A shard's
    documents form a circular sequence in seeded order, and its quota of blocks is read from a
    seeded starting block. At most two documents per shard are therefore partially sampled.

    Null is treated as its own source. Sources without a positive weight get no tokens, and the
    largest of a source's duplicate weights is used. A null size counts as 0. Rows with null or
    duplicate ids are included. Results are deterministic regardless of input partitioning and
    order, except that rows with the same source, id and size may swap results.
    """
    size = word_count("text") if size is None else zero_if_null(size).cast("long")
    rows = nest_columns(
        documents, source=col("source"), doc_id=col("doc_id"), size=size
    )
    rows = rows.withColumn("draw", xxhash64(lit(seed), "doc_id", "size"))
    source_counts = documents.groupBy("source").agg(count("*").alias("n_rows"))
    rows = join_group_summary(
        rows, source_counts, ["source"], group_size="n_rows", spread_by="draw"
    )
    rows = rows.withColumn("shard", pmod("draw", ceil(col("n_rows") / shard_rows)))

    # A struct join key matches null sources and lets the join and the window share a shuffle.
    shard_key = struct("source", "shard").alias("ring")
    shards = stored(
        rows.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    )
    quotas = stored(_shard_quotas(shards, weights, budget, max_epochs, block_tokens))
    joined = rows.select(shard_key, "row", "size", "draw").join(
        quotas.select(shard_key, "*"), "ring"
    )

    preceding_window = (
        Window.partitionBy("ring")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = joined.withColumn(
        "before", zero_if_null(F.sum("size").over(preceding_window))
    )
    n_blocks = greatest(ceil(col("shard_size") / block_tokens), lit(1))
    start = pmod(xxhash64(lit(seed), "ring"), n_blocks) * block_tokens
    length = least(col("seats") * block_tokens, col("shard_size") * max_epochs)
    return unnest_columns(
        with_offsets,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        taken=_tokens_read(start + length) - _tokens_read(start),
    )


def resample_documents(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``taken / size`` times, rounding half up."""
    n_copies = zero_if_null(F.round(try_divide("taken", "size"))).cast("int")
    return unnest_columns(
        nest_columns(mixed, copy=explode(array_repeat(lit(0), n_copies)))
    )
