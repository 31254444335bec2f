"""Tests that source mixing meets its targets and quotas match sequential seat apportionment."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from parcel_ledger.llm.mixing import (
    apportion,
    cyclic_weights,
    mix_sources,
    resample_documents,
)
from tests.builders import make_df
from tests.llm.corpus import (
    documents,
    has_conflicting_columns,
    make_edge_case_rows,
    get_query_plan,
    split_words,
)


def apportion_sequentially(votes: list[int], total_seats: int) -> list[int]:
    seats = [0] * len(votes)
    for _ in range(total_seats):
        seats[
            max(range(len(votes)), key=lambda i: Fraction(votes[i], 2 * seats[i] + 1))
        ] += 1
    return seats


def compute_redistributed_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets, remaining = {}, dict(weights)
    while remaining:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            remaining.values()
        )
        capped = {
            s: 2 * sizes[s]
            for s, weight in remaining.items()
            if scale * weight > 2 * sizes[s]
        }
        targets |= capped or {
            source: scale * weight for source, weight in remaining.items()
        }
        remaining = {
            source: weight
            for source, weight in remaining.items()
            if source not in targets
        }
    return targets


@pytest.mark.usefixtures("as_if_large")
def test_apportion_matches_sequential_sainte_lague(spark):
    rng = Random(0)
    elections = [
        ([53_000, 24_000, 23_000], 7),
        ([5] * 4, 6),
        ([1] * 30 + [1000], 40),
        ([3], 0),
    ]
    for _ in range(60):
        votes = [rng.choice([0, 1, 3, 9, 50, 700]) for _ in range(rng.randrange(12))]
        elections.append(([1, *votes], rng.choice([1, 2, 5, 30, 400])))
    rows = [
        (election_id, party, count, sum(votes), len(votes), total_seats)
        for election_id, (votes, total_seats) in enumerate(elections)
        for party, count in enumerate(votes)
    ]
    schema = "election int, party int, votes long, all_votes long, n_parties long, house long"
    actual = sorted(
        apportion(make_df(spark, rows, schema), ["election"], "party").collect()
    )
    assert [row.seats for row in actual[:3]] == [3, 2, 2]
    assert [row.seats for row in actual] == [
        n for election in elections for n in apportion_sequentially(*election)
    ]


def test_sources_meet_targets_regardless_of_partitioning(spark, capsys):
    rng = Random(0)
    counts = {
        "B": 20,
        "a": 400,
        "b": 200,
        "c": 60,
        "d": 100,
        "é": 150,
        "\U0001f600": 5,
        None: 90,
    }
    sources = list(Counter(counts).elements())
    rows = [(n, "w " * rng.randrange(2000), source) for n, source in enumerate(sources)]
    rows += [(*row, "b") for row in make_edge_case_rows()] + [(-1, None, "empty")]
    docs_df = documents(spark, rows, ", source string")

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = compute_redistributed_targets(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * 3)), 1.5
    )

    weights_df = cyclic_weights(docs_df, [3, 1, 2])
    mixed_df = mix_sources(docs_df, weights_df, budget=1.5, shard_rows=50)
    actual = mixed_df.collect()
    sampled_sizes = Counter()
    assert len(actual) == len(rows) and has_conflicting_columns(actual)
    for row in actual:
        assert (row["size"], row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source], rel=1e-12)
        assert 0 <= row.taken <= 2 * row["size"]
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, abs=32)
    assert 0 < sum(row.taken % (row["size"] or 1) > 0 for row in actual) <= 2 * 25
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(mixed_df, capsys)
    )

    repartitioned_mix_df = mix_sources(
        docs_df.repartition(5), weights_df, budget=1.5, shard_rows=50
    )
    assert Counter(
        (row.doc_id, row.taken) for row in repartitioned_mix_df.collect()
    ) == Counter((row.doc_id, row.taken) for row in actual)


@pytest.mark.parametrize("sources", ["", "abc"])
def test_sources_without_positive_weight_are_not_sampled(spark, sources):
    docs_df = documents(
        spark, [(1, "w " * 64, source) for source in sources], ", source string"
    )
    weights_df = make_df(
        spark, [("a", 1.0), ("a", None), ("b", -1.0)], "source string, weight double"
    )
    mixed_df = (
        mix_sources(docs_df, weights_df).orderBy("source").select("target", "taken")
    )
    assert mixed_df.collect() == [(128, 128), (0, 0), (0, 0)][: len(sources)]


def test_resampling_repeats_rows_by_rounded_sampling_ratio(spark):
    rows = [(10, 0), (10, 4), (10, 5), (10, 14), (10, 20), (0, 0)]
    resampled_df = resample_documents(make_df(spark, rows, "size long, taken long"))
    assert sorted(row.taken for row in resampled_df.collect()) == [5, 14, 20, 20]
