"""Tests for exact quality metrics and likelihood-ratio classification of held-out documents."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from math import log
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from parcel_ledger.llm.quality import fit_log_ratios, score_quality
from parcel_ledger.llm.queries import score_quality_from_labels, read_corpus_table
from tests.builders import make_df
from tests.llm.corpus import (
    documents,
    has_conflicting_columns,
    make_edge_case_rows,
    get_query_plan,
    generate_text,
    split_words,
)


def measures(text: str) -> dict:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


def test_metrics_match_brute_force(spark, capsys):
    rng = Random(0)
    fragments = [*"ab \n\x0b\x1c\xa0é\U0001f600\0", "a b ", "\r\n", "#|"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(200)))) for n in range(1500)
    ]
    numbers = [str(number) for number in range(60)]
    boundary_cases = [
        numbers[:49],
        numbers[:50],
        *(numbers[:n] + numbers[:15] for n in (44, 45)),
    ]
    rows += [(-1, " ".join(words)) for words in boundary_cases] + make_edge_case_rows()
    scored_df = score_quality(
        documents(spark, rows).withColumn("KEPT", lit(1)), np.zeros(8)
    )
    actual = scored_df.collect()
    assert (
        len(actual) == len(rows)
        and has_conflicting_columns(actual)
        and "KEPT" not in scored_df.columns
    )
    for row in actual:
        assert measures(row.text or "").items() <= row.asDict().items()
        assert row.kept is not row.base_failed
    plan = get_query_plan(scored_df, capsys)
    assert "Exchange" not in plan and plan.count("measure(") == 1


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    rows = [
        (1, "a b a b c"),
        (2, "a b"),
        (3, "c | c | d"),
        (3, "d"),
        (None, "a"),
        (4, None),
    ]
    ngrams = {
        text: [*split_words(text), *pairwise(split_words(text))] for _, text in rows
    }
    raw = Counter(ngram for _, text in rows for ngram in ngrams[text])
    target = Counter(ngram for _, text in rows[:2] for ngram in ngrams[text])
    log_ratios = {
        g: log((target[g] + 1) / (raw[g] * target.total() / raw.total() + 1))
        for g in raw
    }

    docs_df = documents(spark, rows)
    trusted_ids_df = make_df(spark, [(1,), (2,), (2,), (None,)], "doc_id long")
    for row in score_quality(
        docs_df, fit_log_ratios(docs_df, trusted_ids_df, prior=1)
    ).collect():
        assert row.score == pytest.approx(
            fmean([log_ratios[g] for g in ngrams[row.text]] or [0])
        )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 80))]])
def test_falls_back_to_rules_without_trusted_documents(spark, rows):
    docs_df = documents(spark, rows)
    scored_df = score_quality(docs_df, fit_log_ratios(docs_df, docs_df.limit(0)))
    assert [(row.score, row.kept) for row in scored_df.collect()] == [(0, True)] * len(
        rows
    )


def test_predictions_match_held_out_labels(spark, large_folder):
    labels_df = read_corpus_table(spark, large_folder, "labels")
    is_held_out = pmod(xxhash64("doc_id"), lit(2)) == 0
    docs_df = read_corpus_table(spark, large_folder, "documents")
    scored_df = score_quality_from_labels(
        docs_df, labels_df.filter(~is_held_out)
    ).filter(~col("base_failed"))
    grouped_by_label = scored_df.join(labels_df.filter(is_held_out), "doc_id").groupBy(
        "quality"
    )
    retention_rates = dict(grouped_by_label.agg(avg(col("kept").cast("int"))).collect())
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.03
