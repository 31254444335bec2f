"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from parcel_ledger.llm.frames import stored
from tests.builders import make_df
from tests.llm.corpus import (
    documents,
    replace_random_words,
    has_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    split_words,
)

CLEAN_DOCS = [(n, generate_text(n, 150)) for n in range(300)]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 150).replace(" ", " | ")) for n in range(300, 330)
]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1]),
    (401, replace_random_words(CLEAN_DOCS[1][1], 0, 2)),
]
# This password is a fake test value.
DOC_WITH_SECRET = (
    500,
    f"{generate_text(500, 100)} password=Zq8x1LwT4 {generate_text(501, 50)}",
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, ["a", "b", "b", None][i % 4], text and len(text) or 0, "own")
        for i, (doc_id, text) in enumerate(
            [
                *CLEAN_DOCS,
                *LOW_QUALITY_DOCS,
                *DUPLICATE_DOCS,
                DOC_WITH_SECRET,
                *make_edge_case_rows(),
            ]
        )
    ]
    docs_df = documents(spark, rows, ", source string, n_chars long, kept string")
    docs_df.coalesce(2).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, int(n < 300), 0) for n in range(0, 330, 2)] + [
        (1, None, None),
        (None, 1, 0),
    ]
    labels = make_df(spark, labels, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")

    stage_outputs = []

    def store_and_capture(*args):
        df = stored(*args)
        stage_outputs.append((df.dtypes, df.collect()))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "stored", store_and_capture)
        assert (
            corpus_pipeline.run(spark, str(corpus_dir)).collect()
            == stage_outputs[-1][1]
        )
    assert all(dtypes == docs_df.dtypes for dtypes, _ in stage_outputs[:-1])
    return {
        name: rows
        for (name, _), (_, rows) in zip(corpus_pipeline.STAGES, stage_outputs)
    }


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_quality_filter_drops_low_quality_and_keeps_clean_documents(results):
    retained_ids = ids(results["quality_rules"])
    assert {
        doc_id for doc_id, _ in [*CLEAN_DOCS, *DUPLICATE_DOCS, DOC_WITH_SECRET]
    } <= set(retained_ids)
    assert not {9001, 9002, 9003, 9006, *range(300, 330)} & set(retained_ids)


def test_near_dedup_keeps_one_document_per_cluster(results):
    dropped_ids = ids(results["quality_rules"]) - ids(results["near_dedup"])
    assert dropped_ids == {400: 1, 401: 1, 9007: 1, 9008: 1}


def test_secret_scan_redacts_only_the_secret(results):
    assert ids(results["secret_scan"]) == ids(results["near_dedup"])
    (redacted_row,) = set(results["secret_scan"]) - set(results["near_dedup"])
    assert redacted_row.text == DOC_WITH_SECRET[1].replace("Zq8x1LwT4", "<REDACTED>")
    assert redacted_row.n_chars == len(redacted_row.text)


def test_mixing_upsamples_whole_rows_to_150_percent_of_word_count(results):
    before = results["secret_scan"]
    after = results["source_mixing"]
    assert set(after) <= set(before) and max(Counter(after).values()) == 2
    assert has_conflicting_columns(after) and {row.kept for row in after} == {"own"}
    sizes = [[len(split_words(row.text)) for row in rows] for rows in (before, after)]
    assert sum(sizes[1]) == pytest.approx(
        1.5 * sum(sizes[0]), abs=max(sizes[0]) / 2 + 500
    )


def test_packing_includes_every_mixed_row(results):
    first_chunks = [chunk for chunk in results["best_fit_packing"] if chunk.piece == 0]
    assert ids(first_chunks) == ids(results["source_mixing"])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, [], ", source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = make_df(spark, [], "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
