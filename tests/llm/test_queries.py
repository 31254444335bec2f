"""Tests for report queries against hand-computed results on a small dataset."""

from __future__ import annotations

import struct
from hashlib import sha256
from zlib import crc32

import pytest

from parcel_ledger.llm import queries
from tests.builders import make_df

# This token is a fake test value.
SECRET = 'é token="0123456789abcdef01234567" pwd=Xk9#mQ2$vL7p'
PASSAGE = " ".join(f"Sentence number {number} is here." for number in range(8))
TEXTS = [None, "A", SECRET, PASSAGE, f"New. {PASSAGE}"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_df(spark, enumerate(TEXTS), "doc_id long, text string"),
        "pages": make_df(
            spark, [(1, None, "<article>😀 a")], "page_id long, url string, html string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{corpus_dir}/{name}.parquet")
    return lambda query: sorted(query(spark, str(corpus_dir)).collect())


def test_packing_reports_checksums(report):
    chunks = report(queries.best_fit_packing)
    assert [chunk[:5] for chunk in chunks[:2]] == [
        (0, 0, 0, 1, crc32(bytes(4))),
        (1, 0, 0, 2, crc32(struct.pack("<2I", 320, 0))),
    ]
    assert len({chunk.sequence_id for chunk in chunks}) == 1


def test_secret_report_digest_covers_only_pattern_matches(report):
    rows = report(queries.secret_scan)
    pattern_matches = "assign:2:33,hex:9:33"
    assert rows[0] == (0, 0, 0, 0, digest(""), "")
    assert rows[2] == (
        2,
        1,
        0,
        1,
        digest(pattern_matches),
        f"{pattern_matches},strong:39:51",
    )


def test_suffix_and_sentence_dedup_reports_count_removed_bytes(report):
    suffix_rows = report(queries.suffix_array_dedup)
    size = len(PASSAGE)
    assert suffix_rows[0] == (0, 0, 0, 0, digest(""))
    assert suffix_rows[3] == (3, size, 0, 0, digest(PASSAGE))
    assert suffix_rows[4] == (4, size + 5, size, 1, digest("New. "))
    assert report(queries.sentence_span_dedup)[3:] == [
        (3, 0, 0, PASSAGE),
        (4, size, 1, "New. "),
    ]


def test_extraction_counts_code_points(report):
    assert report(queries.html_extraction) == [(1, None, "😀 a", 3)]
