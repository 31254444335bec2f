"""Tests for secret detection by pattern matching and password strength. All credentials are fake."""

from __future__ import annotations

import re
from functools import cache
from math import log2
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from parcel_ledger.llm.guess_cost import GuessModel
from parcel_ledger.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    documents,
    has_conflicting_columns,
    make_edge_case_rows,
    get_query_plan,
)

MODEL = GuessModel()
HEX = "9f86d081884c7d659a2feaa0c55ad015"


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", "word"),
        ("dragon1987-05-23", "word date"),
        ("zxcvbnm,./monkey", "walk word"),
        ("k#Qk#Qk#Qk#Q", "repeat"),
        ("mnopqrstu", "walk"),
        ("summerJx7#vq2024", "word brute_force date"),
        ("", ""),
    ],
)
def test_recognises_each_segment_kind(value, kinds):
    segments = MODEL.segment(value)
    assert [segment.kind for segment in segments] == kinds.split()
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@given(st.lists(st.sampled_from("pass word qwe 1999 12 x Z # İ".split()), max_size=7))
def test_segmentation_has_minimum_cost(fragments):
    value = "".join(fragments)
    patterns = MODEL.patterns(value)

    @cache
    def compute_min_cost(start: int) -> float:
        candidates = [
            (end, (end - start) * log2(10)) for end in range(start + 1, len(value) + 1)
        ]
        candidates += [
            (match.end, match.bits) for match in patterns if match.start == start
        ]
        return min(
            (bits + 2 + compute_min_cost(end) for end, bits in candidates), default=0
        )

    assert MODEL.bits(value) == pytest.approx(max(compute_min_cost(0) - 2, 0))


def find_secrets_by_pattern(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.A | re.I)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_pattern_detection_matches_reference_regex_search(spark, capsys):
    rng = Random(0)
    fragments = [
        "token=",
        "PassWD: ",
        "api_key",
        "APIKEY",
        "toKen=",
        " = ",
        '"',
        "'",
        ":",
        " ",
        "\n",
    ]
    fragments += [
        "AKIA",
        "Q7" * 4,
        HEX[:12],
        HEX[:11],
        "abc",
        "\U0001f600",
        "é",
        "secret",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(3000)
    ]
    rows += [*make_edge_case_rows(), (1, "x " * 100_000 + HEX), (2, HEX * 2000)]
    scanned_df = find_secrets(documents(spark, rows))
    actual = scanned_df.collect()
    assert len(actual) == len(rows) and has_conflicting_columns(actual)
    for row in actual:
        pattern_matches = [
            (s.kind, s.start, s.end) for s in row.secrets if s.kind != "strong"
        ]
        assert pattern_matches == find_secrets_by_pattern(row.text or "")
    assert {s.kind for row in actual for s in row.secrets} == {
        "assign",
        "access",
        "hex",
        "strong",
    }
    assert "Exchange" not in get_query_plan(scanned_df, capsys)


def test_redacts_secrets_and_preserves_placeholders(spark):
    expected_redactions = {
        "pwd=Xk9#mQ2$vL7p": "pwd=#",
        'passphrase: "grim otter vexes plaid moth".': 'passphrase: "#".',
        "é postgres://app:zR4tq8Wn1xKe@db/main": "é postgres://app:#@db/main",
        "Authorization: Bearer eyJhbGci.OiJIUzI1": "Authorization: Bearer #",
        "run --password hT5rw9Lq0z now": "run --password # now",
        "My password is gx7Tq91vLm.": "My password is #.",
        "password=abcdef!Zq8#x1Lw end": "password=# end",
        f'token = "{HEX}" and {HEX}': 'token = "#" and #',
        "password=changeme": "password=#",
        HEX: "#",
    }
    unchanged = [
        "pwd=changeme123",
        "pwd: qwerty2024",
        "access_key = YOUR_KEY",
        "pwd=xxxxxxxxxxxxxxxx",
        "pwd=${DATABASE_PASSWORD_FROM_VAULT}",
        "The password is incomprehensible.",
        "Xk9#mQ2$vL7p stands in no place for credentials",
        "",
        None,
    ]
    docs_df = documents(spark, enumerate([*expected_redactions, *unchanged]))
    redacted = redact_secrets(docs_df, marker="#").orderBy("doc_id").collect()
    assert [row.text for row in redacted] == [*expected_redactions.values(), *unchanged]


def test_handles_empty_input(spark):
    assert redact_secrets(documents(spark, [])).collect() == []
