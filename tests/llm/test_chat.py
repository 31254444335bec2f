"""Tests for chat template compilation and render/parse round trips. All chat turns are synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from parcel_ledger.llm import chat
from parcel_ledger.llm.chat import (
    CHATML,
    ChatFormat,
    audit_chatml,
    format_conversations,
)
from parcel_ledger.llm.templates import Constant, Emit, TemplateError, fold, parse
from tests.builders import make_df
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|endoftext|>",
    "<",
    "<\\|",
    "|>",
    "\\",
    "n",
    "\n",
    "é😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from([*ADVERSARIAL_FRAGMENTS, "assistant"])).map(
    "".join
)
NUMBERED_FORMAT = ChatFormat(
    """{# A format with an opening, a closing and numbered turns. #}{{ upper(title) }}:
    {%- for turn in messages -%}
        {%- set text = escape(trim(turn["content"])) or "..." -%}
        {{ "" if loop.first else "|" }}{{ loop.index + 1 }}
        {%- if turn.role in ("user", "tool") and not loop.last %}?{{ text }}
        {%- elif turn.role == "assistant" %}!{% generation %}{{ text }}</s>{% endgeneration %}
        {%- else %}={{ text }}
        {%- endif -%}
    {%- endfor -%}
    .""",
    control_strings=["</s>"],
    constants={"title": "chat"},
)


def make_messages(*turns: tuple[str, str]) -> list[dict]:
    return [{"role": role, "content": content} for role, content in turns]


def test_renders_template_with_all_statement_types():
    messages = make_messages(
        ("user", " hi "), ("assistant", "a</s>"), ("tool", ""), ("user", "bye")
    )
    text, spans = NUMBERED_FORMAT.compile()(messages, 0, 4)
    assert text == "CHAT:1?hi|2!a<\\/s></s>|3?...|4=bye."
    assert [text[start:end] for start, end in spans] == ["a<\\/s></s>"]


def test_constant_folding_produces_single_literal():
    source = "a{% set n = 1 + k %}{% if n > 2 %}{{ up('b') }}{% else %}{{ x }}{% endif %}{{ -n }}"
    assert fold(parse(source, {"up": str.upper}), {"k": Constant(2)}) == [
        Emit(Constant("aB-3"))
    ]


@pytest.mark.parametrize(
    "body",
    [
        "{{ __import__('os') }}",
        "{{ ''.__class__ }}",
        "{{ m.content.upper() }}",
        "{{ 'a' * 10 ** 10 }}",
        "{{ [x for x in m] }}",
        "{{ unknown }}",
        "{{ 1 + }}",
        "{{ unclosed",
        "{% if m %}",
        "{% include 'other' %}",
        "{% for n in messages %}{% endfor %}",
        "{% endfor %}{% for m in messages %}",
    ],
)
def test_sandbox_rejects_invalid_template_at_compile_time(body):
    with pytest.raises(TemplateError):
        ChatFormat("{% for m in messages %}" + body + "{% endfor %}", []).compile()


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_escaping_prevents_turn_injection(turns):
    text, spans = CHATML.compile()(make_messages(*turns), 0, len(turns))
    assert [text.count(control) for control in CHATML.control_strings] == [
        len(turns)
    ] * 2 + [0]
    assert chat.parse_chatml(text) == turns
    assert [chat.unescape(text[start:end]) for start, end in spans] == [
        content for role, content in turns if role == "assistant"
    ]


def group_by_conversation(rows: list[tuple]) -> dict:
    normalized = [
        (turn is None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    ]
    grouped = defaultdict(list)
    for _, _, role, text, conv_id in sorted(normalized, key=lambda row: row[:4]):
        grouped[conv_id].append((role, text))
    return grouped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(0)
    return [
        (
            rng.choice([None, 7, 7, 7, rng.randrange(100)]),
            rng.choice([None, *range(20)]),
            rng.choice([None, "user", "assistant", "assistant", "a\nb"]),
            rng.choice([None, "", "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=6))]),
        )
        for _ in range(400)
    ] + [(200, 0, "assistant", "long " * 100_000)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("part_bytes", [1 << 20, 1000])
def test_conversations_round_trip_regardless_of_part_size(
    spark, rows, monkeypatch, part_bytes
):
    monkeypatch.setattr(chat, "PART_BYTES", part_bytes)
    expected = []
    for conv_id, turns in group_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        full_text, _ = CHATML.compile()(make_messages(*turns), 0, len(turns))
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(assistant_text),
                digests[1],
                len(full_text),
            )
        )
    formatted = format_conversations(
        with_conflicting_columns(make_df(spark, rows, SCHEMA))
    )
    actual = [tuple(row) for row in audit_chatml(formatted).collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_long_conversation_parts_concatenate_to_full_text(spark, rows, monkeypatch):
    monkeypatch.setattr(chat, "PART_BYTES", 1000)
    formatted = format_conversations(make_df(spark, rows, SCHEMA), NUMBERED_FORMAT)
    parts = formatted.filter("conv_id = 7").orderBy("part").collect()
    turns = group_by_conversation(rows)[7]
    full_text, _ = NUMBERED_FORMAT.compile()(make_messages(*turns), 0, len(turns))
    assert len(parts) > 10 and "".join(part.text for part in parts) == full_text


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_chatml(format_conversations(make_df(spark, [], SCHEMA))).collect() == []
    )
