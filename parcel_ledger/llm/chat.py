"""Render conversations as training text with a loss mask, and parse the rendered text."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from parcel_ledger.llm.frames import stored, iter_rows, use_small_batches
from parcel_ledger.llm.templates import RenderFn, compile_template
from parcel_ledger.operators.combine import join_group_summary
from parcel_ledger.operators.ranking import with_running_totals

# Conversations are rendered in parts of about this size, counting 64 bytes of overhead per turn.
PART_BYTES = 4 << 20
_TURN_BYTES = 64

_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RENDERED = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN)})
_AUDIT = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its reserved control strings, and the constants it references.

    The template may call ``trim``, ``upper``, ``lower``, ``escape`` and ``escape_line``.
    """

    template: str
    control_strings: Sequence[str]
    constants: Mapping[str, Any] = field(default_factory=dict)

    def compile(self) -> RenderFn:
        """Validate the format and compile its template."""
        escape = _make_escaper(self.control_strings)
        functions = {
            "escape": escape,
            "escape_line": lambda text: escape(text).replace("\n", "\\n"),
            "trim": str.strip,
            "upper": str.upper,
            "lower": str.lower,
        }
        return compile_template(self.template, self.constants, functions)


def _make_escaper(controls: Sequence[str]) -> Callable[[str], str]:
    if any(
        len(control) < 2 or "\\" in control or control[1] == "n" for control in controls
    ):
        raise ValueError("A backslash cannot break up one of the control strings")
    regex = re.compile(
        "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in controls)
    )

    def escape(text: str) -> str:
        text = text.replace("\\", "\\\\")
        return (
            regex.sub(r"\\", text)
            if any(control in text for control in controls)
            else text
        )

    return escape


def unescape(text: str) -> str:
    """Undo ``escape`` and ``escape_line``.

    ``escape`` doubles each backslash and inserts one after the first character of each control
    string. ``escape_line`` also encodes a newline as a backslash followed by ``n``.
    """
    return re.sub(
        r"(?s)\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text
    )


_START, _END = "<|im_start|>", "<|im_end|>"
CHATML = ChatFormat(
    template="""
        {%- for message in messages -%}
            {{ start }}{{ escape_line(message.role) }}{{ "\\n" }}
            {%- if message.role in trained_roles -%}
                {% generation %}{{ escape(message.content) }}{% endgeneration %}
            {%- else -%}
                {{ escape(message.content) }}
            {%- endif -%}
            {{ end + "\\n" }}
        {%- endfor -%}
    """,
    control_strings=(_START, _END, "<|endoftext|>"),
    constants={"start": _START, "end": _END, "trained_roles": ("assistant",)},
)


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat = CHATML
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``is_whole``, ``text`` and ``loss_spans``, which holds the
    ``start`` and ``end`` code point offsets of the text the template marks as generated. Each
    conversation is a single row with ``is_whole`` set, unless it is too large for one task. It is
    then split into several rows, to be concatenated in ``part`` order.

    A null role or text is treated as empty, and rows with a null id form one conversation. Turns
    are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are kept. Other
    columns are ignored. An invalid template raises ``TemplateError`` before any job starts.
    """
    template = chat_format.compile()
    use_small_batches(turns)

    @arrow_udf(from_arrow_type(_RENDERED))
    def render(
        messages: pa.Array, start_index: pa.Array, total_turns: pa.Array
    ) -> pa.Array:
        rows = zip(
            messages.to_pylist(), start_index.to_pylist(), total_turns.to_pylist()
        )
        return pa.array([template(*row) for row in rows], _RENDERED)

    role, content = (
        coalesce(make_valid_utf8(name), lit("")) for name in ("role", "text")
    )
    message = struct(
        isnull("turn"), "turn", role.alias("role"), content.alias("content")
    )
    turn_bytes = octet_length(role) + octet_length(content) + _TURN_BYTES
    rows = turns.select("conv_id", message.alias("message"), turn_bytes.alias("size"))
    oversized_convs = stored(
        rows.groupBy("conv_id")
        .agg(count("*").alias("total"), F.sum("size").alias("all_bytes"))
        .where(col("all_bytes") > PART_BYTES)
    )
    messages = sort_array(collect_list("message"))

    def render_single_part(df: DataFrame) -> DataFrame:
        rendered = render(messages, lit(0), size(messages)).alias("rendered")
        part_cols = lit(0).cast("long").alias("part"), lit(True).alias("is_whole")
        return (
            df.groupBy("conv_id")
            .agg(rendered)
            .select("conv_id", *part_cols, "rendered.*")
        )

    if oversized_convs.isEmpty():
        return render_single_part(rows)
    joined = join_group_summary(
        rows,
        oversized_convs,
        ["conv_id"],
        group_size="total",
        spread_by="message",
        how="left",
    )
    sums = {"number": lit(1), "through": col("size")}
    parts = (
        with_running_totals(
            joined.where(isnotnull("total")), ["conv_id"], ["message"], sums
        )
        .groupBy(
            "conv_id", floor((col("through") - col("size")) / PART_BYTES).alias("part")
        )
        .agg(render(messages, F.min("number") - 1, F.max("total")).alias("rendered"))
        .select("conv_id", "part", lit(False).alias("is_whole"), "rendered.*")
    )
    return render_single_part(joined.where(isnull("total"))).union(parts)


def parse_chatml(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``CHATML`` into one ``(role, text)`` pair per turn."""
    turns = (
        turn.removeprefix(_START).split("\n", 1)
        for turn in text.split(f"{_END}\n")[:-1]
    )
    return [(unescape(role), unescape(content)) for role, content in turns]


def _audit_conversation(conv_id: int | None, parts: Iterable[tuple]) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, text, spans in parts:
        turns = parse_chatml(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in spans
        )
        turns_digest.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    digests = turns_digest.hexdigest(), loss_digest.hexdigest()
    return conv_id, n_turns, digests[0], loss_chars, digests[1], formatted_chars


def audit_chatml(formatted: DataFrame) -> DataFrame:
    """Parse rendered conversations and compute checksums to reconcile with their source.

    For each ``conv_id``, returns ``n_turns``; ``turns_sha256`` of every role and text, each
    followed by a newline; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss
    spans; and ``formatted_chars``. Multi-part conversations are hashed incrementally in part order.
    """

    def audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            _audit_conversation(*group)
            for group in groupby(iter_rows(batches), itemgetter(0))
        )
        for chunk in batched(results, 10_000):
            yield pa.record_batch(list(zip(*chunk)), schema=_AUDIT)

    parts = formatted.where(~col("is_whole"))
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    columns = col("conv_id").cast("long"), "text", "loss_spans"
    single_part_audit, multi_part_audit = (
        df.select(*columns).mapInArrow(audit, from_arrow_schema(_AUDIT))
        for df in (formatted.where("is_whole"), sorted_parts)
    )
    return single_part_audit.union(multi_part_audit)
