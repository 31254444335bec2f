"""Detect and redact credentials using regex patterns and password strength estimates."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import from_arrow_type

from parcel_ledger.llm.frames import nest_columns, unnest_columns, use_small_batches
from parcel_ledger.llm.guess_cost import COMMON_WORDS, GuessModel

# Secrets detected by pattern alone: kind -> (regex, minimum value length).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
PATTERN_KINDS = tuple(_SECRET_PATTERNS)
STRONG = "strong"
# A value is considered strong if it takes roughly 10^8 guesses or more.
STRONG_BITS = 26.0

# Contexts that may contain a credential in any format. The matching group captures the value.
_LABEL = r"(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private)[-_ ]?key)"
_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
_CONTEXT_PATTERNS = (
    rf"""{_LABEL}(?:_key)?["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE}""",
    rf"--{_LABEL} +{_VALUE}",
    r"""pass(?:word|phrase|code) is:? +["']?([^\s"'0-9]*[0-9][^\s"']*\b)""",
    r"authorization: *(?:bearer|basic) +([\w+/.=~-]+)",
    r"://[^\s:/@]*:([^\s/@]+)@",
)
# Variable references and function calls, which refer to a secret without exposing its value.
_REFERENCE = re.compile(r"[$%]?[{<(].*|\$[A-Z_]+|[A-Za-z_][\w.]*[(\[][\w.]*[)\]]?")
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern.replace("?ai:", "?:") for pattern, _ in _SECRET_PATTERNS.values()),
        *_CONTEXT_PATTERNS,
    ]
)

_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "value_start": pa.int32(),
        "end": pa.int32(),
        "bits": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"secrets": pa.list_(_SECRET_TYPE), "redacted": pa.string()}
)


class _Secret(NamedTuple):
    kind: str
    start: int
    value_start: int
    end: int
    bits: float


def _match_secret_patterns(text: str, model: GuessModel) -> Iterator[_Secret]:
    for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[1]) >= min_length:
                yield _Secret(kind, match.start(), *match.span(1), model.bits(match[1]))


def _scan_text(text: str, model: GuessModel, min_bits: float) -> list[_Secret]:
    secrets = list(_match_secret_patterns(text, model))
    seen_spans = {(secret.value_start, secret.end) for secret in secrets}
    for pattern in _CONTEXT_PATTERNS:
        for match in re.finditer(pattern, text, re.ASCII | re.IGNORECASE):
            value = match[match.lastindex]
            span = match.span(match.lastindex)
            if span not in seen_spans and not _REFERENCE.fullmatch(value):
                seen_spans.add(span)
                if (bits := model.bits(value)) >= min_bits:
                    secrets.append(_Secret(STRONG, span[0], *span, bits))
    return sorted(secrets, key=lambda secret: secret.start)


def _redact(text: str, secrets: list[_Secret], marker: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return marker.join([*segments, text[cursor:]])


def _scan_documents(
    documents: DataFrame, min_bits: float, words: Sequence[str], marker: str | None
) -> DataFrame:
    """Nest the input columns and add a ``found`` struct with each row's secrets.

    The struct also holds the redacted text if a marker is given and the row contains secrets.
    """
    model = GuessModel(words)

    def scan_and_redact(text: str) -> tuple[list[_Secret], str | None]:
        secrets = _scan_text(text, model, min_bits)
        return secrets, (
            _redact(text, secrets, marker) if secrets and marker is not None else None
        )

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(column: pa.Array) -> pa.Array:
        # Prefilter in one linear-time regex pass so most texts skip the backtracking patterns.
        is_candidate = pc.match_substring_regex(
            column, _PREFILTER_PATTERN, ignore_case=True
        )
        texts = (
            pc.if_else(is_candidate, column, None).cast(pa.large_binary()).to_pylist()
        )
        results = [
            scan_and_redact(text.decode(errors="replace")) if text else ([], None)
            for text in texts
        ]
        return pa.array(results, _SCAN_RESULT_TYPE)

    use_small_batches(documents)
    return nest_columns(documents, found=scan("text"))


def find_secrets(
    documents: DataFrame,
    *,
    min_bits: float = STRONG_BITS,
    words: Sequence[str] = COMMON_WORDS,
) -> DataFrame:
    """Add a ``secrets`` column listing the credentials in each text, ordered by start, then kind.

    Three kinds are pattern-based and always reported: ``assign``, a value of at least six
    characters assigned to a name like ``password``; ``access``, a cloud access key; and ``hex``, 24
    or more hexadecimal digits. The fourth, ``strong``, is any other value in a credential context
    that takes at least ``2 ** min_bits`` guesses. This threshold separates real passwords from
    placeholders built from the ranked ``words``, dates, repeats and keyboard walks.

    Each secret has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``value_start``
    (after ``start`` only for ``assign``, whose span includes the name) and a strength in ``bits``.
    Secrets of different kinds may overlap. Null or empty text has no secrets. Only the text is
    inspected, so rows with null or duplicate ids are scanned as usual. No shuffle is required.
    """
    return unnest_columns(
        _scan_documents(documents, min_bits, words, None), secrets=col("found.secrets")
    )


def redact_secrets(
    documents: DataFrame,
    marker: str = "<REDACTED>",
    *,
    min_bits: float = STRONG_BITS,
    words: Sequence[str] = COMMON_WORDS,
) -> DataFrame:
    """Detect secrets as in ``find_secrets`` and replace their values in ``text`` with ``marker``.

    Both steps run in a single pass. Overlapping values share one marker, and offsets in ``secrets``
    refer to the original text. Null text stays null.
    """
    scanned_df = _scan_documents(documents, min_bits, words, marker)
    redacted_text = coalesce("found.redacted", "row.text")
    return unnest_columns(scanned_df, text=redacted_text, secrets=col("found.secrets"))
