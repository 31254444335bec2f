"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Names that the operators use for internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row doc variant id root count start end cut draw shard measures _salt a.b".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, with about one third English stop words."""
    rng = Random(seed)
    syllables = "ka lo mi ne su ta ré vo ß pi".split()

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    return (
        " ".join(
            generate_word() + "." * (rng.random() < 0.1) for _ in range(num_words)
        ).rstrip(".")
        + "."
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with unique tokens."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering nulls, blank and very long text, duplicate rows and IDs, and extreme IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "    \x00 \U0001f600 İ"),
        (9005, generate_text(9005, 30_000)),
        (9006, "x" * 70_000),
        (9007, generate_text(9007, 80)),
        (9007, generate_text(9007, 80)),
        (9008, generate_text(1008, 80)),
        (9008, generate_text(2008, 80)),
        (None, generate_text(9009, 80)),
        (None, None),
        (-(2**63), generate_text(9010, 60)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def has_conflicting_columns(rows: Iterable) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, any extra columns, and the conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, rows, f"doc_id long, text string{extra_ddl}")
    )


def label_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
