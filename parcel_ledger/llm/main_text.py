"""Extract the main text of web pages with two-pass, rule-based block classification.

The rules follow Pomikálek, "Removing boilerplate and duplicate content from web corpora".
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from parcel_ledger.llm.frames import nest_columns, unnest_columns, use_small_batches
from parcel_ledger.llm.html_blocks import Block, Region, split_blocks

# The most frequent function words in English, German, French and Spanish, grouped by language.
STOP_WORDS = frozenset("""
    a an and are as at be been but by for from had has have he her his i if in is it its not of on
    or our she so that the their there they this to was we were what when which who will with you

    aber als auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit
    nach nicht oder sich sie sind und von war wie wir wird zu

    à au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas pour que qui se
    sont sur un une vous

    al como con del el ella la las lo los más no para pero por su sus una y
    """.split())
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class Label(Enum):
    """First-pass block label. The second pass resolves ``NEARLY_GOOD`` and ``SHORT``."""

    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters and densities range from 0 to 1."""

    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.8
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block) -> Label:
        """Classify a single block. Low stop word density is tolerated inside article markup."""
        is_main = block.region >= Region.MAIN
        max_link_density = (
            self.max_link_density_in_article if is_main else self.max_link_density
        )
        if block.link_density > max_link_density and not (is_main and block.is_heading):
            return Label.BAD
        if "©" in block.text and not is_main:
            return Label.BAD
        if len(block.text) < self.short_length:
            return Label.SHORT
        words = (
            block.text.lower()
            .encode()
            .translate(_PUNCTUATION_TO_SPACES)
            .decode()
            .split()
        )
        density = sum(map(self.stop_words.__contains__, words)) / max(len(words), 1)
        if density < self.few_stop_words:
            return (
                Label.SHORT
                if is_main or len(block.text) < self.long_length
                else Label.BAD
            )
        is_prose = (
            density >= self.many_stop_words and len(block.text) >= self.long_length
        )
        return Label.GOOD if is_prose else Label.NEARLY_GOOD


def _find_decided_neighbours(
    is_decided: Sequence[bool],
) -> list[tuple[int | None, int | None]]:
    """Return the indices of the nearest decided blocks before and after each undecided block."""
    indices = [index if decided else None for index, decided in enumerate(is_decided)]
    before, after = (
        list(accumulate(ordered, lambda last, index: last if index is None else index))
        for ordered in (indices, indices[::-1])
    )
    return list(zip(before, after[::-1]))


def _promote_lead_paragraph(
    blocks: Sequence[Block], labels: Sequence[Label]
) -> list[Label]:
    """Promote a short paragraph right after the title to ``NEARLY_GOOD`` if no block is good."""
    labels = list(labels)
    title_indices = [
        index for index, block in enumerate(blocks[:-1]) if block.tag == "h1"
    ]
    if title_indices and Label.GOOD not in labels:
        index = title_indices[-1] + 1
        title, lead = blocks[index - 1], blocks[index]
        if labels[index] is Label.SHORT and (lead.tag, lead.parent) == (
            "p",
            title.parent,
        ):
            labels[index] = Label.NEARLY_GOOD
    return labels


def _demote_isolated_blocks(
    blocks: Sequence[Block], labels: Sequence[Label]
) -> list[Label]:
    """Label non-heading blocks ``BAD`` if they are outside the body and lead containers.

    The body container holds the most prose, and the lead container holds the first prose after the
    title. On pages without semantic markup, blocks outside both are usually notices or comments.
    """
    prose_indices = [
        i for i, label in enumerate(labels) if label in (Label.GOOD, Label.NEARLY_GOOD)
    ]
    if not prose_indices:
        return list(labels)
    lengths = Counter()
    for index in prose_indices:
        lengths[blocks[index].container] += len(blocks[index].text)
    title_index = max(
        (i for i in range(prose_indices[-1]) if blocks[i].tag == "h1"), default=-1
    )
    lead_index = next(index for index in prose_indices if index > title_index)
    containers = max(lengths, key=lengths.get), blocks[lead_index].container
    content_nodes = {
        node for container in containers for node in container.with_descendants()
    }
    return [
        label if block.container in content_nodes or block.is_heading else Label.BAD
        for block, label in zip(blocks, labels)
    ]


def select_blocks(blocks: Sequence[Block], rules: BlockRules) -> list[Block]:
    """Return the main text blocks: those classified as good directly or through their neighbours.

    Only the highest-priority region in the markup is eligible. A nearly good block needs one good
    neighbour. A short block needs two, or one if it is a heading or continues that neighbour.
    When the markup delimits the main text, its boundaries count as good neighbours, and embedded
    boilerplate such as adverts and link lists is skipped in the neighbour search.
    """
    region = max([Region.UNMARKED, *(block.region for block in blocks)])
    labels = [
        rules.classify(block) if block.region == region else Label.BAD
        for block in blocks
    ]
    is_main = region >= Region.MAIN
    labels = (
        labels
        if is_main
        else _demote_isolated_blocks(blocks, _promote_lead_paragraph(blocks, labels))
    )
    has_prose = Label.GOOD in labels
    decided_labels = (Label.GOOD,) if is_main else (Label.GOOD, Label.BAD)

    def score_neighbour(block: Block, neighbour: int | None) -> int:
        if neighbour is None:
            return is_main
        return (labels[neighbour] is Label.GOOD) * (
            1 + block.continues(blocks[neighbour])
        )

    for pending_label in (Label.NEARLY_GOOD, Label.SHORT):
        neighbours = _find_decided_neighbours(
            [label in decided_labels for label in labels]
        )
        for index, block in enumerate(blocks):
            if labels[index] is pending_label:
                min_score = (
                    has_prose
                    if pending_label is Label.NEARLY_GOOD
                    else 2 - block.is_heading
                )
                score = sum(
                    score_neighbour(block, neighbour) for neighbour in neighbours[index]
                )
                labels[index] = Label.GOOD if score >= min_score else Label.BAD
    return [block for block, label in zip(blocks, labels) if label is Label.GOOD]


def _extract_page_text(html: str, rules: BlockRules) -> str:
    # A wrapper name like "page sidebar-left" can be mistaken for boilerplate. If no text remains,
    # retry with those wrappers exempted.
    blocks, wrappers = split_blocks(html)
    selected_blocks = select_blocks(blocks, rules)
    if not selected_blocks and wrappers:
        selected_blocks = select_blocks(
            split_blocks(html, excused=wrappers).blocks, rules
        )
    return " ".join(block.text for block in selected_blocks)


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column holding the article from ``html``, with boilerplate removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with a single space. The text is empty if the page is null, empty or has no
    article. The result depends only on ``html``, so rows with null or duplicate ids are processed
    normally. Does not shuffle.
    """

    @arrow_udf("string")
    def extract_text(column: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_page_text(html or "", rules) for html in column.to_pylist()],
            pa.string(),
        )

    use_small_batches(pages)
    return unnest_columns(
        nest_columns(pages), text=extract_text(make_valid_utf8("row.html"))
    )
