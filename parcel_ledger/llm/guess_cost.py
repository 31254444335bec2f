"""Estimate the guesses needed to crack a password from its minimum-cost pattern segmentation.

The model follows Wheeler, "zxcvbn: low-budget password strength estimation". Costs are in bits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise
from math import log2
from typing import NamedTuple

# Common passwords, then words from placeholders and text about credentials, most likely first.
COMMON_WORDS = """
    password admin welcome letmein secret login master dragon monkey iloveyou sunshine princess
    football baseball shadow superman hello freedom whatever trust love summer winter spring autumn
    test example sample dummy demo default change me your my our the this here insert enter replace
    put placeholder redacted hidden masked none null nil true false undefined empty todo foo bar baz
    pass word passwd pwd phrase token key api access auth client private public user name root guest
    value string text new old current env environ config settings get set self input output args
    options request response data secure super strong some random bearer session account service
    server database db id hash file path local host dev prod required optional incorrect invalid
    correct wrong missing expired unknown protected reset not no is and or to of in for with
""".split()

# US keyboard rows (unshifted and shifted) and leetspeak substitutions.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_LEET_SUBSTITUTIONS = {
    "4": "a",
    "@": "a",
    "3": "e",
    "1": "i",
    "0": "o",
    "5": "s",
    "$": "s",
    "7": "t",
}

_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEY_ROWS, _SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (-1, 0), (-1, 1), (1, 0), (1, -1)}
_TO_LETTERS = str.maketrans(
    _LEET_SUBSTITUTIONS | {key: key.lower() for key in _KEY_POSITIONS if key.isupper()}
)

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_DAY = r"(?:[12]\d|3[01]|0?[1-9])"
_ANY_YEAR, _MARK = r"(?:19|20)?\d\d", r"[-/._]?"
_DATES = {
    _YEAR: log2(200),
    _MARK.join([_ANY_YEAR, _MONTH, _DAY]): log2(200 * 366),
    _MARK.join([_DAY, _MONTH, _ANY_YEAR]): log2(200 * 366),
    _MARK.join([_MONTH, _DAY, _ANY_YEAR]): log2(200 * 366),
}
_REPEAT = re.compile(r"(.{1,32}?)\1+", re.DOTALL)
_LONGEST_REPEAT = re.compile(r"(.{2,32})\1+", re.DOTALL)

# Guesses grow 10x per brute-force character, and 4x per extra match to cover its pattern type.
_CHARACTER_BITS = log2(10)
_MATCH_PENALTY_BITS = 2.0
# Longer values, such as encoded files, are segmented in chunks of this length.
_CHUNK_LENGTH = 4096


class PatternMatch(NamedTuple):
    """A span from ``start`` to ``end`` that matches one kind of pattern, with its cost in bits."""

    kind: str
    start: int
    end: int
    bits: float


def _match_dates(value: str) -> Iterator[PatternMatch]:
    for pattern, bits in _DATES.items():
        for match in re.finditer(f"(?=({pattern}))", value, re.ASCII):
            yield PatternMatch("date", *match.span(1), bits)


def _key_offset(pair: tuple[str, str]) -> tuple[int, int] | int | None:
    """Return the (row, column) offset between two keys, or None if they are not adjacent."""
    if all(key in _KEY_POSITIONS for key in pair):
        (row, column), (next_row, next_column) = map(_KEY_POSITIONS.get, pair)
        if (offset := (next_row - row, next_column - column)) in _ADJACENT_KEY_OFFSETS:
            return offset
    return None


def _match_sequences(value: str) -> Iterator[PatternMatch]:
    keyboard_offsets = map(_key_offset, pairwise(value))
    codepoint_offsets = (
        b - a if abs(b - a) == 1 else None for a, b in pairwise(map(ord, value))
    )
    for offsets in (keyboard_offsets, codepoint_offsets):
        start = 0
        for is_walk, run in groupby(offsets, bool):
            steps = list(run)
            if is_walk and len(steps) >= 2:
                turns = sum(1 for _ in groupby(steps))
                bits = log2(len(_KEY_POSITIONS) / 2 * len(steps)) + turns * log2(
                    len(_ADJACENT_KEY_OFFSETS) - 1
                )
                yield PatternMatch("walk", start, start + len(steps) + 1, bits)
            start += len(steps)


class GuessModel:
    """Model an attacker trying ranked words, dates, repeats and keyboard walks before brute force."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS) -> None:
        ranked = reversed(list(enumerate(words, start=2)))
        self._ranks = {word.translate(_TO_LETTERS): rank for rank, word in ranked}
        self._lengths = sorted({len(word) for word in words if word})

    def _words(self, value: str) -> Iterator[PatternMatch]:
        normalized = value.translate(_TO_LETTERS)
        for length in self._lengths:
            for start in range(len(value) - length + 1):
                if rank := self._ranks.get(word := normalized[start : start + length]):
                    token = value[start : start + length]
                    substitutions = sum(a != b for a, b in zip(word, token))
                    variation_bits = 1 if token == word.upper() else substitutions
                    yield PatternMatch(
                        "word", start, start + length, log2(rank) + variation_bits
                    )

    def _repeats(self, value: str) -> Iterator[PatternMatch]:
        for match in chain(_REPEAT.finditer(value), _LONGEST_REPEAT.finditer(value)):
            bits = self.bits(match[1]) + log2(len(match[0]) // len(match[1]))
            yield PatternMatch("repeat", *match.span(), bits)

    def patterns(self, value: str) -> list[PatternMatch]:
        """Return all pattern matches in the value. Matches may overlap."""
        return [
            *self._words(value),
            *_match_dates(value),
            *self._repeats(value),
            *_match_sequences(value),
        ]

    def segment(self, value: str) -> list[PatternMatch]:
        """Find the minimum-cost sequence of matches that covers the value, in linear time."""
        matches_by_end = defaultdict(list)
        for match in self.patterns(value):
            matches_by_end[match.end].append(match)
        cost = [0.0]
        last_match = [None]
        brute_force_start = 0
        for end in range(1, len(value) + 1):
            fallback = PatternMatch(
                "brute_force",
                brute_force_start,
                end,
                (end - brute_force_start) * _CHARACTER_BITS,
            )
            best = min(
                [fallback, *matches_by_end.get(end, ())],
                key=lambda m: cost[m.start] + m.bits,
            )
            cost.append(cost[best.start] + best.bits + _MATCH_PENALTY_BITS)
            last_match.append(best)
            # All brute-force spans have the same per-character cost, so track only the cheapest start.
            if cost[end] < cost[brute_force_start] + fallback.bits:
                brute_force_start = end
        matches, end = [], len(value)
        while end:
            matches.append(last_match[end])
            end = last_match[end].start
        return matches[::-1]

    def bits(self, value: str) -> float:
        """Return log2 of the estimated number of guesses, or 0 for an empty value."""
        chunks = (
            value[start : start + _CHUNK_LENGTH]
            for start in range(0, len(value), _CHUNK_LENGTH)
        )
        matches = list(chain.from_iterable(map(self.segment, chunks)))
        return sum(match.bits for match in matches) + _MATCH_PENALTY_BITS * len(
            matches[1:]
        )
