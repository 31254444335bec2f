"""Encode texts as token ids, stored as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from parcel_ledger.llm.arrays import ranges
from parcel_ledger.llm.texts import TextBuffer, byte_set, iter_text_chunks

ID_TYPE = np.dtype("<u4")

# Takes a text column and yields the token ids for each row. Null text encodes to no tokens.
Encoder = Callable[[pa.Array], Iterator[bytes]]

# Per-worker cache limits for words and their token ids, 32 MB each.
CACHED_WORDS = 1 << 21
CACHED_IDS = 1 << 23

# Config of a tokenizer that lowercases, drops whitespace and splits letters from punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Character class of each byte under that config. Apostrophes, the start of a special token and all
# characters beyond Latin-1 are context-dependent, so they fall back to the full tokenizer.
_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)
_MARKS = re.sub("['<]", "", string.punctuation)
_MEMBERS = string.whitespace, string.ascii_letters, string.digits, _MARKS
_KINDS = np.select(
    [byte_set(m.encode()) for m in _MEMBERS], [*range(_OTHER)], _OTHER
).astype("u1")
_LATIN_LETTERS = [letter for letter in map(chr, range(0xC0, 0x100)) if letter.isalpha()]
_ENDS_LATIN_LETTER = byte_set(bytes(letter.encode()[1] for letter in _LATIN_LETTERS))


def _encode_full_text(tokenizer: Tokenizer, text: bytes) -> list[int]:
    return tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids


def _pre_tokenize(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pre-token's start and end, and whether the tokenizer may split it further."""
    char_classes = _KINDS.take(texts.data)
    latin_offsets = np.flatnonzero(texts.data == 0xC3)
    latin_offsets = latin_offsets[_ENDS_LATIN_LETTER[texts.data[latin_offsets + 1]]]
    char_classes[latin_offsets] = char_classes[latin_offsets + 1] = _LETTER
    if len(fallback_offsets := np.flatnonzero(char_classes == _OTHER)):
        starts, ends = texts.words()
        fallback_idx = np.unique(np.searchsorted(ends, fallback_offsets))
        char_classes[ranges(starts[fallback_idx], (ends - starts)[fallback_idx])] = (
            _OTHER
        )
    bounds = np.flatnonzero(
        (char_classes != np.roll(char_classes, 1)) | (char_classes == _DIGIT)
    )
    word_idx = np.flatnonzero(char_classes[bounds] != _SPACE)
    starts = bounds[word_idx]
    return starts, bounds[word_idx + 1], char_classes[starts] == _OTHER


class _WordCache:
    """Word-level encoder that only calls the tokenizer on cache misses.

    Words are keyed by 64-bit hash. Each slot holds the key and the location of the word's token ids
    in a shared pool.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._slots = np.zeros((1, 2), np.int64)
        self._pool = np.empty(CACHED_IDS, ID_TYPE)
        self._used = 0
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
            " ".join(_LATIN_LETTERS).lower()
        )
        self._spelling = {
            ord(letter): text for letter, (text, _) in zip(_LATIN_LETTERS, pre_tokens)
        }

    def __call__(self, column: pa.Array) -> Iterator[bytes]:
        for row_slice, texts in iter_text_chunks(column):
            yield from self._encode(
                texts, TextBuffer(column[row_slice], fold_case=True)
            )

    def _encode(self, texts: TextBuffer, lowercased: TextBuffer) -> Iterator[bytes]:
        starts, ends, is_fallback = _pre_tokenize(texts)
        hashes = lowercased.hashes(starts, ends)
        hashes[is_fallback] = texts.hashes(starts[is_fallback], ends[is_fallback])
        keys = hashes.view(np.int64)
        cached_keys, pool_refs = self._slots.take(
            keys & (len(self._slots) - 1), axis=0
        ).T

        misses = np.flatnonzero(cached_keys != keys)
        new_keys, first_idx, inverse_idx = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        new_idx = misses[first_idx]
        new_refs = self._store(
            self._ask(texts, starts[new_idx], ends[new_idx], is_fallback[new_idx])
        )
        self._remember(np.column_stack([new_keys, new_refs]))
        pool_refs[misses] = new_refs[inverse_idx]

        counts = pool_refs & 0xFFFFFFFF
        ids = self._pool.take(ranges(pool_refs >> 32, counts))
        if self._used > CACHED_IDS:
            self._slots[:], self._used = 0, 0
        bounds = np.append(0, np.cumsum(counts))[
            np.searchsorted(starts, [0, *texts.ends])
        ]
        return (ids[start:end].tobytes() for start, end in pairwise(bounds.tolist()))

    def _remember(self, entries: np.ndarray) -> None:
        """Insert entries into the hash table, which grows with the pool up to ``CACHED_WORDS``."""
        capacity = min(1 << int(self._used).bit_length(), CACHED_WORDS)
        if capacity > len(self._slots):
            entries = np.vstack([self._slots[self._slots[:, 0] != 0], entries])
            self._slots = np.zeros((capacity, 2), np.int64)
        self._slots[entries[:, 0] & (len(self._slots) - 1)] = entries

    def _ask(
        self,
        texts: TextBuffer,
        starts: np.ndarray,
        ends: np.ndarray,
        is_fallback: np.ndarray,
    ) -> list[list[int]]:
        data = texts.data.tobytes()
        tokenize = self._tokenizer.model.tokenize
        id_lists = []
        for start, end, needs_full_pipeline in zip(
            starts.tolist(), ends.tolist(), is_fallback.tolist()
        ):
            if needs_full_pipeline:
                id_lists.append(_encode_full_text(self._tokenizer, data[start:end]))
            else:
                word = data[start:end].lower().decode()
                tokens = tokenize(
                    word if word.isascii() else word.translate(self._spelling)
                )
                id_lists.append([token.id for token in tokens])
        return id_lists

    def _store(self, id_lists: list[list[int]]) -> np.ndarray:
        """Append id lists to the pool and return each one's offset and length as a packed int64."""
        counts = np.fromiter(map(len, id_lists), np.int64)
        start, self._used = self._used, self._used + counts.sum()
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = np.fromiter(
            chain.from_iterable(id_lists), ID_TYPE
        )
        return (start + np.cumsum(counts) - counts) << 32 | counts


def _supports_word_cache(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


def load_encoder(definition: str) -> Encoder:
    """Build an encoder from the contents of a ``tokenizers`` JSON file.

    The encoder never truncates, pads or adds special tokens. If the config shows that a word's ids
    are independent of context, they are cached per distinct word, which gives identical output.
    """
    use_word_cache = _supports_word_cache(json.loads(definition))
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if use_word_cache:
        return _WordCache(tokenizer)

    def encode(column: pa.Array) -> Iterator[bytes]:
        for text in column.cast(pa.large_binary()).to_pylist():
            yield np.array(_encode_full_text(tokenizer, text or b""), ID_TYPE).tobytes()

    return encode
