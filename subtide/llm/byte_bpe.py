"""Byte-level byte-pair encoding (BPE) and decoding using a merge ranks file.

Text is pre-tokenized with a regex. Within each match, the adjacent token pair with the lowest rank is merged,
leftmost first, until no mergeable pair remains. A segment tree finds that pair, so a match of n bytes takes
O(n log n) time and even a megabyte of text without whitespace does not stall a task.
"""

import base64
import sys
from array import array
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers

from subtide.functions.columns import ColumnOrName
from subtide.llm.words import to_list_array
from subtide.llm.workers import map_texts, prepare_workers

# The pre-tokenization pattern that the byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits of the per-worker token id cache (about 150 MB): number of entries and characters per match.
MAX_REMEMBERED = 1_000_000
MAX_CACHED_LENGTH = 40

_NO_PAIR = 1 << 62
_ROWS_PER_DECODE = 256
_PLACEHOLDER_SYMBOL = "\ufffd"


def encode(text: ColumnOrName, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Encode text as token ids, without truncation or special tokens. Null or empty text produces no tokens.

    Rows are encoded independently, so duplicate rows and other columns have no effect. The ranks file is
    read on the driver and shipped to the executors with the job.
    """
    ranks_file = Path(ranks_path).read_bytes()
    return map_texts(
        lambda texts: _get_encoder(ranks_file, pattern).encode(texts),
        text,
        "array<int>",
    )


def decode(ids: ColumnOrName, ranks_path: str) -> Column:
    """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
    ranks_file = Path(ranks_path).read_bytes()
    prepare_workers()

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        vocab = _tokens_by_id(ranks_file)
        starts = range(0, len(id_lists), _ROWS_PER_DECODE)
        return pa.concat_arrays(
            [
                _decode_token_ids(id_lists.slice(start, _ROWS_PER_DECODE), vocab)
                for start in starts
            ]
        )

    return decode_ids(ids)


def round_trip(
    text: ColumnOrName, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> Column:
    """Apply :func:`encode` then :func:`decode` in the same worker, returning a struct of ``ids`` and ``decoded``."""
    ranks_file = Path(ranks_path).read_bytes()

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(ranks_file, pattern).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _decode_token_ids(ids, _tokens_by_id(ranks_file))], ["ids", "decoded"]
        )

    return map_texts(
        encode_and_decode, text, "struct<ids: array<int>, decoded: binary>"
    )


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges to one match of the split pattern and return its token ids.

    Each current token is indexed by its starting byte position. The segment tree leaf at that position stores
    ``rank * size + position`` for the token and its successor, so the root is the leftmost pair of lowest rank.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    next_start = [*range(1, size + 1), size]
    prev_start = list(range(-1, size))

    def get_pair_priority(start: int) -> int:
        right_start = next_start[start]
        rank = (
            ranks.get(piece[start : next_start[right_start]])
            if right_start < size
            else None
        )
        return _NO_PAIR if rank is None else rank * size + start

    def update_tree(position: int, value: int) -> None:
        node = size + position
        while node and tree[node] != value:
            tree[node] = value
            if (sibling := tree[node ^ 1]) < value:
                value = sibling
            node >>= 1

    tree = [_NO_PAIR] * size + [get_pair_priority(start) for start in range(size)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while size and tree[1] != _NO_PAIR:
        left = tree[1] % size
        right = next_start[left]
        next_start[left] = next_start[right]
        prev_start[next_start[left]] = left
        update_tree(right, _NO_PAIR)
        if left:
            update_tree(prev_start[left], get_pair_priority(prev_start[left]))
        update_tree(left, get_pair_priority(left))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


class _Encoder(dict):
    """BPE encoder that caches packed token ids per regex match and computes merges only on a cache miss."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.split = partial(self.pattern.findall, concurrent=False)
        newer_chars = _newer_unicode_characters()
        self.any_recent = f"[{_PLACEHOLDER_SYMBOL}{newer_chars}]"
        self.as_symbols = dict.fromkeys(map(ord, newer_chars), _PLACEHOLDER_SYMBOL)

    def __missing__(self, match: str) -> bytes:
        ids = array("i", merge_pairs(match.encode(), self.ranks)).tobytes()
        if len(match) <= MAX_CACHED_LENGTH:
            if len(self) >= MAX_REMEMBERED:
                self.clear()
            self[match] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        newer_char_mask = pc.match_substring_regex(texts, self.any_recent).to_pylist()
        splitters = [
            self._split_with_recent if has_newer_chars else self.split
            for has_newer_chars in newer_char_mask
        ]
        packed = [
            b"".join(map(self.__getitem__, split(text)))
            for text, split in zip(texts.to_pylist(), splitters)
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array(
            ids, [len(row_bytes) // ids.itemsize for row_bytes in packed]
        )

    def _split_with_recent(self, text: str) -> list[str]:
        return [
            text[match.start() : match.end()]
            for match in self.pattern.finditer(text.translate(self.as_symbols))
        ]


def _newer_unicode_characters() -> str:
    """Return the letters and digits recognized by ``regex`` but not by the tokenizer libraries' older Unicode tables.

    Those libraries pre-tokenize these characters as symbols. This encoder must do the same to produce identical ids.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    alphanumeric_pattern = r"[\p{L}\p{N}]+"
    alphanumeric_chars = "".join(regex.findall(alphanumeric_pattern, all_chars))
    return normalizers.Replace(Regex(alphanumeric_pattern), "").normalize_str(
        alphanumeric_chars
    )


def _parse_ranks(ranks_file: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in ranks_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=1)
def _get_encoder(ranks_file: bytes, pattern: str) -> _Encoder:
    """Return the encoder, cached across tasks for the lifetime of the worker."""
    return _Encoder(_parse_ranks(ranks_file), pattern)


@lru_cache(maxsize=1)
def _tokens_by_id(ranks_file: bytes) -> pa.Array:
    tokens = {rank: token for token, rank in _parse_ranks(ranks_file).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _decode_token_ids(id_lists: pa.ListArray, vocab: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocab)))
    token_lists = to_list_array(
        vocab.take(pc.if_else(in_range, ids, None)),
        id_lists.value_lengths().fill_null(0),
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)
