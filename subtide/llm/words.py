"""Vectorised word splitting, byte extraction and n-gram hashing for batches of texts, using flat arrays."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio: an odd multiplier that mixes every input bit into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded as indices into ``vocabulary``."""

    vocabulary: pa.Array
    indices: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
        tokens_by_text = pc.ascii_split_whitespace(texts)
        tokens = tokens_by_text.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        text_indices = pc.list_parent_indices(tokens_by_text).filter(is_word).to_numpy()
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.bincount(text_indices, minlength=len(texts)),
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return segment_positions(self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word's UTF-8 bytes."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64)[self.indices]

    @property
    def follows_itself(self) -> np.ndarray:
        """Whether each word equals the previous word in the same text."""
        return (self.indices == np.roll(self.indices, 1)) & (self.places > 0)

    def ngram_hashes(self, max_n: int) -> Iterator[np.ndarray]:
        """Yield the 64-bit hashes of the n-grams ending at each word, for n from 1 to ``max_n``.

        N-grams are truncated at the start of a text, where fewer than n words are available.
        """
        hashes = self.hashes
        starts = np.flatnonzero(self.places == 0)
        yield hashes
        for _ in range(1, max_n):
            hashes = combine_hashes(np.roll(hashes, 1), self.hashes)
            hashes[starts] = self.hashes[starts]
            yield hashes

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return segment_sums(values, self.lengths)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    mixed = first * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def flatten_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte length of each."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each contiguous segment independently, so rounding errors never carry across segments."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per contiguous segment."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def count_occurrences_per_text(
    hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return how many times each hash occurs within its own text."""
    keys = combine_hashes(hashes, text_indices.astype(np.uint64))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]
