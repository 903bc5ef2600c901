"""Vectorised count and ratio metrics for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subtide.llm.words import (
    Words,
    flatten_utf8_bytes,
    segment_sums,
    count_occurrences_per_text,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Character classes whose frequencies are used as features. All other bytes, mainly letters, are class 0.
CHARACTER_KINDS = (
    SYMBOLS,
    string.ascii_uppercase,
    string.digits,
    "!?",
    ".",
    ",;:",
    "\n",
    "\"'()+-/=@[\\]^_`{}~",
)
N_FEATURES = len(CHARACTER_KINDS) + 9

_KIND_OF_BYTE = np.array(
    [
        next((n for n, chars in enumerate(CHARACTER_KINDS, 1) if chr(byte) in chars), 0)
        for byte in range(256)
    ],
    np.uint8,
)


def compute_base_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the five per-text counts documented in :func:`subtide.llm.quality_rules.evaluate_quality`."""
    data, sizes = flatten_utf8_bytes(texts)
    return {
        "n_words": words.lengths,
        "word_chars": words.total(_word_lengths(words)),
        "n_symbols": segment_sums(_KIND_OF_BYTE.take(data) == 1, sizes),
        "n_dup_lines": _count_duplicate_lines(texts)[0],
        "n_repeat_words": _count_repeated_words(words),
    }


def extract_style_features(texts: pa.Array) -> np.ndarray:
    """Extract ``N_FEATURES`` language-agnostic features in [0, 1] per text to distinguish prose from noise.

    Features are square roots of ratios, which amplifies the difference between zero and a few occurrences.
    """
    words = Words.of(texts)
    data, sizes = flatten_utf8_bytes(texts)
    n_classes = len(CHARACTER_KINDS) + 1
    bin_indices = np.repeat(
        np.arange(len(texts)) * n_classes, sizes
    ) + _KIND_OF_BYTE.take(data)
    class_counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )

    lengths = _word_lengths(words)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    word_stats = [
        words.total(lengths <= 3),
        words.total(lengths >= 15),
        words.total(np.minimum(lengths, 20)) / 20,
        words.total(~has_letter[words.indices]),
        words.total(words.follows_itself),
        _count_repeated_words(words),
        _count_duplicates_per_text(words.indices, words.owners, len(texts)),
    ]
    n_dup_lines, n_lines = _count_duplicate_lines(texts)
    ratios = [
        *(class_counts[:, 1:].T / np.maximum(sizes, 1)),
        *(np.array(word_stats) / np.maximum(words.lengths, 1)),
        n_dup_lines / np.maximum(n_lines, 1),
        np.exp(-words.lengths / 5),
    ]
    return np.sqrt(np.column_stack(ratios))


def _word_lengths(words: Words) -> np.ndarray:
    return pc.utf8_length(words.vocabulary).to_numpy()[words.indices]


def _count_repeated_words(words: Words) -> np.ndarray:
    *_, hashes = words.ngram_hashes(REPEAT_WINDOW)
    window_ends = np.flatnonzero(words.places >= REPEAT_WINDOW - 1)
    window_ends = window_ends[
        count_occurrences_per_text(hashes[window_ends], words.owners[window_ends]) > 1
    ]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[window_ends - offset] = True
    return words.total(is_covered)


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the duplicate and total line counts per text, ignoring blank lines."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(lines)), 0)
    text_indices = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    line_ids = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    return _count_duplicates_per_text(line_ids, text_indices, len(texts)), np.bincount(
        text_indices, minlength=len(texts)
    )


def _count_duplicates_per_text(
    value_ids: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count duplicate ids within each text, excluding first occurrences."""
    keys = np.sort(text_indices.astype(np.int64) << 32 | value_ids)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_texts)
