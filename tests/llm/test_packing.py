import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from subtide.errors import UnusableInput
from subtide.llm.packing import (
    assemble_sequences,
    tokenise_and_chunk,
    pack_sequences,
    plan_best_fit,
)
from subtide.llm.queries import (
    PACKING_TOKENIZER_FILE,
    packed_sequences,
    sequence_layout,
    resolve_tokenizer_path,
)
from tests import support
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, sample_texts
from tests.support import rows_of


def expected_pieces(path: str, texts: list[tuple], capacity: int) -> list[tuple]:
    tokenizer, pieces = Tokenizer.from_file(path), []
    encoded = tokenizer.encode_batch(
        [text or "" for _, text in texts], add_special_tokens=False
    )
    for (doc_id, _), tokens in zip(texts, encoded):
        ids = np.array([*tokens.ids, 0], "<u4")
        for index, piece in enumerate(
            np.split(ids, range(capacity, len(ids), capacity))
        ):
            pieces.append(
                (doc_id, index, index * capacity, len(piece), piece.tobytes())
            )
    return pieces


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time using best-fit decreasing and return the sorted sequence fill levels."""
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fill_levels if fill + length <= capacity), default=0
        )
        if best_fill:
            fill_levels.remove(best_fill)
        fill_levels.append(best_fill + length)
    return sorted(fill_levels)


def sequence_fill_levels(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return the sorted fill levels for (sequence, offset, length) rows, asserting that there are no gaps."""
    fill_levels = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == fill_levels[sequence]
        fill_levels[sequence] += length
    assert list(fill_levels) == list(range(len(fill_levels)))
    return sorted(fill_levels.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_plan_matches_best_fit_decreasing(histogram):
    placements, ranks = [], defaultdict(list)
    for slots in plan_best_fit(histogram, 24):
        for i in range(slots.size):
            sequence, position = divmod(i, slots.per_sequence)
            offset = slots.first_offset + position * slots.length
            placements.append((slots.first_sequence + sequence, offset, slots.length))
            ranks[slots.length].append(slots.first_rank + i)
    assert ranks == {
        length: list(range(1, count + 1)) for length, count in histogram.items()
    }
    assert sequence_fill_levels(placements) == best_fit_decreasing(
        list(Counter(histogram).elements()), 24
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(0)
    assert (
        len(
            plan_best_fit(
                {length: rng.randrange(10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 10_000
    )


def test_packs_sample_without_losing_tokens(spark, sample_dir):
    rows = packed_sequences(spark, sample_dir).collect()
    texts = list(sample_texts(spark, sample_dir).items())
    expected = expected_pieces(
        resolve_tokenizer_path(PACKING_TOKENIZER_FILE), texts, 2048
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    fill_levels = sequence_fill_levels(
        [(row.sequence_id, row.offset, row.length) for row in rows]
    )
    assert fill_levels == best_fit_decreasing([row.length for row in rows], 2048)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunking_matches_full_text_tokenisation_on_edge_cases(spark, name):
    boundary_texts = ["a " * count for count in (14, 15, 16, 31)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "ab" * 2_000,
        prose(random.Random(0), 5_000),
        "twice",
        "twice",
    ]
    ids = [None, *range(len(texts) - 3), 99, 99]
    path = resolve_tokenizer_path(name)
    pieces = tokenise_and_chunk(make_documents(spark, texts, ids), path, capacity=16)
    assert rows_of(pieces) == expected_pieces(path, list(zip(ids, texts)), 16)


def test_assembles_pieces_at_their_offsets_with_skewed_lengths(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(0, 30)) for _ in range(100)] + [
        "the same again"
    ] * 200
    docs = make_documents(spark, texts, [*range(99), None, *[7] * 200])
    pieces = tokenise_and_chunk(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER_FILE), capacity=32
    )
    with support.settings(spark, support.CLUSTER_LIKE_SETTINGS):
        packed = pack_sequences(
            pieces.selectExpr("*", "'x' AS rank", "'x' AS row", "'x' AS offset"),
            capacity=32,
        )
        rows = packed.collect()
        sequences = {
            row.sequence_id: row for row in assemble_sequences(packed).collect()
        }
    fill_levels = sequence_fill_levels(
        [(row.sequence_id, row.offset, row.length) for row in rows]
    )
    assert fill_levels == best_fit_decreasing(
        [length for (length,) in rows_of(pieces, "length")], 32
    )
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert (
            sequence.ids[4 * row.offset :].startswith(row.ids)
            and row.offset in sequence.offsets
        )
        assert row.rank == row.row == "x"


def test_frequent_short_pieces_fill_gaps_of_every_size(spark):
    lengths = [*range(33, 64), *[1] * 2_000]
    packed = pack_sequences(
        spark.createDataFrame(pa.table({"length": lengths})), capacity=64, order=[]
    )
    assert sequence_fill_levels(
        rows_of(packed, "sequence_id", "offset", "length")
    ) == best_fit_decreasing(lengths, 64)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert sequence_layout(make_documents(spark, [])).collect() == []
    with pytest.raises(UnusableInput, match="3 pieces"):
        pack_sequences(
            spark.createDataFrame(pa.table({"length": [None, 0, 8, 9]})),
            capacity=8,
            order=[],
        )
