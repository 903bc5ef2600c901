"""Best-fit packing of tokenised documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split. Chunks are assigned by best-fit decreasing bin packing, but the
plan is computed from a histogram of chunk lengths, whose row count is bounded by the sequence length. Each
chunk is then joined to its slot by its rank among chunks of the same length.
"""

from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from subtide.errors import UnusableInput
from subtide.functions.arithmetic import floor_divide
from subtide.llm.words import (
    Words,
    flatten_utf8_bytes,
    lengths_to_offsets,
    segment_sums,
)
from subtide.llm.workers import (
    BATCH_BYTES,
    prepare_workers,
    iter_text_slices,
    sanitise_text,
)
from subtide.operators.ranking import with_rank
from subtide.session import checkpointed

SEQUENCE_LENGTH = 2048
ID_BYTES = 4

# Per-worker token id cache limits: number of words and bytes per word. A full cache uses about 75 MB.
MAX_REMEMBERED = 2_000_000
MAX_CACHED_LENGTH = 40

_WORDS_PER_CALL = 200
_MAX_CHUNKS = 100
_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.large_binary()})
_WHITESPACE_PROBE = " One  two,\tthree's\n\n4 5\r\n«six» (7)\x0b\x0cend. "


class SlotRange(NamedTuple):
    """Slots for ``size`` chunks of the same length, with consecutive ranks starting at ``first_rank``.

    The chunks fill consecutive sequences, ``per_sequence`` at a time, starting at ``first_offset`` in each.
    """

    length: int
    first_rank: int
    size: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenise_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each text in full, append ``eos_id`` and split into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: the document id, ``piece`` (zero-based index), ``start`` (token offset),
    ``length``, and ``ids`` as little-endian uint32 values. Null or empty text yields one chunk containing only
    ``eos_id``. Duplicate rows are chunked independently, null ids are preserved, other columns are ignored, and
    empty input returns an empty DataFrame. The tokenizer JSON is read on the driver and shipped with the job.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition)
        for batch in batches:
            for rows in iter_text_slices(batch["text"], BATCH_BYTES):
                documents = [
                    ids + eos_bytes for ids in encoder.encode(batch["text"][rows])
                ]
                yield _chunk_documents(batch["id"][rows], documents, capacity)

    prepare_workers()
    texts = docs.select(
        col(id_col).cast("long").alias("id"), sanitise_text(text_col).alias("text")
    )
    chunks = texts.mapInArrow(
        encode_and_chunk, "id long, piece int, start long, length long, ids binary"
    )
    return chunks.withColumnRenamed("id", id_col)


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan a best-fit decreasing packing for ``histogram[length]`` chunks of each length, ranked from 1.

    Sequences with the same layout are handled as one run. Each length splits at most one run, so the running
    time and plan size are bounded by ``capacity``, regardless of the number of chunks.
    """
    plan, n_sequences = [], 0
    runs: list[tuple[int, int, int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        n_remaining = count
        while n_remaining:
            best_fit_idx = bisect_left(runs, (length,))
            if best_fit_idx < len(runs):
                free_space, first_sequence, run_size = runs.pop(best_fit_idx)
            else:
                free_space = capacity
                first_sequence = n_sequences
                run_size = -(-n_remaining // (capacity // length))
                n_sequences += run_size
            per_sequence = free_space // length
            n_assigned = min(n_remaining, per_sequence * run_size)
            plan.append(
                SlotRange(
                    length,
                    count - n_remaining + 1,
                    n_assigned,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_remaining -= n_assigned
            n_full, remainder = divmod(n_assigned, per_sequence)
            n_partial = min(remainder, 1)
            for n_chunks, size in (
                (per_sequence, n_full),
                (remainder, n_partial),
                (0, run_size - n_full - n_partial),
            ):
                if size and free_space > n_chunks * length:
                    insort(runs, (free_space - n_chunks * length, first_sequence, size))
                first_sequence += size
    return plan


def pack_sequences(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack chunks by ``length``, adding ``sequence_id`` (contiguous from 0) and ``offset`` within the sequence.

    Existing columns with those names are replaced. Chunks of equal length are assigned by ``order``, and are
    ranked in slices so that a frequent length does not overload one task. Duplicate rows each get a slot.
    Raises ``UnusableInput`` if a length is null or outside the range 1 to ``capacity``.
    """
    row_struct = struct("*").alias("row")
    rows = checkpointed(
        chunks.drop("sequence_id", "offset").select("length", row_struct)
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise UnusableInput(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    plan = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    slots = chunks.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=SlotRange._fields)
    )

    ranked = with_rank(rows, [col("row")[name] for name in order], within=["length"])
    return _join_by_rank(
        ranked, slots, band_size=sum(histogram.values()) // max(len(plan), 1) + 1
    ).select(
        "row.*",
        expr("first_sequence + nth div per_sequence").alias("sequence_id"),
        expr("first_offset + nth % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: ``sequence_id``, ``ids`` and chunk ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _join_by_rank(ranked: DataFrame, slots: DataFrame, band_size: int) -> DataFrame:
    """Join each chunk to the slot range containing its rank, adding its index in that range as ``nth``.

    A short, frequent length can fill gaps in thousands of slot ranges. Ranks are bucketed into bands to avoid
    comparing each chunk with all of them. Using the mean range size per band at most triples the broadcast plan.
    """
    bands = expr(
        f"sequence(first_rank div {band_size}, (first_rank + size - 1) div {band_size})"
    )
    slots_by_band = broadcast(slots.withColumn("band", explode(bands)))
    candidates = ranked.withColumn("band", floor_divide("rank", band_size)).join(
        slots_by_band, ["length", "band"]
    )
    return candidates.withColumn("nth", col("rank") - col("first_rank")).filter(
        "nth >= 0 AND nth < size"
    )


def _chunk_documents(
    ids: pa.Array, documents: list[bytes], capacity: int
) -> pa.RecordBatch:
    chunk_bytes = capacity * ID_BYTES
    positions = [
        (row, offset)
        for row, document in enumerate(documents)
        for offset in range(0, len(document), chunk_bytes)
    ]
    chunks = [
        documents[row][offset : offset + chunk_bytes] for row, offset in positions
    ]
    rows, starts = np.array(positions).T
    return pa.record_batch(
        {
            "id": ids.take(rows),
            "piece": (starts // chunk_bytes).astype(np.int32),
            "start": starts // ID_BYTES,
            "length": [len(chunk) // ID_BYTES for chunk in chunks],
            "ids": chunks,
        }
    )


class _Encoder:
    """Encodes texts as packed token ids, with per-word caching if the tokenizer discards whitespace."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The cache stays in worker memory across jobs, and an Arrow table is a quarter the size of a dict.
        self.known = _WORD_IDS_SCHEMA.empty_table()
        self.by_word = b"".join(
            self._each(pa.array(_WHITESPACE_PROBE.split()))
        ) == self._whole(_WHITESPACE_PROBE)

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return [self._whole(text) for text in texts.to_pylist()]
        words = Words.of(texts)
        data, sizes = flatten_utf8_bytes(
            self._look_up(words.vocabulary.cast(pa.string())).take(words.indices)
        )
        offsets = lengths_to_offsets(segment_sums(sizes, words.lengths))
        return [data[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        cache_hits = self.known.filter(pc.is_in(self.known["word"], vocabulary))
        cache_misses = vocabulary.filter(
            pc.invert(pc.is_in(vocabulary, cache_hits["word"].combine_chunks()))
        )
        new_entries = pa.table(
            {"word": cache_misses, "ids": list(self._each(cache_misses))},
            _WORD_IDS_SCHEMA,
        )
        self._remember(
            new_entries.filter(
                pc.less_equal(pc.binary_length(cache_misses), MAX_CACHED_LENGTH)
            )
        )
        lookup = pa.concat_tables([cache_hits, new_entries])
        return (
            lookup["ids"]
            .take(pc.index_in(vocabulary, lookup["word"].combine_chunks()))
            .combine_chunks()
        )

    def _remember(self, new_entries: pa.Table) -> None:
        if len(self.known) + len(new_entries) > MAX_REMEMBERED:
            # Frequent words tend to be cached first, so evict the newer half.
            self.known = self.known.slice(0, MAX_REMEMBERED // 2)
        self.known = pa.concat_tables([self.known, new_entries]).slice(
            0, MAX_REMEMBERED
        )
        if self.known["word"].num_chunks > _MAX_CHUNKS:
            self.known = self.known.combine_chunks()

    def _whole(self, text: str) -> bytes:
        return array(
            "I", self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _each(self, words: pa.Array) -> Iterator[bytes]:
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(batch_start, _WORDS_PER_CALL).to_pylist()
            tokens = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = array("I", tokens.ids).tobytes()
            offsets = (
                np.searchsorted(tokens.word_ids, np.arange(len(batch) + 1)) * ID_BYTES
            ).tolist()
            yield from [ids[start:end] for start, end in zip(offsets, offsets[1:])]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return an encoder that is cached across tasks for the lifetime of the worker."""
    return _Encoder(definition)
