"""Join the n-grams of a corpus to their corpus-wide counts.

A corpus has about as many distinct n-grams as words, and one Spark row per n-gram would make every shuffle
several times larger than the text itself. N-grams are therefore shuffled in packed binary columns:

1. Documents are stored in *blocks* of a few megabytes.
2. Each block is exploded into its distinct n-gram keys and their local counts. This pre-aggregation means a
   block emits each n-gram once, however frequent it is.
3. Keys are hashes, range-partitioned into *buckets*. Each bucket aggregates its part of the count table and
   joins it to the keys received from each block.
4. The counts are shuffled back to their block in key order, so the keys, which account for most of the
   bytes, can be dropped first.

The bucket count scales with the corpus, which bounds the size of every task. Once a block would send only a few
keys to each bucket, step 3 becomes a multi-hop shuffle: an intermediate task merges several blocks' keys within a
wide range, then repartitions them into narrower ranges just as a block would. Two hops scale to terabytes and
three to petabytes.

Every hop shuffles the keys again, so steps 2 to 4 run in *waves*, each covering a subset of the buckets. Only one
wave's keys are on disk at a time. The wave count grows with the hop count, keeping disk usage per word constant.
"""

import math
import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from subtide.llm.words import Words, to_list_array, lengths_to_offsets
from subtide.llm.workers import prepare_workers, iter_text_slices, sanitise_text
from subtide.operators.joins import union_by_name
from subtide.session import checkpointed

# With more buckets than this, each task processes several buckets sequentially.
MAX_TASKS = 100_000

_BLOCK_SCHEMA = (
    "ids array<long>, n_words long, vocabulary binary, indices binary, lengths binary"
)
_EXPLODED_SCHEMA = "receiver long, sender long, gaps binary, counts binary"
_JOINED_SCHEMA = "receiver long, sender long, totals binary"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_lock = threading.Lock()


class PartitionConfig(NamedTuple):
    """Partitioning settings, which never affect results.

    ``fan_out`` caps the receivers per sender. Each extra wave reduces disk usage but rehashes the blocks.
    """

    block_bytes: int = 3 << 20
    words_per_bucket: int = 750_000
    fan_out: int = 2_048
    waves_per_hop: int = 1


class _ShufflePlan(NamedTuple):
    """A plan for shuffling into buckets of ``width`` keys. Each hop splits a range into ``fan_out`` subranges."""

    n_hops: int
    fan_out: int
    width: int

    def waves(self, max_waves: int) -> list[range]:
        """Split the buckets into at most ``max_waves`` contiguous ranges, aligned to first-hop boundaries."""
        n_waves = min(max_waves, self.fan_out)
        span = self.fan_out ** (self.n_hops - 1)
        bounds = [self.fan_out * wave // n_waves * span for wave in range(n_waves + 1)]
        return list(map(range, bounds, bounds[1:]))


class BlockedCorpus(NamedTuple):
    """A materialised corpus with one row per block, and its total word count."""

    rows: DataFrame
    n_words: int


def build_word_blocks(
    docs: DataFrame, id_col: str, text_col: str, config: PartitionConfig
) -> BlockedCorpus:
    """Tokenise the ASCII-lowercased texts and pack their words into numbered blocks.

    The blocks are checkpointed so that their ids stay stable after executor loss, since counts must be joined
    back to the block that emitted their keys.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], config.block_bytes):
                yield _serialize_block(
                    batch["id"][row_slice],
                    Words.of(pc.ascii_lower(batch["text"][row_slice])),
                )

    prepare_workers()
    texts = docs.select(
        col(id_col).cast("long").alias("id"), sanitise_text(text_col).alias("text")
    )
    blocks = checkpointed(
        texts.mapInArrow(encode_blocks, _BLOCK_SCHEMA).withColumn(
            "block", monotonically_increasing_id()
        )
    )
    return BlockedCorpus(blocks, blocks.agg(F.sum("n_words")).first()[0] or 0)


@dataclass(frozen=True)
class NgramCounter:
    """Counts the n-gram keys that ``keys_of`` extracts from each block. Keys must be below ``2 ** key_bits``."""

    keys_of: Callable[[Words], np.ndarray]
    key_bits: int
    sizes: PartitionConfig

    def count_table(self, blocks: BlockedCorpus) -> DataFrame:
        """Return one row per ``key`` with its total ``count`` across all blocks."""

        def aggregate_counts(exploded: pa.Table) -> pa.Table:
            keys, totals, _ = _sum_counts_by_key(_unpack_keys(exploded), exploded)
            return pa.table({"key": keys, "count": totals})

        plan = self._route(blocks.n_words)
        (all_buckets,) = plan.waves(1)
        *_, last_hop = self._send(blocks, plan, all_buckets)
        return last_hop.groupBy("receiver").applyInArrow(
            aggregate_counts, "key long, count long"
        )

    def join(
        self,
        blocks: BlockedCorpus,
        transform: Callable[[pa.Array, Words, np.ndarray], pa.Table],
        schema: str,
        table: DataFrame | None = None,
    ) -> DataFrame:
        """Look up the count of every key and apply ``transform(ids, words, counts)`` to each block.

        Counts come from ``table`` if given. Otherwise they are computed from ``blocks``, and a single shuffle
        both builds the count table and joins it.
        """

        def transform_block(block_table: pa.Table, joined: pa.Table) -> pa.Table:
            (block,) = block_table.to_pylist()
            words = _deserialize_block(block)
            _, key_indices = np.unique(self.keys_of(words), return_inverse=True)
            return transform(
                pa.array(block["ids"], pa.int64()),
                words,
                _unpack_totals_by_receiver(joined)[key_indices],
            )

        plan = self._route(blocks.n_words + (0 if table is None else table.count()))
        waves = plan.waves(self.sizes.waves_per_hop * plan.n_hops)
        totals = union_by_name(
            _checkpoint_with_shuffle_cleanup(self._totals(blocks, plan, buckets, table))
            for buckets in waves
        )
        return (
            blocks.rows.groupBy("block")
            .cogroup(totals.groupBy("sender"))
            .applyInArrow(transform_block, schema)
        )

    def _route(self, n_words: int) -> _ShufflePlan:
        min_buckets = n_words // self.sizes.words_per_bucket + 1
        n_hops = max(math.ceil(math.log(min_buckets, self.sizes.fan_out)), 1)
        fan_out = math.ceil(min_buckets ** (1 / n_hops))
        return _ShufflePlan(n_hops, fan_out, 2**self.key_bits // fan_out**n_hops + 1)

    def _totals(
        self,
        blocks: BlockedCorpus,
        plan: _ShufflePlan,
        buckets: range,
        table: DataFrame | None,
    ) -> DataFrame:
        """Return the total counts of each block's keys within ``buckets``, with the block id as ``sender``."""
        *earlier_hops, last_hop = self._send(blocks, plan, buckets)
        if table is None:
            # Buckets are equal in size, so round-robin assignment balances better than hash partitioning.
            bucketed = last_hop.withColumn("bucket", col("receiver").cast("int"))
            partitioned = bucketed.repartitionById(
                min(len(buckets), MAX_TASKS), "bucket"
            )
            joined = partitioned.groupBy("bucket").applyInArrow(
                _join_to_own_counts, _JOINED_SCHEMA
            )
        else:
            wave_counts = table.filter(
                col("key").between(
                    buckets.start * plan.width, buckets.stop * plan.width - 1
                )
            )
            lookup = wave_counts.selectExpr(
                f"key div {plan.width} AS bucket", "key", "count"
            )
            joined = (
                last_hop.groupBy("receiver")
                .cogroup(lookup.groupBy("bucket"))
                .applyInArrow(_join_to_table, _JOINED_SCHEMA)
            )
        for hop in reversed(earlier_hops):
            joined = (
                hop.groupBy("receiver")
                .cogroup(joined.groupBy("sender"))
                .applyInArrow(_route_totals_back, _JOINED_SCHEMA)
            )
        return joined

    def _send(
        self, blocks: BlockedCorpus, plan: _ShufflePlan, buckets: range
    ) -> list[DataFrame]:
        """Build the shuffle input for each hop. The receivers of the last hop are ``buckets``."""
        n_hops, fan_out, bucket_width = plan
        start_key = buckets.start * bucket_width
        end_key = buckets.stop * bucket_width

        def explode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    (block,) = batch.slice(row, 1).to_pylist()
                    keys = self.keys_of(_deserialize_block(block))
                    keys, counts = np.unique(
                        keys.compress((keys >= start_key) & (keys < end_key)),
                        return_counts=True,
                    )
                    if len(keys):
                        yield _partition_keys(
                            block["block"],
                            keys.astype(np.int64),
                            counts,
                            bucket_width,
                            fan_out ** (n_hops - 1),
                        )

        hops = [blocks.rows.mapInArrow(explode_blocks, _EXPLODED_SCHEMA)]
        for remaining_hops in reversed(range(n_hops - 1)):
            hops.append(
                _merge_and_forward_counts(
                    hops[-1], bucket_width, fan_out**remaining_hops
                )
            )
        return hops


def _checkpoint_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark delete its upstream shuffle files immediately.

    A DataFrame captures the cleanup setting at creation, so it is only enabled on the session briefly.
    """
    conf = df.sparkSession.conf
    with _shuffle_cleanup_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, True)
        try:
            df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return checkpointed(df)


def _serialize_block(ids: pa.Array, words: Words) -> pa.RecordBatch:
    joined_vocab = pc.binary_join(
        to_list_array(words.vocabulary.cast(pa.binary()), [len(words.vocabulary)]), b" "
    )
    return pa.record_batch(
        {
            "ids": to_list_array(ids, [len(ids)]),
            "n_words": [len(words.indices)],
            "vocabulary": [zstandard.compress(joined_vocab[0].as_py())],
            "indices": [_pack(words.indices)],
            "lengths": [_pack(words.lengths)],
        }
    )


def _deserialize_block(block: dict) -> Words:
    vocabulary = pc.split_pattern(
        pa.array([zstandard.decompress(block["vocabulary"])]), b" "
    ).flatten()
    return Words(vocabulary, _unpack(block["indices"]), _unpack(block["lengths"]))


def _partition_keys(
    sender: int, keys: np.ndarray, counts: np.ndarray, bucket_width: int, span: int
) -> pa.RecordBatch:
    """Partition sorted keys into ranges of ``span`` buckets.

    Each range is salted across ``span`` receivers, using a hash of the sender as the salt.
    """
    range_ids, starts = np.unique(keys // (bucket_width * span), return_index=True)
    return pa.record_batch(
        {
            "receiver": range_ids * span
            + xxh3_64_intdigest(sender.to_bytes(8, "little")) % span,
            "sender": np.full(len(range_ids), sender),
            "gaps": [_pack_ascending(chunk) for chunk in np.split(keys, starts[1:])],
            "counts": [_pack(chunk) for chunk in np.split(counts, starts[1:])],
        }
    )


def _unpack_keys(exploded: pa.Table) -> list[np.ndarray]:
    return [_unpack_ascending(deltas.as_py()) for deltas in exploded["gaps"]]


def _sum_counts_by_key(
    sender_keys: list[np.ndarray], exploded: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's distinct keys, their total counts, and each input key's index into the distinct keys."""
    keys, key_indices = np.unique(np.concatenate(sender_keys), return_inverse=True)
    return (
        keys,
        np.bincount(key_indices, _unpack_all(exploded["counts"])).astype(np.int64),
        key_indices,
    )


def _merge_and_forward_counts(
    hop: DataFrame, bucket_width: int, span: int
) -> DataFrame:
    def merge_counts(exploded: pa.Table) -> pa.Table:
        keys, counts, _ = _sum_counts_by_key(_unpack_keys(exploded), exploded)
        return pa.table(
            _partition_keys(
                exploded["receiver"][0].as_py(), keys, counts, bucket_width, span
            )
        )

    return hop.groupBy("receiver").applyInArrow(merge_counts, _EXPLODED_SCHEMA)


def _route_totals_back(exploded: pa.Table, joined: pa.Table) -> pa.Table:
    sender_keys = _unpack_keys(exploded)
    _, key_indices = np.unique(np.concatenate(sender_keys), return_inverse=True)
    return _build_response(
        exploded, sender_keys, _unpack_totals_by_receiver(joined)[key_indices]
    )


def _unpack_totals_by_receiver(joined: pa.Table) -> np.ndarray:
    return _unpack_all(joined.sort_by("receiver")["totals"])


def _join_to_own_counts(exploded: pa.Table) -> pa.Table:
    sender_keys = _unpack_keys(exploded)
    _, totals, key_indices = _sum_counts_by_key(sender_keys, exploded)
    return _build_response(exploded, sender_keys, totals[key_indices])


def _join_to_table(exploded: pa.Table, table: pa.Table) -> pa.Table:
    sender_keys = _unpack_keys(exploded)
    key_indices = pc.index_in(pa.chunked_array(sender_keys, pa.int64()), table["key"])
    return _build_response(
        exploded, sender_keys, table["count"].take(key_indices).fill_null(0).to_numpy()
    )


def _build_response(
    exploded: pa.Table, sender_keys: list[np.ndarray], totals: np.ndarray
) -> pa.Table:
    offsets = lengths_to_offsets([len(keys) for keys in sender_keys])
    packed = [_pack(totals[start:end]) for start, end in zip(offsets, offsets[1:])]
    return exploded.select(["receiver", "sender"]).append_column(
        "totals", pa.array(packed, pa.binary())
    )


def _pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers one byte plane at a time, since the high-order bytes are mostly zero."""
    byte_width = int(values.max(initial=0)).bit_length() // 8 + 1
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    chunks = [
        compressor.compress(p.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for p in planes
    ]
    return b"".join([bytes([byte_width]), *chunks, compressor.flush()])


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def _unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.int64), *(_unpack(packed.as_py()) for packed in column)]
    )


def _pack_ascending(keys: np.ndarray) -> bytes:
    return int(keys[0]).to_bytes(8, "little") + _pack(np.diff(keys, prepend=keys[0]))


def _unpack_ascending(packed: bytes) -> np.ndarray:
    return int.from_bytes(packed[:8], "little") + np.cumsum(_unpack(packed[8:]))
