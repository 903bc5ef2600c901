"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (Xiao et al., 2008).

Shingles are sorted by ascending document frequency. Two sets that meet the threshold must share a shingle
among the first few of each, their *prefixes*, so only prefixes are joined. Length and positional filters prune
candidates during the join, a suffix filter prunes them afterwards, and each remaining pair is verified once.

Most documents have only unique shingles in their prefix and are pruned up front. Identical sets are
deduplicated before the join. Every join on a potentially skewed key has a materialised or freshly shuffled
input on both sides, the plan shape that adaptive query execution needs to split skewed partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)
from xxhash import xxh3_128_digest

from subtide.llm.components import connected_components
from subtide.llm.counting import NgramCounter, PartitionConfig, build_word_blocks
from subtide.llm.words import Words, lengths_to_offsets, segment_sums
from subtide.operators.joins import broadcast_if_small
from subtide.session import checkpointed, new_run_folder

# A shingle is encoded as its frequency rank followed by this many hash bits, so rare shingles sort first.
SHINGLE_HASH_BITS = 57
SUFFIX_PROBES = 16

_SHINGLE_SET_SCHEMA = "id long, size long, fingerprint binary, n_own long, prefix array<long>, shared binary"
_LINK_SCHEMA = "left_id long, right_id long, jaccard double"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``n``-word shingle sets have a Jaccard similarity of at least ``min_percent``.

    Texts are ASCII-lowercased, split on ASCII whitespace and never truncated. A text with fewer than ``n``
    words forms a single shingle. Null or empty texts have no shingles and never match, and rows with a null id
    never match either. Rows that share an id are treated as one document, with the matches of all its texts.
    Other columns are ignored, and empty input produces empty output.
    """

    n: int = 5
    min_percent: int = 75
    id_col: str = "doc_id"
    text_col: str = "text"
    sizes: PartitionConfig = PartitionConfig()

    def __post_init__(self) -> None:
        if self.n < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must lie above 0 and up to 100 percent."
            )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return matching pairs as ``left_id`` < ``right_id``, with their ``jaccard`` similarity.

        Among documents with identical sets, the smallest id carries all of the set's matches, and the others are
        paired only with it. Pairs of *near*-duplicates grow quadratically; :meth:`groups` avoids that cost.
        """
        distinct_sets, duplicates = _deduplicate_sets(self._shingle_sets(docs))
        postings = self._postings(distinct_sets.withColumn("component", col("row")))
        verified_pairs = self._verify(
            checkpointed(self._cross_pairs(postings)), distinct_sets
        )
        all_pairs = verified_pairs.union(duplicates.select("first_id", "id", lit(1.0)))
        return all_pairs.filter(col("left_id") < col("right_id")).distinct()

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        The first pass pairs each document with one hub per prefix shingle, which connects a cluster of
        near-duplicates in linear time. The second pass runs the complete similarity join, but never generates
        pairs that are already in the same component.
        """
        shingle_sets = self._shingle_sets(docs)
        distinct_sets, duplicates = _deduplicate_sets(shingle_sets)
        hub_candidates = checkpointed(_hub_pairs(self._postings(distinct_sets)))
        edges = checkpointed(
            self._verify(hub_candidates, distinct_sets).drop("jaccard")
        )
        roots = connected_components(edges.union(duplicates.select("first_id", "id")))

        cross_candidates = self._cross_pairs(
            self._postings(_with_component(distinct_sets, roots))
        )
        new_candidates = checkpointed(
            cross_candidates.join(hub_candidates, ["left", "right"], "left_anti")
        )
        if new_candidates.count():
            edges = checkpointed(
                self._verify(new_candidates, distinct_sets).drop("jaccard")
            )
            roots = connected_components(roots.union(edges))
        components = _with_component(shingle_sets.select("id", "size"), roots)
        return components.select("id", "size", "component").toDF(
            self.id_col, "n_shingles", "component_id"
        )

    def keep_one_of_each_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the row with each group's smallest id unchanged. Ties keep one row."""
        by_id = self.groups(docs).toDF("id", "size", "component").dropna().groupBy("id")
        id_stats = by_id.agg(
            F.max(col("component") == col("id")).alias("stays"),
            count("*").alias("rows"),
        )
        affected_ids = checkpointed(id_stats.filter(~col("stays") | (col("rows") > 1)))
        rows = docs.select(col(self.id_col).alias("id"), struct("*").alias("row"))
        deduped = rows.join(
            broadcast_if_small(affected_ids.select("id")), "id", "left_anti"
        )
        repeated_ids = affected_ids.filter("stays").select("id")
        if repeated_ids.count():
            deduped = deduped.union(
                rows.join(
                    broadcast_if_small(repeated_ids), "id", "left_semi"
                ).dropDuplicates(["id"])
            )
        return deduped.select("row.*")

    def _shingle_sets(self, docs: DataFrame) -> DataFrame:
        """Build each text's shingle set, with a ``row`` id, its ``size`` and ``n_own``, the number unique to it.

        Sets that could match also get a ``fingerprint`` and their non-unique shingles: all of them in ``shared``,
        and those within the prefix in ``prefix``. The result is written to Parquet, since most downstream reads
        need only a few columns.
        """
        blocks = build_word_blocks(docs, self.id_col, self.text_col, self.sizes)
        # Truncated hashes are safe for counting: a collision only overestimates a shingle's frequency.
        key_bits = min(blocks.n_words.bit_length() + 6, SHINGLE_HASH_BITS)

        def extract_keys(words: Words) -> np.ndarray:
            return self._shingles(words)[0] >> (SHINGLE_HASH_BITS - key_bits)

        shingle_sets = NgramCounter(extract_keys, key_bits, self.sizes).join(
            blocks, self._rare_first, _SHINGLE_SET_SCHEMA
        )
        shingle_sets = shingle_sets.withColumn("row", monotonically_increasing_id())
        staging_path = new_run_folder(docs.sparkSession)
        shingle_sets.write.parquet(staging_path)
        return docs.sparkSession.read.schema(shingle_sets.schema).parquet(staging_path)

    def _shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's distinct shingles, and the number of them per text."""
        *_, hashes = words.ngram_hashes(self.n)
        is_end = words.places >= np.minimum(words.lengths, self.n)[words.owners] - 1
        hashes = (hashes[is_end] >> np.uint64(64 - SHINGLE_HASH_BITS)).astype(np.int64)
        lengths = words.total(is_end)
        starts = lengths_to_offsets(lengths)[:-1]
        for doc_hashes in np.split(hashes, starts[1:]):
            doc_hashes.sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[starts[lengths > 0]] = True
        return hashes[is_first], segment_sums(is_first, lengths)

    def _rare_first(
        self, ids: pa.Array, words: Words, frequencies: np.ndarray
    ) -> pa.Table:
        hashes, set_sizes = self._shingles(words)
        # The rank equals the frequency up to 32, then increases by one each time the frequency doubles.
        ranks = np.minimum(
            frequencies,
            27 + np.ceil(np.log2(frequencies)).clip(max=36).astype(np.int64),
        )
        shingles_by_doc = np.split(
            ranks << SHINGLE_HASH_BITS | hashes, lengths_to_offsets(set_sizes)[1:-1]
        )
        n_singletons = segment_sums(frequencies == 1, set_sizes)
        n_shared_in_prefix = (
            set_sizes * (100 - self.min_percent) // 100 + 1 - n_singletons
        )
        is_candidate = (
            (n_shared_in_prefix > 0)
            & (set_sizes > 0)
            & ids.is_valid().to_numpy(zero_copy_only=False)
        )
        fingerprints, prefixes, shared = ([None] * len(ids) for _ in range(3))
        for row in np.flatnonzero(is_candidate):
            shingles = np.sort(shingles_by_doc[row])
            fingerprints[row] = xxh3_128_digest(shingles.tobytes())
            prefixes[row] = shingles[n_singletons[row] :][: n_shared_in_prefix[row]]
            shared[row] = shingles[n_singletons[row] :].tobytes()
        return pa.table(
            {
                "id": ids,
                "size": set_sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "n_own": n_singletons,
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "shared": pa.array(shared, pa.binary()),
            }
        )

    def _postings(self, shingle_sets: DataFrame) -> DataFrame:
        """Explode each prefix into one row per ``shingle``, adding ``rest`` and ``reach``.

        ``rest`` counts the shingles from this position onwards, which bounds the overlap if this is the first
        shingle two sets share. ``reach`` is the largest size of the other set for which that overlap meets the
        threshold. It acts as the length filter at the first position and as the positional filter after that.
        """
        postings = shingle_sets.select(
            "*", posexplode("prefix").alias("place", "shingle")
        )
        max_other_size = expr(
            f"rest * {100 + self.min_percent} div {self.min_percent} - size"
        )
        return postings.withColumn("rest", expr("size - n_own - place")).withColumn(
            "reach", max_other_size
        )

    def _cross_pairs(self, postings: DataFrame) -> DataFrame:
        """Return the distinct candidate pairs that span two components and pass the filters.

        The larger set probes an index of the smaller, which holds only postings with ``reach >= size``. Probes
        are joined to per-component summaries first, then only to members of components that could hold a match.
        """
        posting_cols = ("component", "row", "size", "rest", "reach")
        probes = postings.select("shingle", *posting_cols)
        index = probes.filter("reach >= size").toDF(
            "shingle", *(f"other_{name}" for name in posting_cols)
        )
        summaries = index.groupBy("shingle", "other_component").agg(
            F.min("other_size").alias("other_size"),
            F.max("other_reach").alias("other_reach"),
        )
        size_filter = "other_size <= least(size, reach) AND size <= other_reach"
        filtered_probes = probes.join(summaries, "shingle").filter(
            f"component != other_component AND {size_filter}"
        )
        candidates = filtered_probes.drop("other_size", "other_reach").join(
            index, ["shingle", "other_component"]
        )
        matches = candidates.filter(
            f"{size_filter} AND (other_size < size OR other_row < row)"
        )
        # A pair's matches are its first shared shingles. Any further overlap is in the suffixes after the last match.
        max_overlap = count("*") - 1 + F.min(least("rest", "other_rest"))
        can_match = self._is_enough(max_overlap, F.max(col("size") + col("other_size")))
        pairs = matches.groupBy(*_ordered_pair_columns()).agg(
            F.max("shingle").alias("shingle"), can_match.alias("possible")
        )
        return pairs.filter("possible").drop("possible")

    def _is_enough(
        self, overlap: Column | int, total_size: Column | int
    ) -> Column | bool:
        return 100 * overlap >= self.min_percent * (total_size - overlap)

    def _verify(self, pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold.

        ``pairs`` should be materialised and must include the last ``shingle`` that each pair matched on.
        """
        candidate_rows = broadcast_if_small(
            pairs.select(explode(array("left", "right")).alias("row"))
        )
        candidate_sets = shingle_sets.join(candidate_rows, "row", "left_semi").select(
            "row", "id", "size", "shared"
        )
        for side in ("left", "right"):
            pairs = pairs.join(
                candidate_sets.toDF(
                    side, f"{side}_id", f"{side}_size", f"{side}_shared"
                ),
                side,
            )
        return pairs.mapInArrow(self._links_among, _LINK_SCHEMA)

    def _links_among(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total_sizes = batch["left_size"].to_numpy() + batch["right_size"].to_numpy()
            overlaps = np.zeros(len(batch), np.int64)
            candidates = zip(
                batch["left_shared"], batch["right_shared"], batch["shingle"].to_numpy()
            )
            for row, (left, right, shingle) in enumerate(candidates):
                left = np.frombuffer(left.as_py(), np.int64)
                right = np.frombuffer(right.as_py(), np.int64)
                if self._is_enough(
                    suffix_bound(left, right, shingle), total_sizes[row]
                ):
                    overlaps[row] = len(np.intersect1d(left, right, assume_unique=True))
            ids = np.sort(
                [batch["left_id"].to_numpy(), batch["right_id"].to_numpy()], axis=0
            )
            scored = pa.record_batch(
                [*ids, overlaps / (total_sizes - overlaps)],
                ["left_id", "right_id", "jaccard"],
            )
            yield scored.filter(self._is_enough(overlaps, total_sizes))


def suffix_bound(left: np.ndarray, right: np.ndarray, shingle: int) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted sets that both contain ``shingle``.

    Pivots from ``shingle`` onwards split both sets into aligned segments. The overlap of each pair of segments
    is at most the length of the shorter one.
    """
    start = left.searchsorted(shingle)
    pivots = start + np.arange(SUFFIX_PROBES) * (len(left) - start) // SUFFIX_PROBES
    bounds = np.array(
        [[0, *pivots, len(left)], [0, *right.searchsorted(left[pivots]), len(right)]]
    )
    return np.diff(bounds).min(axis=0).sum()


def _deduplicate_sets(shingle_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct candidate sets, and the duplicates with their ``id`` and the retained ``first_id``."""
    candidates = shingle_sets.filter(col("fingerprint").isNotNull())
    fingerprints = candidates.select("fingerprint", "id", "row")
    canonical_rows = checkpointed(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct("id", "row")).alias("first")
        )
    )
    duplicate_rows = fingerprints.join(canonical_rows, "fingerprint").filter(
        col("row") != col("first.row")
    )
    duplicates = checkpointed(
        duplicate_rows.select("row", "id", col("first.id").alias("first_id"))
    )
    return (
        candidates.join(
            broadcast_if_small(duplicates.select("row")), "row", "left_anti"
        ),
        duplicates,
    )


def _hub_pairs(postings: DataFrame) -> DataFrame:
    """Pair each posting's row with its shingle's hub, keeping pairs that pass the length and positional filters.

    The hub is the set with the lowest fraction of shingles unique to it, typically the source of a group of
    near-duplicates or a document consisting only of a shared passage.
    """
    singleton_ratio = col("n_own") / col("size")
    hub = F.min(struct(singleton_ratio, "row", "size", "reach")).alias("hub")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(hub, count("*").alias("sets"))
        .filter(col("sets") > 1)
    )
    hub_cols = [
        col("hub")[name].alias(f"other_{name}") for name in ("row", "size", "reach")
    ]
    with_hub = postings.join(
        checkpointed(shared_shingles.select("shingle", *hub_cols)), "shingle"
    )
    matches = with_hub.filter(
        "row != other_row AND other_size <= reach AND size <= other_reach"
    )
    return matches.groupBy(*_ordered_pair_columns()).agg(
        F.max("shingle").alias("shingle")
    )


def _ordered_pair_columns() -> list[Column]:
    return [
        least("row", "other_row").alias("left"),
        greatest("row", "other_row").alias("right"),
    ]


def _with_component(shingle_sets: DataFrame, roots: DataFrame) -> DataFrame:
    with_root = shingle_sets.join(roots.toDF("id", "root"), "id", "left")
    return with_root.withColumn("component", coalesce("root", "id")).drop("root")
