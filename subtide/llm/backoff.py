"""Score documents with a Stupid Backoff n-gram model (Brants et al., 2007).

A word's score is ``count(context, word) / count(context)`` for the longest context it was observed with,
multiplied by ``alpha`` for each backoff step. For unigrams, the denominator is the total word count, N.
An out-of-vocabulary word backs off one more step and scores ``1 / (N + 1)``.

The model is a hash-partitioned count table. It is joined to the documents' exploded n-grams and the scores are
summed per document; see :mod:`subtide.llm.counting`. N-grams are never pruned or broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from subtide.llm.counting import NgramCounter, PartitionConfig, build_word_blocks
from subtide.llm.words import Words, count_occurrences_per_text

# Width of the hash key that identifies an n-gram. With a trillion distinct n-grams, about one in 70,000
# collides with another and shares its count.
KEY_BITS = 56


@dataclass(frozen=True)
class StupidBackoff:
    """N-gram model of the given ``order``. Each word emits that many keys, so they are shuffled in several waves."""

    order: int = 3
    alpha: float = 0.4
    sizes: PartitionConfig = PartitionConfig(waves_per_hop=2)

    def count(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Build the n-gram count table (``key``, ``count``), which can be saved and used to score other corpora."""
        texts = docs.select(lit(None).alias("id"), col(text_col).alias("text"))
        return self._counter.count_table(
            build_word_blocks(texts, "id", "text", self.sizes)
        )

    def score(
        self,
        docs: DataFrame,
        counts: DataFrame | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each row's id, ``n_words``, ``n_unknown``, ``n_backed_off``, ``log10_score`` and ``perplexity``.

        If ``counts`` is omitted, scoring is leave-one-out: each row uses the counts of all *other* rows.
        Including its own counts would make every n-gram match, so the model would never back off.

        Text is split on ASCII whitespace, with ASCII letters lowercased, and is never truncated. Null or
        empty text gets a score of 0 and a null perplexity. Duplicate rows are each counted and scored, null
        ids are preserved, other columns are ignored, and empty input returns an empty DataFrame.
        """

        def sum_per_document(
            ids: pa.Array, words: Words, corpus_counts: np.ndarray
        ) -> pa.Table:
            return pa.table(
                {"id": ids, **self._scores(words, corpus_counts, leave_one_out)}
            )

        leave_one_out = counts is None
        blocks = build_word_blocks(docs, id_col, text_col, self.sizes)
        schema = "id long, n_words long, n_unknown long, n_backed_off long, log10_score double"
        scores = self._counter.join(blocks, sum_per_document, schema, counts)
        perplexity = F.pow(10.0, -try_divide("log10_score", "n_words"))
        return scores.withColumnRenamed("id", id_col).withColumn(
            "perplexity", perplexity
        )

    @property
    def _counter(self) -> NgramCounter:
        return NgramCounter(self._keys, KEY_BITS, self.sizes)

    def _ngrams(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and hashes of the n-grams, for each n from 1 to ``order``."""
        for context_length, hashes in enumerate(words.ngram_hashes(self.order)):
            ends = np.flatnonzero(words.places >= context_length)
            yield ends, hashes[ends]

    def _keys(self, words: Words) -> np.ndarray:
        """Return all n-gram keys, starting with the empty n-gram, which occurs once per word and so has count N."""
        hashes = [
            np.zeros(len(words.indices), np.uint64),
            *(hashes for _, hashes in self._ngrams(words)),
        ]
        return np.concatenate(hashes) >> np.uint64(64 - KEY_BITS)

    def _counts(
        self, words: Words, corpus_counts: np.ndarray, leave_one_out: bool
    ) -> Iterator[np.ndarray]:
        """Yield the count of the n-gram ending at each word (0 if there is none), for each n from 0 to ``order``."""
        total_words, corpus_counts = np.split(corpus_counts, [len(words.indices)])
        yield (
            total_words - words.lengths[words.owners] if leave_one_out else total_words
        )
        for ends, hashes in self._ngrams(words):
            ngram_counts, corpus_counts = np.split(corpus_counts, [len(ends)])
            if leave_one_out:
                # Most n-grams occur only once in the corpus, so skip per-document counting for those.
                in_doc_counts = np.ones_like(ngram_counts)
                repeated = np.flatnonzero(ngram_counts > 1)
                in_doc_counts[repeated] = count_occurrences_per_text(
                    hashes[repeated], words.owners[ends[repeated]]
                )
                ngram_counts = ngram_counts - in_doc_counts
            counts = np.zeros(len(words.indices), np.int64)
            counts[ends] = ngram_counts
            yield counts

    def _scores(
        self, words: Words, corpus_counts: np.ndarray, leave_one_out: bool
    ) -> dict[str, np.ndarray]:
        counts_by_order = self._counts(words, corpus_counts, leave_one_out)
        context_counts = next(counts_by_order)
        relative_freq = 1 / (context_counts + 1)
        matched_order = np.zeros(len(context_counts), np.int64)
        for order, counts in enumerate(counts_by_order, start=1):
            is_observed = (counts > 0) & (context_counts > 0)
            np.divide(counts, context_counts, out=relative_freq, where=is_observed)
            matched_order[is_observed] = order
            context_counts = np.roll(counts, 1)
        backoff_steps = np.minimum(words.places + 1, self.order) - matched_order
        return {
            "n_words": words.lengths,
            "n_unknown": words.total(matched_order == 0),
            "n_backed_off": words.total(backoff_steps > 0),
            "log10_score": words.total(
                np.log10(relative_freq) + backoff_steps * np.log10(self.alpha)
            ),
        }
