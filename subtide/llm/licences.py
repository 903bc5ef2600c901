"""Licence detection using the Dice coefficient of word bigrams, with built-in Spark functions only.

A notice is a small part of its document, so the full text and each of its paragraphs, lines and sentences are
compared with the templates. Runs of consecutive lines and sentences that overlap the templates' bigrams are
compared too, which detects multi-paragraph licences embedded in other text.

Dice is ``2 * shared / (a + b)`` for sets of a and b bigrams. It can reach a threshold t only if a lies between
``b * t / (2 - t)`` and ``b * (2 - t) / t``, so a hash join on bigram count pairs each passage only with
templates of a compatible size. Only ids and matches are shuffled.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    zip_with,
)

from subtide.functions.columns import ColumnOrName, coalesce_zero
from subtide.llm.licence_templates import TEMPLATES, Template

MIN_PERCENT = 80

# Words in licence notices that also occur in almost all English text.
_STOP_WORDS = {"a", "by", "is", "the", "this", "under", "work"}

_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
_LINE_END = r"\n"
_SENTENCE_END = r"(?<=[.!?])\s++"


def normalise(text: ColumnOrName) -> Column:
    """Lowercase the text, standardise the spelling of "license" and strip copyright lines, which vary by copy."""
    standardised = replace(lower(text), lit("licence"), lit("license"))
    copyright_pattern = (
        r"copyright (?:\(c\)|©|\d{4})(?:(?!licens|all rights|\. )[^\n]){0,100}"
    )
    return regexp_replace(standardised, copyright_pattern, "")


def find_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_percent: int = MIN_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the best template per id and matching ``passage``: ``licence``, ``form``, ``dice``, ``n_shared``.

    A passage matches if its Dice coefficient is at least ``min_percent`` percent. Ties go to the template with more
    shared bigrams, then to the last licence by name. Passages are returned normalised, with whitespace collapsed.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(
            "The least coefficient must lie above 0 and up to 100 percent."
        )
    schema = pa.schema([(field, pa.string()) for field in Template._fields])
    templates_df = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist([t._asdict() for t in templates], schema)
    )
    template_bigrams = _with_bigrams(templates_df, normalise("text")).filter(
        size("bigrams") > 0
    )
    bigram_lists = [row.bigrams for row in template_bigrams.select("bigrams").collect()]

    texts = docs.select(col(id_col).alias("id"), normalise(text_col).alias("text"))
    anchors = {
        word for bigrams in bigram_lists for word in _anchor_words(bigrams, min_percent)
    }
    candidate_docs = texts.withColumn("words", _tokenise("text")).filter(
        f"exists(words, {_build_membership_lambda(anchors)})"
    )
    bigram_predicate = _build_membership_lambda(
        bigram for bigrams in bigram_lists for bigram in bigrams
    )
    passages = _with_bigrams(
        _split_passages(candidate_docs, bigram_predicate), "passage"
    )
    known_bigrams = expr(f"filter(bigrams, {bigram_predicate})")
    sized_passages = passages.select(
        "id",
        "passage",
        coalesce_zero(size("bigrams")).alias("size"),
        known_bigrams.alias("known"),
    )

    total_size = col("size") + size("wording")
    n_shared = size(array_intersect("known", "wording"))
    candidate_pairs = sized_passages.join(
        broadcast(_explode_by_candidate_size(template_bigrams, min_percent)), "size"
    )
    matches = candidate_pairs.filter(
        200 * coalesce_zero(size("known")) >= min_percent * total_size
    ).filter(200 * coalesce_zero(n_shared) >= min_percent * total_size)
    match = struct(
        (2 * n_shared / total_size).alias("dice"),
        n_shared.alias("n_shared"),
        "licence",
        "form",
    )
    passage = trim(regexp_replace("passage", r"\s++", " ")).alias("passage")
    best_matches = matches.groupBy("id", passage).agg(F.max(match).alias("best"))
    match_cols = [f"best.{name}" for name in ("licence", "form", "dice", "n_shared")]
    return best_matches.select(col("id").alias(id_col), "passage", *match_cols)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_percent: int = MIN_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each id's best match (``licence``, ``form``, ``dice``, ``passage``) and all ``licences`` found.

    The best match shares the most bigrams, so a full licence text outranks a notice. Ties go to the higher Dice
    coefficient, then to the last licence by name. Texts are never truncated. If nothing matches, as with null or
    empty text, ``licences`` is empty and the match columns are null. Rows with the same id, including null, are
    treated as one document. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    passage_matches = find_licences(texts, templates, min_percent, "id", "text")
    matches = passage_matches.select(
        "id", struct("n_shared", "dice", "licence", "form", "passage").alias("match")
    )
    by_document = matches.unionByName(
        texts.select("id"), allowMissingColumns=True
    ).groupBy("id")
    licences = sort_array(collect_set("match.licence"))
    best_matches = by_document.agg(
        F.max("match").alias("best"), licences.alias("licences")
    )
    match_cols = [f"best.{name}" for name in ("licence", "form", "dice", "passage")]
    return best_matches.select(col("id").alias(id_col), *match_cols, "licences")


def _tokenise(text: ColumnOrName) -> Column:
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    n_bigrams = greatest(size(words) - 1, lit(0))
    left_words = F.slice(words, 1, n_bigrams)
    right_words = F.slice(words, 2, n_bigrams)
    return zip_with(
        left_words, right_words, lambda left, right: concat(left, lit(" "), right)
    )


def _with_bigrams(df: DataFrame, text: ColumnOrName) -> DataFrame:
    return df.withColumn("words", _tokenise(text)).withColumn(
        "bigrams", array_distinct(_bigrams(col("words")))
    )


def _split_passages(texts: DataFrame, bigram_predicate: str) -> DataFrame:
    """Return one row per ``id`` and ``passage``: the full text, its paragraphs, lines, sentences and runs.

    A run of consecutive lines or sentences ends at one where fewer than half of the bigrams satisfy the SQL
    lambda ``bigram_predicate``.
    """
    segmented = texts.withColumn("parts", split("text", f"{_SENTENCE_END}|{_LINE_END}"))
    segmented = segmented.withColumn(
        "by_part", transform(transform("parts", _tokenise), _bigrams)
    )
    continues_run = f"2 * size(filter(own, {bigram_predicate})) >= size(own)"
    masked_parts = expr(
        rf"zip_with(parts, by_part, (part, own) -> if({continues_run}, part, '\n'))"
    )
    runs = split(array_join(masked_parts, " "), _LINE_END)
    segments = [
        split("text", delimiter)
        for delimiter in (_PARAGRAPH_END, _LINE_END, _SENTENCE_END)
    ]
    return segmented.select(
        "id",
        explode(array_distinct(concat(array("text"), *segments, runs))).alias(
            "passage"
        ),
    )


def _explode_by_candidate_size(
    template_bigrams: DataFrame, min_percent: int
) -> DataFrame:
    """Explode each template into one row per bigram count (``size``) that a matching passage can have."""
    min_size = ceil(size("bigrams") * min_percent / (200 - min_percent))
    max_size = floor(size("bigrams") * (200 - min_percent) / min_percent)
    sizes = explode(sequence(min_size.cast("int"), max_size.cast("int")))
    return template_bigrams.select(
        "licence", "form", col("bigrams").alias("wording"), sizes.alias("size")
    )


def _anchor_words(bigrams: Sequence[str], min_percent: int) -> list[str]:
    """Select anchor words from a template such that every match must contain at least one.

    The bigrams without an anchor are too few to reach the threshold, so texts with no anchor from any template
    can be filtered out before splitting into passages. Longer words are preferred because they tend to be rarer.
    """
    remaining, anchors = [bigram.split() for bigram in bigrams], []
    while len(remaining) * (200 - min_percent) >= len(bigrams) * min_percent:
        words = (word for pair in remaining for word in pair)
        anchors.append(
            max(words, key=lambda word: (word not in _STOP_WORDS, len(word)))
        )
        remaining = [pair for pair in remaining if anchors[-1] not in pair]
    return anchors


def _build_membership_lambda(items: Iterable[str]) -> str:
    """Build a SQL lambda testing membership in ``items``, which must contain only letters, digits and spaces."""
    return "item -> item IN ('" + "', '".join(sorted(set(items))) + "')"
