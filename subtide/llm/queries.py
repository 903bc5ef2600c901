"""Predefined corpus queries over the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables in a directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from subtide.errors import UnusableInput
from subtide.functions.columns import coalesce_zero
from subtide.llm.backoff import StupidBackoff
from subtide.llm.byte_bpe import round_trip
from subtide.llm.jaccard import JaccardJoin
from subtide.llm.labelled import is_held_out, sample_training_docs
from subtide.llm.licences import scan_licences
from subtide.llm.neighbours import VectorIndex
from subtide.llm.packing import tokenise_and_chunk, pack_sequences
from subtide.llm.pairwise_quality import Ranker, classify
from subtide.llm.quality_rules import NgramModel, evaluate_quality
from subtide.llm.sharding import Sharder
from subtide.llm.url_reputation import UrlRule, evaluate_urls, looks_bad
from subtide.session import checkpointed, new_run_folder

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

N_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50
N_SHARDS = 24
ID_BYTES = 8


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample labelled documents for training the quality models."""
    return sample_training_docs(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise UnusableInput(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token ids."""
    chunks = tokenise_and_chunk(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    )
    return pack_sequences(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a pairwise ranker and flag documents held out from training."""
    scores = classify(
        read(spark, data_dir, "documents"),
        Ranker.from_labels(quality_sample(spark, data_dir)),
    )
    return scores.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        "predicted",
        "strength",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(read(spark, data_dir, "documents"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its token ids and decoded text."""
    tokens = round_trip("text", resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    encoded = read(spark, data_dir, "documents").select(
        "doc_id", tokens.alias("tokens")
    )
    return encoded.select(
        "doc_id",
        size("tokens.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("tokens.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    return evaluate_quality(
        read(spark, data_dir, "documents"),
        NgramModel.fit(quality_sample(spark, data_dir)),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return sequence_layout(read(spark, data_dir, "documents"), tokenizer_dir)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all other documents (leave-one-out)."""
    return StupidBackoff().score(read(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to host reputation from heuristic page labels."""
    pages = read(spark, data_dir, "pages")
    return evaluate_urls(
        pages, pages.select("url", looks_bad("html").alias("is_bad")), URL_RULES
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return VectorIndex.build(embeddings).search(queries, N_NEIGHBOURS)


def shard_assignment(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Assign each document to one of 24 shards balanced by byte size, with its position there as ``slot``.

    Identical texts are co-located unless they would fill over half a shard. The slot map is saved under ``root``.
    """
    records = checkpointed(
        read(spark, data_dir, "documents").select(
            "doc_id",
            (coalesce_zero(octet_length("text")).cast("long") + ID_BYTES).alias("size"),
            coalesce_zero(crc32("text")).alias("text_crc32"),
            xxhash64("text").alias("text_hash"),
        )
    )
    sharder = Sharder(key="doc_id", size="size", group="text_hash")
    slot_map = sharder.plan(records, N_SHARDS)
    slot_map.save(spark, f"{root or new_run_folder(spark)}/slot_map")
    return sharder.number(sharder.assign(records, slot_map), "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the group's smallest document id."""
    return JaccardJoin().groups(read(spark, data_dir, "documents"))
