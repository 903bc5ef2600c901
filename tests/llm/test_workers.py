import random
from array import array
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import lit, repeat
from tokenizers import Tokenizer

from subtide.llm import packing
from subtide.llm.queries import PACKING_TOKENIZER_FILE, resolve_tokenizer_path
from subtide.llm.workers import BATCH_BYTES, ARROW_BATCH_BYTES_CONF, prepare_workers
from tests.llm.corpus import EDGE_CASE_TEXTS, prose


def test_arrow_batches_respect_byte_limit_without_dropping_rows(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    prepare_workers()
    texts = spark.range(0, 20, 1, 1).select(repeat(lit("x"), 2**20))
    batch_sizes = [
        row.rows for row in texts.mapInArrow(count_batch_rows, "rows long").collect()
    ]
    assert sum(batch_sizes) == 20 and max(batch_sizes) * 2**20 <= BATCH_BYTES


def test_prepare_workers_preserves_configured_batch_size(spark):
    spark.conf.set(ARROW_BATCH_BYTES_CONF, "32m")
    try:
        prepare_workers()
        assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == "32m"
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_CONF)


def test_encoder_cache_is_bounded_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(packing, "MAX_REMEMBERED", 300)
    monkeypatch.setattr(packing, "_MAX_CHUNKS", 3)
    rng = random.Random(0)
    tokenizer_json = Path(resolve_tokenizer_path(PACKING_TOKENIZER_FILE)).read_text(
        encoding="utf-8"
    )
    encoder = packing._Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "long" * 30,
        *(prose(rng, 60) for _ in range(40)),
    ] * 2:
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text, ""])) == [array("I", ids).tobytes(), b""]
        assert len(encoder.known) <= 300
