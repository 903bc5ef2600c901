"""Small test corpora. All text, both clean and low-quality, is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from subtide.llm.queries import read
from tests.support import rows_of

_SYLLABLES = "an be cor da el fi gra hu in jo ka lé mi nor os pü qua ri sol ta".split()
_COMMON_WORDS = "the of and to in is".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "id block bucket key count size length rank row score strength measures words label draw offset "
    "sequence_id shard component component_id root list vector passage host site verdict _slice _row"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two\tthree\n",
    "a\u00a0b\u2003c \x1c d\x85e \x00 f",
    "ÉCOLE École école İ ß ΟΔΟΣ e\u0301 \u0301x",
    "日本語のテキスト 😀😀 🇫🇷",
    "it's we'll I'M 12345 <|endoftext|> x\r\n\r\n  y   ",
    "same line\nsame line\n \n \nsame line \nsame line",
    "go go go go go go go go go go go go",
]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def tokenize_lowercase_words(text: str | None) -> list[str]:
    return tokenize_words((text or "").translate(_ASCII_LOWER))


def prose(rng: random.Random, n_words: int) -> str:
    """Generate random sentences from synthetic words and common stop words."""
    words, is_sentence_start = [], True
    for _ in range(n_words):
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else rare_word
        punctuation = rng.choices(["", ",", "."], [16, 1, 2])[0]
        words.append((word.capitalize() if is_sentence_start else word) + punctuation)
        is_sentence_start = punctuation == "."
    return " ".join(words)


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text by applying one of three noise patterns to synthetic prose."""
    words = prose(rng, n_words).split()
    return rng.choice(
        ["!! ".join(words).upper(), " | ".join(words), "### ".join(words)]
    )


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Replace up to ``n_replacements`` words in ``text`` with random tokens."""
    words = text.split()
    for _ in range(n_replacements):
        words[rng.randrange(len(words))] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], ids: Iterable | None = None
) -> DataFrame:
    """Build a documents DataFrame with extra columns to test name collisions. Ids start at 0 unless given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return with_conflicting_columns(
        spark.createDataFrame(
            pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(expr(f"'extra' AS `{name}`") for name in CONFLICTING_COLUMNS)
    )


def labelled_corpus(spark: SparkSession, n_docs: int) -> tuple[DataFrame, DataFrame]:
    """Return documents and their quality labels. Every fifth document is low quality."""
    rng = random.Random(1)
    labels = [int(doc_id % 5 > 0) for doc_id in range(n_docs)]
    texts = [
        (prose if is_high_quality else junk)(rng, rng.randint(30, 150))
        for is_high_quality in labels
    ]
    return make_documents(spark, texts), spark.createDataFrame(
        pa.table({"doc_id": range(n_docs), "quality": labels})
    )


def sample_texts(spark: SparkSession, data_dir: str) -> dict[int, str]:
    return dict(rows_of(read(spark, data_dir, "documents"), "doc_id", "text"))
