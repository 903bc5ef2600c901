"""Build packed training sequences from raw documents: two quality filters, deduplication and packing.

Both quality models are trained on the labelled rows of the full ``documents`` table, because very few negative
examples remain after the first filter. Each stage is then applied to the full output of the previous stage.

All stages process texts of any length without truncation and return an empty DataFrame for empty input. The
first three only filter rows, preserving nulls and any extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from subtide.llm.jaccard import JaccardJoin
from subtide.llm.pairwise_quality import Ranker, filter_by_quality_score
from subtide.llm.quality_rules import NgramModel, filter_by_quality_rules
from subtide.llm.queries import quality_sample, read, sequence_layout
from subtide.session import build_session, new_run_folder


def drop_low_ranked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents accepted by the pairwise quality classifier.

    Null text is scored as an empty string, and identical texts always get the same result.
    """
    return filter_by_quality_score(
        docs, Ranker.from_labels(quality_sample(spark, sf_dir))
    )


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules. Null and empty texts are dropped."""
    return filter_by_quality_rules(docs, NgramModel.fit(quality_sample(spark, sf_dir)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id in each group.

    Rows with a null id or no words are never treated as duplicates and are always kept.
    """
    return JaccardJoin().keep_one_of_each_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in the training sequences. Null text is treated as empty."""
    return sequence_layout(docs)


FILTER_STAGES = [
    ("quality_classifier", drop_low_ranked),
    ("quality_rules", drop_rule_breakers),
    ("near_duplicates", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written under ``root`` and read by the next."""
    root = root or new_run_folder(spark)
    docs = read(spark, sf_dir, "documents")
    for name, stage in FILTER_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}.parquet")
        docs = read(spark, root, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("root", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.root)
