"""Run a corpus query: ``python -m subtide.llm NAME DATA_DIR OUTPUT``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from subtide.errors import UnusableInput
from subtide.llm import queries
from subtide.session import build_session

QUERIES = (
    queries.quality_scores,
    queries.quality_verdicts,
    queries.backoff_scores,
    queries.licence_scan,
    queries.url_verdicts,
    queries.near_duplicate_groups,
    queries.nearest_neighbours,
    queries.token_round_trip,
    queries.packed_sequences,
    queries.shard_assignment,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m subtide.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder with the corpus tables as <table>.parquet"
        )
        subparser.add_argument("output", help="a new Parquet folder for the result")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("subtide").setLevel(logging.INFO)
    try:
        options.query(build_session(), options.data_dir).write.parquet(options.output)
    except (AnalysisException, UnusableInput) as error:
        raise SystemExit(f"subtide.llm: {error}") from None


if __name__ == "__main__":
    main()
