"""The ``subtide`` command-line interface."""

import argparse
import inspect
import itertools
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from subtide.errors import IncompleteRefreshError, UnusableInput
from subtide.plans.archive import UPDATE_KEYS, archive_history, archive_updates
from subtide.plans.incremental import IncrementalWarehouse
from subtide.plans.refresh import open_refresh, run_refresh
from subtide.plans.report import refresh_report
from subtide.queries.catalog import QUERIES
from subtide.queries.inputs import Inputs
from subtide.session import build_session
from subtide.sources.layers import LAYERS
from subtide.sources.raw import read_raw
from subtide.sources.schemas import EXPORT_COLUMNS
from subtide.sources.tables import KeyedTable
from subtide.streaming.jobs import STREAM_JOBS, StreamConfig
from subtide.streaming.sinks import run_available_now

_QUERY_OPTIONS = ("root", "as_of", "cutoff", "ingested_at", "partners_dir")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("subtide").setLevel(logging.INFO)
    try:
        options.run(options)
    except (AnalysisException, IncompleteRefreshError, UnusableInput) as error:
        raise SystemExit(f"subtide: {error}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="subtide", description="Subscription analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command("refresh", _cmd_refresh)
    for export in EXPORT_COLUMNS:
        refresh.add_argument(
            _to_cli_flag(export),
            required=True,
            metavar="CSV",
            help="a CSV file or folder",
        )
    refresh.add_argument("--root", required=True, help="where the layers are written")
    refresh.add_argument(
        "--ingested-at",
        type=_parse_utc_timestamp,
        help="the run stamp; the current time by default",
    )
    refresh.add_argument(
        "--through", choices=LAYERS, default="gold", help="the last layer to build"
    )
    refresh.add_argument(
        "--resume",
        action="store_true",
        help="keep the layers that a stopped run finished",
    )
    refresh.add_argument(
        "--delimiter", default=",", help="the exports' field separator"
    )

    sql = add_command("sql", _cmd_sql)
    sql.add_argument("root")
    sql.add_argument("statement")

    add_command("list", _cmd_list)

    query = add_command("query", _cmd_query)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "data_dir", help="a folder of raw Parquet tables, or the root of a refresh"
    )
    query.add_argument(
        "--root", help="where the query keeps the tables or models that it stores"
    )
    query.add_argument(
        "--as-of", type=date.fromisoformat, help="the day on which the exports were cut"
    )
    query.add_argument(
        "--cutoff", type=date.fromisoformat, help="the day from which a model predicts"
    )
    query.add_argument("--ingested-at", type=_parse_utc_timestamp, help="the run stamp")
    query.add_argument(
        "--partners-dir", help="the folder with partners.parquet, if data_dir lacks it"
    )

    load = add_command("load", _cmd_load)
    load.add_argument(
        "number",
        type=int,
        help="0 for the full exports, then one more for each set of updates",
    )
    load.add_argument(
        "data_dir",
        help="the folder with those tables as Parquet; for 0 also a refresh's root",
    )
    load.add_argument(
        "--root", required=True, help="where the tables and each load's KPIs are kept"
    )

    archive = add_command("archive", _cmd_archive)
    archive.add_argument(
        "data_dir", help="the folder with the nightly update tables as Parquet"
    )
    archive.add_argument("--root", required=True, help="where the archives are kept")
    archive.add_argument(
        "--ingested-at",
        type=_parse_utc_timestamp,
        help="the stamp; the current time by default",
    )

    table = add_command("table", _cmd_table)
    table.add_argument(
        "path",
        help="for instance <root>/live/mrr_monthly or <root>/current/subscribers",
    )

    for subparser in (sql, query, load, archive, table):
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show otherwise"
        )

    stream = add_command("stream", _cmd_stream)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument("landing", help="the folder in which new files arrive")
    stream.add_argument(
        "--root", required=True, help="where the job keeps its tables and checkpoints"
    )
    stream.add_argument(
        "--format", choices=("csv", "parquet"), default="csv", help="the files' format"
    )
    stream.add_argument(
        "--data-dir",
        help="the raw tables, for jobs that need partners or a starting table",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running at this interval, e.g. '5 minutes'",
    )
    return parser


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parse_utc_timestamp(text: str) -> str:
    """Normalize an ISO-8601 timestamp to UTC. A timestamp without an offset is assumed to be UTC."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
        .astimezone(timezone.utc)
        .isoformat()
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _cmd_refresh(options: argparse.Namespace) -> None:
    """Rebuild the bronze, silver and gold tables from three CSV exports and report the KPIs."""
    refresh = run_refresh(
        build_session(),
        {export: getattr(options, export) for export in EXPORT_COLUMNS},
        options.root,
        options.ingested_at,
        through=options.through,
        resume=options.resume,
        csv_options={"sep": options.delimiter},
    )
    print(refresh_report(refresh))


def _cmd_sql(options: argparse.Namespace) -> None:
    """Run SQL against the ten tables of a completed refresh."""
    spark = build_session()
    open_refresh(spark, options.root)
    _write_or_show(spark.sql(options.statement), options)


def _cmd_list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:<34}{inspect.getdoc(query_fn).splitlines()[0]}")


def _cmd_query(options: argparse.Namespace) -> None:
    """Run a built-in query."""
    query_fn = QUERIES[options.name]
    kwargs = {
        name: getattr(options, name)
        for name in _QUERY_OPTIONS
        if getattr(options, name)
    }
    unsupported_flags = [
        _to_cli_flag(name)
        for name in kwargs
        if name not in inspect.signature(query_fn).parameters
    ]
    if unsupported_flags:
        raise SystemExit(
            f"{options.name} does not take {', '.join(unsupported_flags)}."
        )
    _write_or_show(query_fn(build_session(), options.data_dir, **kwargs), options)


def _cmd_load(options: argparse.Namespace) -> None:
    """Incrementally load nightly updates into the silver and gold tables and list the KPIs of all loads."""
    spark = build_session()
    inputs = Inputs(spark, options.data_dir)
    warehouse = IncrementalWarehouse(spark, options.root)
    if options.number == 0:
        warehouse.start(inputs.dimension, inputs.emails, inputs.payments)
    else:
        warehouse.load(
            options.number, inputs.subscriber_updates, inputs.payment_updates
        )
    _write_or_show(
        warehouse.summaries().orderBy("load_number", ascending=False), options
    )


def _cmd_archive(options: argparse.Namespace) -> None:
    """Add new nightly batches to the append-only audit trail and list its history."""
    spark = build_session()
    updates = {name: read_raw(spark, options.data_dir, name) for name in UPDATE_KEYS}
    archive_updates(spark, updates, options.root, options.ingested_at)
    _write_or_show(
        archive_history(spark, options.root).orderBy("exported_at", ascending=False),
        options,
    )


def _cmd_table(options: argparse.Namespace) -> None:
    """Show or export the current rows of a table maintained by a stream or a merge."""
    _write_or_show(KeyedTable.open(build_session(), options.path).read(), options)


def _cmd_stream(options: argparse.Namespace) -> None:
    """Process new files in a landing directory."""
    spark = build_session()
    config = StreamConfig(
        spark, options.landing, options.root, options.format, options.data_dir
    )
    active_queries = []
    for writer in STREAM_JOBS[options.name](config):
        # Processing the backlog first also creates the table that a downstream query in the same job reads.
        run_available_now(writer)
        if options.every:
            active_queries.append(writer.trigger(processingTime=options.every).start())
    # Poll the queries round-robin so that a failure in any of them terminates the job.
    for query in itertools.cycle(active_queries):
        if query.awaitTermination(timeout=5):
            return
