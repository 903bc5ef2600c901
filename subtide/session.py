"""Spark session setup, shared scratch storage and concurrent job submission."""

import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from subtide.errors import UnusableInput

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A task can sort or group this many rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 500_000
# Roughly ROWS_PER_TASK in compressed bytes, the unit Spark uses to coalesce shuffle partitions.
SHUFFLED_BYTES_PER_TASK = 16 * 2**20

SPLITS_PER_CORE = 4
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# These affect speed, memory and disk use only; results are the same in any session.
SESSION_SETTINGS = {
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session, so generated code can be compiled once and shared.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Exports compress so well that a few megabytes are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Checkpoints are temporary, so Spark can clean them up once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams accept arbitrarily late data, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session tuned for these jobs. Master, memory and partition counts come from ``spark-submit``."""
    builder = SparkSession.builder.appName("subtide")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_session(tables: Mapping[str, DataFrame]) -> SparkSession:
    """Return the session that the given tables belong to."""
    return next(iter(tables.values())).sparkSession


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory, which is accessible to all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a temporary directory,
    because everything runs on one machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise UnusableInput(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="subtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path for a run under the shared scratch directory."""
    folder = f"{shared_folder(spark)}/subtide-{uuid.uuid4().hex}"
    log.info("Storing results under %s", folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared scratch directory, so plans that reuse it do not recompute it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def tasks_for(table: DataFrame) -> int:
    """Return the number of tasks to use when shuffling the table. Triggers a count.

    With the session's fixed partition count, per-task memory grows with the table: Spark coalesces small
    partitions, but never splits those of an aggregation or a window.
    """
    return max(
        math.ceil(table.count() / ROWS_PER_TASK),
        table.sparkSession.sparkContext.defaultParallelism,
    )


def is_wide_shuffle(spark: SparkSession, num_tasks: int) -> bool:
    """Return whether ``num_tasks`` exceeds the bypass merge threshold, so map tasks buffer rows in memory."""
    return num_tasks > int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily read files in several splits per core, unless the session already sets a minimum.

    Spark targets one split per core but bin-packs whole files, which often produces one or two extra splits.
    The other cores then sit idle for a second wave of tasks. Intended for jobs with little or no shuffle.
    """
    with _temporary_conf_default(
        spark,
        _MIN_PARTITIONS_SETTING,
        SPLITS_PER_CORE * spark.sparkContext.defaultParallelism,
    ):
        yield


@contextmanager
def sized_for(*tables: DataFrame) -> Iterator[None]:
    """Temporarily size scan and shuffle parallelism for the largest table, using :func:`tasks_for`.

    Spark splits files by compressed size, which gives one task many millions of an export's rows, and a map task
    of a wide shuffle buffers all its rows in memory. Existing session settings are not overridden.
    """
    spark = tables[0].sparkSession
    num_tasks = max(map(tasks_for, tables))
    if num_tasks <= spark.sparkContext.defaultParallelism:
        yield
        return
    shuffle_partitions = max(
        num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with (
        _temporary_conf_default(spark, _MIN_PARTITIONS_SETTING, num_tasks),
        _temporary_conf_default(spark, _INITIAL_PARTITIONS_SETTING, shuffle_partitions),
        _temporary_conf_default(spark, _ADVISORY_SIZE_SETTING, SHUFFLED_BYTES_PER_TASK),
    ):
        yield


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: int
) -> Iterator[None]:
    if spark.conf.get(setting, None):
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def run_concurrently(
    spark: SparkSession, job: Callable[[str, Item], Result], items: Mapping[str, Item]
) -> dict[str, Result]:
    """Run ``job(name, item)`` concurrently for all items, so that straggler tasks do not leave cores idle.

    Jobs inherit the caller's job group and tags. If one fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name, item)
            for name, item in items.items()
        }
    return {name: future.result() for name, future in futures.items()}
