"""Helpers for running NumPy and Arrow code on executors in size-bounded slices."""

import shutil
import threading
import weakref
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import subtide
from subtide.functions.columns import ColumnOrName, as_column

# Intermediate arrays use tens of bytes per byte of text, so this limit bounds worker memory.
SLICE_BYTES = 1 << 19

# A task holds several off-heap copies of its batch, and text batches default to tens of megabytes.
BATCH_BYTES = 6 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts = weakref.WeakSet()
_worker_setup_lock = threading.Lock()


def prepare_workers() -> None:
    """Make this library importable by the executors' Python workers, whether or not it is installed there.

    Also set the Arrow batch size limit to ``BATCH_BYTES`` unless the session already has one.
    """
    spark = SparkSession.active()
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(subtide.__file__).parent
    with _worker_setup_lock:
        if package_dir.is_dir() and sc not in _prepared_contexts:
            # Spark distributes the archive to every executor, including those added later.
            archive_base = Path(
                SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-workers"
            )
            sc.addPyFile(
                shutil.make_archive(
                    str(archive_base), "zip", package_dir.parent, package_dir.name
                )
            )
            _prepared_contexts.add(sc)


def sanitise_text(text: ColumnOrName) -> Column:
    """Normalise text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over contiguous row slices of about ``max_bytes`` each. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: ColumnOrName, return_type: str
) -> Column:
    """Apply ``func`` to a text column in an Arrow UDF, passing one slice of complete texts at a time."""
    prepare_workers()

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return process_batch(sanitise_text(text))
