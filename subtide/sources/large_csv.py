"""Find record boundaries in parallel in large CSV files with multiline fields.

A task that starts mid-file cannot tell whether it is inside a quoted field. Each block is therefore evaluated
for both starting states, and a pass over the blocks resolves the actual state (Ge et al., SIGMOD 2019). This
needs only the positions of lines that can open or close a quote. Line text is shuffled only for multiline
records, and only after verifying that all of them are terminated and within the size limit.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    octet_length,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from subtide.errors import UnusableInput
from subtide.functions.columns import is_true
from subtide.operators.joins import broadcast_if_small, union_by_name
from subtide.session import checkpointed
from subtide.sources.csv_syntax import MAX_RECORD_BYTES, CsvLayout

_BLOCK_KEYS = ["file", "block"]


def assemble_records(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Assemble lines (``file``, ``block``, ``line``, ``text``) into records (``file``, ``is_header``, ``text``).

    Spark's file splits depend on the number of executors, so the lines are checkpointed to keep block offsets
    and line IDs stable across passes.
    """
    lines = checkpointed(lines)
    boundaries = _find_boundary_lines(lines, layout)
    fragments = checkpointed(
        _find_record_fragments(
            boundaries.join(
                broadcast_if_small(_block_start_states(boundaries)), _BLOCK_KEYS
            )
        )
    )
    tagged_lines = lines.join(broadcast_if_small(fragments), "line", "left")
    lines_by_record = tagged_lines.filter(col("record").isNotNull()).groupBy(
        "file", "record"
    )
    record_sizes = lines_by_record.agg(
        (F.sum(octet_length("text") + 1) - 1).alias("bytes")
    )
    _raise_if_malformed(
        record_sizes.filter(col("bytes") > MAX_RECORD_BYTES),
        f"it is longer than {MAX_RECORD_BYTES} bytes",
    )

    sorted_lines = sort_array(collect_list(struct("block", "line", "text")))
    assembled_records = lines_by_record.agg(
        F.max("is_header"), array_join(sorted_lines["text"], "\n")
    ).drop("record")
    single_line_records = tagged_lines.filter(col("record").isNull())
    return single_line_records.select(
        "file", lit(False).alias("is_header"), "text"
    ).union(assembled_records)


def _find_boundary_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each block's first and last line and all lines that can open or close a quote, with quote state."""
    endpoints = lines.groupBy(_BLOCK_KEYS).agg(
        explode(array(F.min("line"), F.max("line"))).alias("line")
    )
    quote_flags = {"opens": layout.opens_quote(), "closes": layout.closes_quote()}
    quote_lines = lines.withColumns(quote_flags).filter("opens OR closes").drop("text")
    boundaries = (
        union_by_name([endpoints, quote_lines])
        .groupBy(*_BLOCK_KEYS, "line")
        .agg(*[is_true(F.max(name)).alias(name) for name in quote_flags])
    )
    return checkpointed(
        _track_quote_state(boundaries, Window.partitionBy(_BLOCK_KEYS).orderBy("line"))
    )


def _track_quote_state(transitions: DataFrame, running_window: WindowSpec) -> DataFrame:
    """Add the state columns used by :func:`_is_inside_quotes`.

    A transition with both ``opens`` and ``closes`` toggles the state; one with only one of them sets it.
    """
    opens, closes = col("opens"), col("closes")
    with_parity = transitions.withColumn(
        "swapped", count_if(opens & closes).over(running_window) % 2 == 1
    )
    base_state = when(opens != closes, opens != col("swapped"))
    return with_parity.withColumn(
        "settled", last(base_state, ignorenulls=True).over(running_window)
    )


def _is_inside_quotes(starts_inside: Column | bool) -> Column:
    """Return whether a quote is open after a transition, given the initial quote state."""
    return coalesce("settled", lit(starts_inside)) != col("swapped")


def _block_start_states(boundaries: DataFrame) -> DataFrame:
    """Determine whether each block ``starts_inside`` a quoted field, treating each block as one transition."""
    block_transitions = boundaries.groupBy(_BLOCK_KEYS).agg(
        max_by(_is_inside_quotes(False), "line").alias("opens"),
        max_by(~_is_inside_quotes(True), "line").alias("closes"),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    blocks = _track_quote_state(block_transitions, file_window).select(
        *_BLOCK_KEYS, _is_inside_quotes(False).alias("ends_inside")
    )
    lag_lead_columns = {
        "starts_inside": lag("ends_inside", 1, False),
        "next": lead("block"),
    }
    blocks = checkpointed(
        blocks.withColumns(
            {name: expr.over(file_window) for name, expr in lag_lead_columns.items()}
        )
    )
    _raise_if_malformed(
        blocks.filter("ends_inside AND next IS NULL"), "a quote is never closed"
    )
    return blocks.select(*_BLOCK_KEYS, "starts_inside")


def _find_record_fragments(boundaries: DataFrame) -> DataFrame:
    """Return each ``line`` of a header or multiline record, with the record's first line ID as ``record``."""
    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("line")
    line = col("line")
    in_quotes_after = col("after")
    in_quotes_before = col("before")
    boundaries = checkpointed(
        boundaries.withColumn("after", _is_inside_quotes(col("starts_inside")))
        .withColumns(
            {
                "before": coalesce(
                    lag(in_quotes_after).over(block_window), "starts_inside"
                ),
                "last_line": coalesce(
                    when(in_quotes_after, lead(line).over(block_window) - 1), line
                ),
                "is_header": (col("block") == 0)
                & (row_number().over(block_window) == 1),
            }
        )
        .withColumn("record", F.max(when(~in_quotes_before, line)).over(block_window))
        .filter(in_quotes_before | in_quotes_after | col("is_header"))
    )
    preceding_blocks_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_record = last(F.max("record"), ignorenulls=True).over(
        preceding_blocks_window
    )
    return boundaries.join(
        boundaries.groupBy(_BLOCK_KEYS).agg(carryover_record.alias("unfinished")),
        _BLOCK_KEYS,
    ).select(
        explode(sequence(line, "last_line")).alias("line"),
        coalesce("record", "unfinished").alias("record"),
        "is_header",
    )


def _raise_if_malformed(malformed_df: DataFrame, reason: str) -> None:
    if file := malformed_df.agg(F.min("file")).first()[0]:
        raise UnusableInput(f"Malformed CSV record in {file}: {reason}.")
