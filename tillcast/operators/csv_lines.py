"""Reassemble CSV records from lines that were read in parallel.

A record is multiline if its first line ends inside a quoted field and the following lines complete
it with valid quoting. If they do not, the first line becomes a malformed record on its own and
parsing resumes at the next line. An unclosed quote therefore invalidates one line rather than the
rest of the file, and the result does not depend on block boundaries.

Only lines containing quotes are used to detect multiline records, and only the lines of those
records are shuffled, once for all passes over the file. Other lines stay in their input partition.
"""

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    exists,
    explode,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)

from tillcast.frames import with_fixed_partitions
from tillcast.functions.csv_fields import ends_inside_quotes, is_well_quoted
from tillcast.session import materialize

# Maximum number of line numbers to broadcast. Above this limit, the lines are shuffled instead.
MAX_BROADCAST_LINES = 2_000_000


def assemble_records(lines: DataFrame, line_sep: str) -> DataFrame:
    """Assemble lines into ``record_text`` rows, flagging each file's first line as ``is_header``.

    ``lines`` has ``text``, ``file``, ``block`` (the block's starting byte offset) and ``line``, a
    unique number that increments within the block and is stable across passes.
    """
    any_line_opens = bool_or(exists("marks", lambda mark: mark.opens))
    blocks, (line_count, has_open_line) = _materialize_with_metrics(
        _summarize_blocks(lines), count("header"), any_line_opens
    )
    first_blocks = blocks.filter("block = 0")
    line_mapping = first_blocks.select("header", "block", "header", lit(True))
    line_mapping = line_mapping.toDF("line", "block", "record", "is_header")
    if has_open_line:
        line_mapping, (line_count,) = _materialize_with_metrics(
            line_mapping.union(_assign_lines_to_records(blocks)), count("*")
        )
    if line_count <= MAX_BROADCAST_LINES:
        line_mapping = broadcast(line_mapping)
    lines = lines.select("line", "text")
    if has_open_line:
        assembled = _concat_record_lines(lines.join(line_mapping, "line"), line_sep)
    else:
        assembled = first_blocks.select("header_text", lit(True)).toDF(
            "record_text", "is_header"
        )
    return assembled.union(
        lines.join(line_mapping, "line", "left_anti").select("text", lit(False))
    )


def _concat_record_lines(record_lines: DataFrame, line_sep: str) -> DataFrame:
    """Concatenate the lines of each ``record`` in file order."""
    records = (
        record_lines.groupBy("record", "is_header")
        .agg(sort_array(collect_list(struct("block", "line", "text"))).alias("lines"))
        .select(array_join("lines.text", line_sep).alias("record_text"), "is_header")
    )
    # Fixed partitions let every pass reuse the shuffle output instead of rescanning the files.
    return with_fixed_partitions(records)


def _materialize_with_metrics(df: DataFrame, *totals: Column) -> tuple[DataFrame, list]:
    """Materialize ``df`` and collect ``totals`` as observed metrics in the same pass."""
    observation = Observation()
    metrics = [total.alias(f"total_{index}") for index, total in enumerate(totals)]
    materialized = materialize(df.observe(observation, *metrics))
    return materialized, [
        observation.get[f"total_{index}"] for index in range(len(totals))
    ]


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's ``first`` and ``last`` line numbers and its quote-state ``marks``.

    Each non-header line containing a quote gets a mark with three flags. ``opens``: parsed as the
    start of a record, the line ends inside quotes. ``stops``: parsed as a continuation line, it
    does not end inside quotes, so it terminates the record. ``closes``: it terminates the record
    with valid quoting. A file's first block also has the ``header`` line number and
    ``header_text``.
    """
    text = col("text")
    continuation = concat(lit('"'), text)
    mark = struct(
        "line",
        ends_inside_quotes(text).alias("opens"),
        (~ends_inside_quotes(continuation)).alias("stops"),
        is_well_quoted(continuation).alias("closes"),
    )
    marks = sort_array(collect_list(when(text.contains('"'), mark)))
    is_first_block = col("block") == 0
    return (
        lines.groupBy("file", "block")
        .agg(
            F.min("line").alias("first"),
            F.max("line").alias("last"),
            min_by(when(is_first_block, text), "line").alias("header_text"),
            marks.alias("marks"),
        )
        .withColumn("header", when(is_first_block, col("first")))
        .withColumn(
            "marks", F.filter("marks", lambda m: ~m.line.eqNullSafe(col("header")))
        )
    )


def _is_open_after_line(was_open: Column, mark: Column) -> Column:
    """Return whether a record is open after a line. An invalid continuation starts a new record."""
    return when(was_open & mark.closes, False).otherwise(
        was_open & ~mark.stops | mark.opens
    )


def _is_open_after_segment(
    if_closed: Column, if_open: Column, order: WindowSpec
) -> Column:
    """Return whether a record is open after each segment, given its end state per start state."""
    # A segment either preserves the state, toggles it, or resets it to a fixed value.
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_toggled = count_if(if_closed & ~if_open).over(running_window) % 2 == 1
    last_reset = last(when(if_closed == if_open, if_open != is_toggled), True).over(
        running_window
    )
    return coalesce(last_reset, lit(False)) != is_toggled


def _next_non_null(value: Column, partition_cols: list[str], order: str) -> Column:
    """Return the first non-null ``value`` after the current row."""
    desc_window = Window.partitionBy(*partition_cols).orderBy(desc(order))
    return last(value, True).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _assign_lines_to_records(blocks: DataFrame) -> DataFrame:
    """Map each ``line`` of a multiline record to a ``record`` ID, the record's last line number."""
    # The file-level windows process one summary row per block, without the marks array.
    file_window = Window.partitionBy("file").orderBy("block")
    summaries = blocks.select(
        "file",
        "block",
        aggregate("marks", lit(False), _is_open_after_line).alias("if_closed"),
        aggregate("marks", lit(True), _is_open_after_line).alias("if_open"),
        get(F.filter("marks", lambda mark: mark.stops), 0).alias("first_stop"),
    )
    block_context = summaries.withColumn(
        "ends_open",
        _is_open_after_segment(col("if_closed"), col("if_open"), file_window),
    ).select(
        "file",
        "block",
        lag("ends_open", default=False).over(file_window).alias("starts_open"),
        _next_non_null(col("first_stop"), ["file"], "block").alias("later_stop"),
    )

    # A sentinel mark before the block's first line carries over any record left open earlier.
    sentinel = struct(
        (col("first") - 1).alias("line"),
        col("starts_open").alias("opens"),
        lit(True).alias("stops"),
        lit(False).alias("closes"),
    )
    mark = col("mark")
    block_window = Window.partitionBy("file", "block").orderBy("line")
    marks = (
        blocks.join(block_context, ["file", "block"])
        .withColumn("mark", explode(array_prepend("marks", sentinel)))
        .withColumn("line", mark.line)
        .drop("marks")
    )
    end_states = [
        _is_open_after_line(lit(was_open), mark) for was_open in (False, True)
    ]
    next_stop = _next_non_null(when(mark.stops, mark), ["file", "block"], "line")
    line_states = marks.withColumns(
        {
            "is_open": _is_open_after_segment(*end_states, block_window),
            "next_line": lead("line").over(block_window),
            "stop": coalesce(next_stop, "later_stop"),
        }
    )
    next_line = col("next_line")
    last_line = col("stop.line")
    start = greatest("line", "first")
    end = coalesce(next_line - (next_line != last_line).cast("int"), "last")
    return line_states.filter(
        col("is_open") & col("stop.closes") & (start <= end)
    ).select(
        explode(sequence(start, end)).alias("line"),
        "block",
        last_line.alias("record"),
        lit(False).alias("is_header"),
    )
