"""CSV record grammar and parallel reassembly of multi-line records across file splits.

A record continues while a quoted field is open. If that field never closes, or has text after its
closing quote, only the record's first line is malformed and parsing resumes at the next line.

Whether a line continues a record depends on all preceding lines, but each line can only keep, set
or flip that one state bit. Each file split is therefore summarised independently, the summaries are
combined with a prefix scan, and each line's state is derived from its split's initial state and the
preceding lines in that split.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shiplag.functions.numbers import zero_if_null
from shiplag.sources.storage import materialize

# A field is either fully quoted, with inner quotes doubled, or does not start with a quote.
# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'
REMAINING_FIELDS_PATTERN = rf"(?:,{FIELD_PATTERN})*+\z"
UNCLOSED_QUOTE_PATTERN = rf'(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'

SPLIT_KEYS = ("file", "split")


def join_quoted_lines(
    lines: DataFrame, separator: str, optional_return: bool
) -> DataFrame:
    """Merge lines into records, adding each record's ``first_line`` in its file and ``line_count``.

    Every input line maps to exactly one output row. Lines with invalid bytes are never merged.

    Args:
        lines: A text scan with ``file``, ``split`` (byte offset), ``line_text`` and ``is_valid``.
            Any other columns must be constant within a file.
        separator: The line separator used to read the files.
        optional_return: Whether to strip a record's trailing CR as part of the line ending.
    """

    def strip_line_ending(text: Column) -> Column:
        should_strip = F.lit(optional_return) & text.endswith("\r")
        return F.when(should_strip, F.left(text, F.length(text) - 1)).otherwise(text)

    text = strip_line_ending(F.col("line_text"))
    is_valid = F.col("is_valid")
    leaves_quote_open = text.rlike(
        rf'^{QUOTED_TEXT_PATTERN}(?:\z|",{UNCLOSED_QUOTE_PATTERN})'
    )
    line_metadata = {
        "position": F.monotonically_increasing_id(),
        # Parsed as the first line of a record, the line leaves a quoted field open.
        "opens": is_valid & text.rlike(f"^{UNCLOSED_QUOTE_PATTERN}"),
        # Parsed from inside quotes, it leaves a quoted field open or ends a well-formed record.
        "passes": is_valid & leaves_quote_open,
        "closes": is_valid
        & text.rlike(f'^{QUOTED_TEXT_PATTERN}"{REMAINING_FIELDS_PATTERN}'),
    }
    classified = materialize(lines.withColumns(line_metadata), "lines")
    numbered = classified.join(_summarise_splits(classified), list(SPLIT_KEYS))
    numbered = numbered.withColumn("line", F.col("position") + F.col("shift"))
    with_record_ends = numbered.join(
        materialize(_find_record_ends(numbered), "spanning"), "position", "left"
    )

    passthrough_cols = [
        name for name in lines.columns if name not in ("split", "line_text")
    ]
    single_line_records = with_record_ends.where(F.col("last_line").isNull()).select(
        *passthrough_cols,
        "line_text",
        F.col("line").alias("first_line"),
        F.lit(1).cast("bigint").alias("line_count"),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "line_text")))[
        "line_text"
    ]
    multi_line_records = (
        with_record_ends.where(F.col("last_line").isNotNull())
        .groupBy(*passthrough_cols, "last_line")
        .agg(F.array_join(sorted_lines, separator), F.min("line"), F.count("*"))
        .drop("last_line")
    )
    return single_line_records.union(multi_line_records).withColumn("line_text", text)


def _summarise_splits(lines: DataFrame) -> DataFrame:
    """Return each split's position-to-line-number ``shift`` and the first terminator after it."""
    splits = lines.groupBy(*SPLIT_KEYS).agg(
        F.count("*").alias("size"),
        F.min("position").alias("start"),
        F.min(_record_terminator("position")).alias("stop"),
    )
    lines_before = zero_if_null(
        F.sum("size").over(_preceding_rows_window(["file"], "split"))
    )
    splits = splits.withColumn("shift", lines_before + 1 - F.col("start"))
    terminator = F.col("stop").withField("line", F.col("stop.line") + F.col("shift"))
    next_terminator = F.last(terminator, ignorenulls=True).over(
        _preceding_rows_window(["file"], F.desc("split"))
    )
    return materialize(
        splits.select(*SPLIT_KEYS, "shift", next_terminator.alias("later_stop")),
        "splits",
    )


def _find_record_ends(lines: DataFrame) -> DataFrame:
    """Map the ``position`` of each line in a multi-line record to that record's ``last_line``."""
    next_terminator = F.last(_record_terminator("line"), ignorenulls=True).over(
        _preceding_rows_window(SPLIT_KEYS, F.desc("line"))
    )
    can_start_record = F.col("opens") & F.col("next_stop.closes").eqNullSafe(True)
    flip_count = (can_start_record & ~F.col("passes")).cast("int")
    assigned_state = F.when(
        can_start_record == F.col("passes"), can_start_record.cast("int")
    )
    transitions = _with_state_transitions(
        lines.withColumn("next_stop", F.coalesce(next_terminator, "later_stop")),
        flip_count,
        assigned_state,
        _preceding_rows_window(SPLIT_KEYS, "line"),
    )

    total_flips = F.sum(flip_count)
    last_anchor = F.max_by("anchor", F.when(F.col("anchor").isNotNull(), F.col("line")))
    splits = transitions.groupBy(*SPLIT_KEYS).agg(
        total_flips.alias("flips"), (last_anchor + total_flips).alias("sets")
    )
    splits = _with_state_transitions(
        splits, F.col("flips"), F.col("sets"), _preceding_rows_window(["file"], "split")
    )
    initial_states = splits.select(
        *SPLIT_KEYS, _state_before_row(F.lit(0)).alias("entry")
    )

    is_continuation = _state_before_row(F.col("entry")) == 1
    is_last_line = is_continuation & ~F.col("passes")
    last_line = F.when(is_last_line, F.col("line")).otherwise(F.col("next_stop.line"))
    multi_line_df = transitions.join(initial_states, list(SPLIT_KEYS)).where(
        is_continuation | can_start_record
    )
    return multi_line_df.select("position", last_line.alias("last_line"))


def _record_terminator(line_col: str) -> Column:
    """Return ``(line, closes)`` if the line would close or invalidate an open record, else null."""
    return F.when(~F.col("passes"), F.struct(F.col(line_col).alias("line"), "closes"))


def _with_state_transitions(
    df: DataFrame,
    flip_count: Column,
    assigned_state: Column,
    preceding_window: WindowSpec,
) -> DataFrame:
    """Add the columns ``_state_before_row`` needs, from each row's flip count or assigned state."""
    return (
        df.withColumn(
            "flips_before", zero_if_null(F.sum(flip_count).over(preceding_window))
        )
        .withColumn("anchor", assigned_state - flip_count - F.col("flips_before"))
        .withColumn(
            "anchor_before", F.last("anchor", ignorenulls=True).over(preceding_window)
        )
    )


def _state_before_row(initial_state: Column) -> Column:
    """Return the state bit before a row: its last assigned or initial value, with later flips."""
    return F.pmod(F.coalesce("anchor_before", initial_state) + F.col("flips_before"), 2)


def _preceding_rows_window(
    partition_cols: tuple[str, ...] | list[str], order_by: Column | str
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
