"""Assemble multiline CSV records in parallel, without reading a whole file in one task.

A line's ending quote state (inside or outside quotes) depends on its starting state. Each line sets,
preserves or toggles that state, and so does any chunk of lines. Each chunk is therefore evaluated for
both starting states, and a pass over one summary row per chunk then resolves the actual one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerwind.sources.files import LINE

UNCLOSED = "unclosed"

_QUOTED_TEXT = '"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}\z'
_CHUNK_KEY = ["source_file", "stretch"]
_QUOTE_START_STATES = ("outside", "inside")


def assemble_multiline_records(
    lines_df: DataFrame, line_break: str = "\n"
) -> DataFrame:
    """Return each record's `source_file`, first `line_id`, `n_lines`, and `line_text` joined by `line_break`.

    Lines in a file are ordered by chunk (the `stretch` column), then `line_id`. A chunk must fit in one task.
    If a file ends inside quotes, the lines of its last record are returned separately and flagged `unclosed`.
    """
    line = F.col(LINE)
    chunk_window = Window.partitionBy(*_CHUNK_KEY).orderBy("line_id")
    has_quote = line.contains('"')
    end_states = {
        "open_from_outside": has_quote & line.rlike(_ENDS_INSIDE_QUOTES),
        "open_from_inside": ~has_quote
        | F.concat(F.lit('"'), line).rlike(_ENDS_INSIDE_QUOTES),
    }
    line_states_df = _accumulate_quote_states(
        lines_df.withColumns(end_states), chunk_window
    )

    is_open = _select_by_start_state("open")
    numbered_df = line_states_df.join(
        _compute_chunk_states(line_states_df), _CHUNK_KEY
    ).withColumns(
        {
            "record_no": F.col("records_before")
            + _exclusive_running_sum((~is_open).cast("int"), chunk_window),
            "is_whole": ~is_open
            & ~F.coalesce(F.lag(is_open).over(chunk_window), "begins_inside"),
        }
    )
    numbered_df = numbered_df.withColumn(UNCLOSED, F.expr("record_no = n_records"))
    is_single_line = F.col("is_whole") | F.col(UNCLOSED)
    single_line_df = numbered_df.filter(is_single_line).select(
        "source_file", "line_id", F.lit(1).alias("n_lines"), LINE, UNCLOSED
    )

    parts = F.sort_array(F.collect_list(F.struct("stretch", "line_id", LINE)))
    multiline_df = numbered_df.filter(~is_single_line).groupBy(
        "source_file", "record_no"
    )
    multiline_df = multiline_df.agg(
        parts[0]["line_id"],
        F.size(parts),
        F.array_join(parts[LINE], line_break),
        F.lit(False),
    )
    return single_line_df.union(multiline_df.drop("record_no"))


def _compute_chunk_states(line_states_df: DataFrame) -> DataFrame:
    """Compute each chunk's `begins_inside` flag, `records_before` offset, and `n_records` (closed records in its file)."""
    summary_df = line_states_df.groupBy(*_CHUNK_KEY).agg(
        *(
            F.max_by(f"open_from_{state}", "line_id").alias(f"open_from_{state}")
            for state in _QUOTE_START_STATES
        ),
        *(
            F.count_if(~F.col(f"open_from_{state}")).alias(f"ends_from_{state}")
            for state in _QUOTE_START_STATES
        ),
    )
    file_window = Window.partitionBy("source_file")
    ordered_window = file_window.orderBy("stretch")
    begins_inside = F.lag("open_from_outside", default=False).over(ordered_window)
    chunk_states_df = _accumulate_quote_states(summary_df, ordered_window).withColumn(
        "begins_inside", begins_inside
    )
    return chunk_states_df.select(
        *_CHUNK_KEY,
        "begins_inside",
        _exclusive_running_sum(_select_by_start_state("ends"), ordered_window).alias(
            "records_before"
        ),
        F.sum(_select_by_start_state("ends")).over(file_window).alias("n_records"),
    )


def _accumulate_quote_states(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Compose the per-row `open_from_outside` and `open_from_inside` transitions into cumulative states."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside = F.col("open_from_outside")
    inside = F.col("open_from_inside")
    flips = F.col("flips")
    last_fixed = F.last(
        F.when(outside == inside, outside.cast("int") + flips), ignorenulls=True
    ).over(running_window)
    counted_df = transitions_df.withColumn(
        "flips", F.count_if(outside & ~inside).over(running_window)
    ).withColumn("fixed", last_fixed)
    end_states = {
        f"open_from_{state}": (F.coalesce("fixed", F.lit(is_inside)) + flips) % 2 == 1
        for is_inside, state in enumerate(_QUOTE_START_STATES)
    }
    return counted_df.withColumns(end_states).drop("flips", "fixed")


def _select_by_start_state(prefix: str) -> Column:
    return F.expr(f"IF(begins_inside, {prefix}_from_inside, {prefix}_from_outside)")


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )
