"""Recover records that were split by line breaks inside quoted fields.

A load without `multiline` parses each line independently, and so rejects every fragment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.ingest.decode import CORRUPT_LINE, REASON, decode_lines
from ledgerwind.ingest.multiline import UNCLOSED, assemble_multiline_records
from ledgerwind.layouts import Layout
from ledgerwind.payments import select_fields
from ledgerwind.sources.files import LINE
from ledgerwind.sources.landing import for_each_layout

_ID_BITS_PER_CHUNK = 17


def rejoined_records(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Reassemble multiline records and return those whose field count matches the layout.

    `lines_df` needs `source_file` and an ascending `line_id`. The result has the first line's id, `n_lines`,
    the decoded fields, and a ready-to-load `line_text` with each line break replaced by a space.
    """
    records_df = assemble_multiline_records(
        lines_df.withColumn("stretch", F.shiftright("line_id", _ID_BITS_PER_CHUNK)), " "
    )
    multiline_df = records_df.filter("n_lines > 1").drop(UNCLOSED)
    return (
        decode_lines(multiline_df, layout)
        .filter(F.col(CORRUPT_LINE).isNull())
        .drop(CORRUPT_LINE)
    )


def rejoin_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the landed payment records that loads reject because of a line break in a free-text field."""

    def rejoin_for_layout(lines_df: DataFrame, layout: Layout) -> DataFrame:
        rejoined_df = rejoined_records(lines_df, layout)
        return select_fields(
            rejoined_df,
            "source_file",
            "line_id",
            "n_lines",
            "record_id",
            "amount",
            REASON,
            LINE,
        )

    return for_each_layout(spark, data_dir, rejoin_for_layout)
