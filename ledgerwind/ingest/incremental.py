"""Load new CSV files incrementally, so that scheduled or repeated runs never duplicate rows.

Each config entry runs as a streaming query over its input directory, with a checkpoint that tracks
the processed files. An entry writes to `<output_path>/<name>`, with one subdirectory per
micro-batch. Files must be fully written when they appear in the input directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.ingest.config import LoadConfig, WriteMode, OnError
from ledgerwind.ingest.configured import (
    decode_load_lines,
    write_decoded_lines,
    stored_schema,
)
from ledgerwind.ingest.decode import filter_record_lines
from ledgerwind.layouts import LAYOUTS
from ledgerwind.operators.reshape import union_aligned
from ledgerwind.payments import PROGRAM_YEAR, select_fields
from ledgerwind.sources import storage
from ledgerwind.sources.files import stream_lines
from ledgerwind.sources.landing import LINE_END, read_landed, restore_by_layout
from ledgerwind.streaming.runner import (
    BATCH_COLUMN,
    DEFAULT_TRIGGER_INTERVAL,
    start_foreach_batch,
    await_queries,
)
from ledgerwind.workspace import create_temp_folder, scratch_folder


def start_incremental_loads(
    spark: SparkSession,
    loads: Sequence[LoadConfig],
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> list[StreamingQuery]:
    """Start one streaming query per load to append the records and rejects of each new file exactly once."""
    if unsupported := [
        load.name
        for load in loads
        if load.mode is not WriteMode.APPEND or load.multiline
    ]:
        raise ValueError(
            f"only entries that append single lines can follow new files, not {unsupported}"
        )
    return [
        _start_load_stream(spark, load, f"{checkpoint}/{load.name}", interval)
        for load in loads
    ]


def read_incremental_loads(
    spark: SparkSession, loads: Sequence[LoadConfig]
) -> DataFrame:
    """Read the rows committed by `start_incremental_loads` into one DataFrame with the columns of all layouts."""
    loaded_dfs = (
        spark.read.schema(stored_schema([load])).parquet(_get_load_output_path(load))
        for load in loads
    )
    return union_aligned(loaded_dfs).drop(BATCH_COLUMN)


def _start_load_stream(
    spark: SparkSession, load: LoadConfig, checkpoint: str, interval: str | None
) -> StreamingQuery:
    output_path = _get_load_output_path(load)
    rejects_path = f"{load.rejects_path}/{load.name}"

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        """Write a micro-batch idempotently. Records are committed last, so their directory marks it complete."""
        if storage.exists(spark, f"{output_path}/{batch_name}"):
            return
        with storage.draft_folder(spark, output_path) as staging_dir:
            write_decoded_lines(
                decode_load_lines(load, batch_df),
                load,
                staging_dir,
                f"{rejects_path}/{batch_name}",
                replace_rejects=True,
            )
            storage.move(spark, staging_dir, f"{output_path}/{batch_name}")

    storage.make_folder(spark, output_path)
    lines_df = filter_record_lines(
        stream_lines(spark, load.input_path, load.line_end),
        load.layout,
        load.has_headers,
    )
    return start_foreach_batch(lines_df, write_batch, checkpoint, interval)


def _get_load_output_path(load: LoadConfig) -> str:
    return f"{load.output_path}/{load.name}"


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the general payment files incrementally, processing each file exactly once."""
    output_dir = create_temp_folder(spark, "ingest")
    layouts = LAYOUTS["general"]
    settings = {
        "by_year": True,
        "on_error": OnError.REJECT,
        "rejects_path": f"{output_dir}/rejects",
        "line_end": LINE_END,
    }
    with scratch_folder(spark, "delivery") as staging_dir:
        input_paths = restore_by_layout(
            read_landed(spark, data_dir, "general"), staging_dir, layouts
        )
        loads = [
            LoadConfig(
                name, input_paths[name], f"{output_dir}/general", layout, **settings
            )
            for name, layout in layouts.items()
        ]
        await_queries(
            *start_incremental_loads(
                spark, loads, f"{output_dir}/checkpoint", interval=None
            )
        )
    string_columns = (
        "payer",
        "specialty",
        "contextual_information",
        "product_indicator",
        "related_product_indicator",
    )
    return select_fields(
        read_incremental_loads(spark, loads),
        "record_id",
        PROGRAM_YEAR,
        "amount",
        "paid_on",
        *string_columns,
    )
