"""Load CSV files with a declared layout into typed Parquet datasets."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.text import quoted
from ledgerwind.ingest.config import (
    LoadConfig,
    WriteMode,
    OnError,
    describe_layout,
    read_config,
)
from ledgerwind.ingest.decode import (
    CORRUPT_LINE,
    REASON,
    is_empty_or_header,
    decode_lines,
)
from ledgerwind.ingest.multiline import UNCLOSED, assemble_multiline_records
from ledgerwind.layouts import LAYOUTS, FieldType, Layout, merged_schema
from ledgerwind.operators.reshape import union_aligned
from ledgerwind.payments import PROGRAM_YEAR, select_fields
from ledgerwind.plans.funding import combined_funding
from ledgerwind.session import job_defaults
from ledgerwind.sources import storage
from ledgerwind.sources.datasets import conform_schema
from ledgerwind.sources.files import LINE, read_lines, read_ordered_lines
from ledgerwind.sources.landing import LINE_END, read_landed, restore_by_layout
from ledgerwind.sources.sinks import overwrite_json, write_parquet
from ledgerwind.workspace import create_temp_folder, scratch_folder

FILES_PER_LOAD = 4
REJECT_COLUMNS = ("source_file", LINE, REASON)

# Integer fields of general payments that the built-in layouts leave as strings.
EXTRA_INTEGER_FIELDS = {
    "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_ID": FieldType.LONG,
    "Number_of_Payments_Included_in_Total_Amount": FieldType.INT,
}

# AQE would otherwise prune stages that produce no rows, losing their observed metrics.
_PRESERVE_OBSERVATIONS_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
}

_REJECTED = "is_rejected"
_TYPED_COLUMNS = ("record_id", PROGRAM_YEAR, "amount", "paid_on")
_PRODUCT_INDICATORS = ("product_indicator", "related_product_indicator")


@dataclass(frozen=True)
class LineCounts:
    """Counts of skipped, invalid and valid lines, which sum to the number of lines read.

    If executor loss makes a load with `max_files` reread lines, they are counted again but written only once.
    """

    skipped: int
    bad: int
    good: int


def run_config(spark: SparkSession, config_path: str) -> dict[str, LineCounts]:
    """Run every entry of a JSON configuration."""
    return run_loads(spark, read_config(spark, config_path))


def run_loads(
    spark: SparkSession, loads: Sequence[LoadConfig]
) -> dict[str, LineCounts]:
    """Run loads sequentially within each target dataset and concurrently across datasets.

    A load with `max_files` has few tasks in its final stage, so running it alone would underutilize the cluster.
    """
    by_dataset: dict[str, list[LoadConfig]] = {}
    for load in loads:
        by_dataset.setdefault(
            storage.get_glob_base_path(spark, load.output_path), []
        ).append(load)

    def run_sequentially(group: list[LoadConfig]) -> dict[str, LineCounts]:
        return {load.name: run_load(spark, load) for load in group}

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_sequentially), group)
            for group in by_dataset.values()
        ]
        return {
            name: counts
            for future in futures
            for name, counts in future.result().items()
        }


def run_load(
    spark: SparkSession, load: LoadConfig, only: Column | None = None
) -> LineCounts:
    """Decode one directory of CSV files and write its records, optionally filtered by the predicate `only`.

    Lines are parsed once and counted during the write. With `OnError.FAIL`, an invalid line aborts
    the load without adding any rows.
    """
    if load.multiline:
        lines_df = assemble_multiline_records(
            read_ordered_lines(
                spark, load.input_path, load.line_end, load.folders_are_files
            )
        )
        is_unclosed = F.col(UNCLOSED)
    else:
        lines_df = read_lines(spark, load.input_path, line_end=load.line_end)
        is_unclosed = F.lit(False)
    decoded_df = decode_load_lines(load, lines_df).withColumn(
        REASON, F.when(is_unclosed, UNCLOSED).otherwise(F.col(REASON))
    )
    is_skipped = is_empty_or_header(load.layout, load.has_headers) & ~is_unclosed
    is_invalid = ~is_skipped & F.col(REASON).isNotNull()

    observation = Observation()
    conditions = {
        "skipped": is_skipped,
        "bad": is_invalid,
        "good": ~is_skipped & ~is_invalid,
    }
    observed_df = decoded_df.observe(
        observation,
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    row_filter = (
        F.lit(True)
        if only is None
        else only | (is_invalid & F.lit(load.on_error is not OnError.NULL))
    )
    rejects_path = f"{load.rejects_path}/entry={load.name}"
    with job_defaults(spark, _PRESERVE_OBSERVATIONS_CONF):
        write_decoded_lines(
            observed_df.filter(~is_skipped & row_filter),
            load,
            load.output_path,
            rejects_path,
            load.mode is not WriteMode.APPEND,
        )
    return LineCounts(**observation.get)


def decode_load_lines(load: LoadConfig, lines_df: DataFrame) -> DataFrame:
    return decode_lines(
        lines_df, load.layout, load.dates, load.empty_as, load.signed_integers
    )


def write_decoded_lines(
    decoded_df: DataFrame,
    load: LoadConfig,
    dataset: str,
    rejects_path: str,
    replace_rejects: bool,
) -> None:
    """Write decoded records to `dataset`, handling invalid lines according to `load.on_error`.

    To separate rejects in a single pass, they are serialized into a string column and staged with the valid
    records. They are written to `rejects_path` before any record is committed, so a crash cannot lose them.
    """
    spark = decoded_df.sparkSession
    is_append = load.mode is WriteMode.APPEND
    write_options = {"partition_by": load.partition_by, "max_files": load.max_files}
    mode = "append" if is_append else "overwrite_partitions"
    if load.on_error is not OnError.REJECT:
        write_parquet(
            _rename_output_columns(_apply_error_policy(decoded_df, load), load),
            dataset,
            mode=mode,
            **write_options,
        )
        return

    string_columns = [
        name
        for name in load.layout.columns
        if name not in (*load.layout.typed_columns, PROGRAM_YEAR)
    ]
    payload_column = string_columns[0] if string_columns else LINE
    output_df = _rename_output_columns(
        _with_serialized_rejects(decoded_df, load, payload_column), load
    )
    with storage.draft_folder(spark, dataset) as staging_dir:
        write_parquet(
            output_df,
            staging_dir,
            partition_by=[_REJECTED, *load.partition_by],
            max_files=load.max_files,
        )
        staged_df = spark.read.schema(output_df.schema).parquet(staging_dir)
        reject_fields = F.json_tuple(
            quoted(load.stored_as(payload_column)), *REJECT_COLUMNS
        ).alias(*REJECT_COLUMNS)
        rejects_df = staged_df.filter(_REJECTED).select(reject_fields)
        write_parquet(
            rejects_df, rejects_path, mode="overwrite" if replace_rejects else "append"
        )
        if not (is_append and string_columns):
            write_parquet(
                staged_df.filter(~F.col(_REJECTED)).drop(_REJECTED, LINE),
                dataset,
                mode=mode,
                **write_options,
            )
        elif storage.exists(spark, f"{staging_dir}/{_REJECTED}=false"):
            storage.move(spark, f"{staging_dir}/{_REJECTED}=false", dataset)


def _with_serialized_rejects(
    decoded_df: DataFrame, load: LoadConfig, payload_column: str
) -> DataFrame:
    """Select the output columns and `is_rejected`, serializing invalid lines as JSON in `payload_column`.

    When partitioning by year, invalid lines get a null year.
    """
    is_invalid = F.col(REASON).isNotNull()
    payload = F.when(is_invalid, F.to_json(F.struct(*REJECT_COLUMNS))).otherwise(
        F.col(payload_column)
    )
    year_override = (
        {PROGRAM_YEAR: F.when(~is_invalid, F.col(PROGRAM_YEAR))} if load.by_year else {}
    )
    columns = dict.fromkeys([*load.layout.columns, payload_column, _REJECTED])
    return decoded_df.withColumns(
        {payload_column: payload, _REJECTED: is_invalid, **year_override}
    ).selectExpr(*map(quoted, columns))


def _apply_error_policy(decoded_df: DataFrame, load: LoadConfig) -> DataFrame:
    """Select the output columns, either failing on invalid lines or storing nulls, as set by `load.on_error`."""
    columns = [quoted(name) for name in load.layout.columns]
    if load.on_error is OnError.FAIL:
        message = F.format_string(
            "bad line (%s) in %s: %s", REASON, "source_file", LINE
        )
        return decoded_df.filter(
            F.assert_true(F.col(REASON).isNull(), message).isNull()
        ).selectExpr(*columns)
    is_corrupt = F.col(CORRUPT_LINE).isNotNull() | (F.col(REASON) == UNCLOSED)
    null_if_corrupt = (
        f"IF({CORRUPT_LINE} IS NULL, {name}, NULL) AS {name}" for name in columns
    )
    return decoded_df.withColumn(
        CORRUPT_LINE, F.when(is_corrupt, F.col(LINE))
    ).selectExpr(*null_if_corrupt, CORRUPT_LINE)


def _rename_output_columns(df: DataFrame, load: LoadConfig) -> DataFrame:
    return df.withColumnsRenamed(load.layout.header_names) if load.header_names else df


def stored_schema(loads: Sequence[LoadConfig]) -> str:
    """Return the merged DDL schema of a dataset written by all of `loads`."""
    layouts = [load.layout for load in loads]
    if any(load.on_error is OnError.NULL for load in loads):
        layouts.append(Layout((CORRUPT_LINE,)))
    return merged_schema(layouts, all(load.header_names for load in loads))


def read_loaded(spark: SparkSession, config_path: str) -> DataFrame:
    """Read a configuration's output datasets into one DataFrame with the columns of all their layouts."""
    by_dataset: dict[str, list[LoadConfig]] = {}
    for load in read_config(spark, config_path):
        by_dataset.setdefault(load.output_path, []).append(load)
    return union_aligned(
        spark.read.schema(stored_schema(loads)).parquet(path)
        for path, loads in by_dataset.items()
    )


def load_and_combine(
    spark: SparkSession, general_config: str, research_config: str, output_path: str
) -> DataFrame:
    """Run both configurations, then overwrite `output_path` with the combined funding of the loaded datasets."""
    loads = [*read_config(spark, general_config), *read_config(spark, research_config)]
    storage.ensure_no_overlap(
        spark,
        [path for load in loads for path in (load.input_path, load.output_path)],
        output_path,
    )
    run_loads(spark, loads)
    general_df, research_df = (
        conform_schema(read_loaded(spark, config))
        for config in (general_config, research_config)
    )
    return overwrite_json(combined_funding(general_df, research_df), output_path)


@contextmanager
def _stage_landing_config(
    spark: SparkSession, data_dir: str, dataset: str, entries: Mapping[str, dict]
) -> Iterator[str]:
    """Stage a dataset's landing lines as CSV files and yield the path of a config with one entry per layout."""
    with scratch_folder(spark, "delivery") as staging_dir:
        input_paths = restore_by_layout(
            read_landed(spark, data_dir, dataset), f"{staging_dir}/csv", entries
        )
        config = {
            f"{dataset}_{version}": {
                "input_path": input_paths[version],
                "line_end": LINE_END,
                **entry,
            }
            for version, entry in entries.items()
        }
        storage.create_text(
            spark, f"{staging_dir}/load.json", json.dumps(config, indent=2)
        )
        yield f"{staging_dir}/load.json"


def _load_landing_dataset(
    spark: SparkSession, data_dir: str, dataset: str, entries: Mapping[str, dict]
) -> DataFrame:
    with _stage_landing_config(spark, data_dir, dataset, entries) as config_path:
        run_config(spark, config_path)
        return read_loaded(spark, config_path)


def _build_year_partitioned_entries(
    dataset: str, output_dir: str, max_files: int | None = FILES_PER_LOAD
) -> dict[str, dict]:
    """Build config entries that append both layouts to one year-partitioned dataset under `output_dir`."""
    output_settings = {
        "output_path": f"{output_dir}/{dataset}",
        "rejects_path": f"{output_dir}/{dataset}_rejects",
        "partition": {"type": "year", "count": max_files},
    }
    return {
        version: describe_layout(layout) | output_settings
        for version, layout in LAYOUTS[dataset].items()
    }


def ingest_general_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the general payment files of both layouts into one dataset, partitioned by program year."""
    loaded_df = _load_landing_dataset(
        spark,
        data_dir,
        "general",
        _build_year_partitioned_entries("general", create_temp_folder(spark, "ingest")),
    )
    return select_fields(
        loaded_df,
        *_TYPED_COLUMNS,
        "payer",
        "specialty",
        "contextual_information",
        *_PRODUCT_INDICATORS,
    )


def ingest_research_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the research payment files of both layouts into one dataset, partitioned by program year."""
    loaded_df = _load_landing_dataset(
        spark,
        data_dir,
        "research",
        _build_year_partitioned_entries(
            "research", create_temp_folder(spark, "ingest")
        ),
    )
    string_columns = (
        "payer",
        "hospital_name",
        "pi1",
        "pi5",
        "study",
        "context_of_research",
    )
    return select_fields(
        loaded_df, *_TYPED_COLUMNS, *string_columns, *_PRODUCT_INDICATORS
    )


def ingest_csv_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the general payment files into one unpartitioned dataset per layout, storing invalid values as null."""
    output_dir = create_temp_folder(spark, "ingest")
    entries = {
        version: {
            **describe_layout(
                Layout(layout.fields, {**layout.kinds, **EXTRA_INTEGER_FIELDS})
            ),
            "output_path": f"{output_dir}/{version}",
            "partition": {"type": "default", "count": None},
            "on_error": "null",
            "empty_as": None,
        }
        for version, layout in LAYOUTS["general"].items()
    }
    loaded_df = _load_landing_dataset(spark, data_dir, "general", entries)
    payment_count = F.col("number_of_payments").alias("payment_count")
    return select_fields(
        loaded_df,
        "record_id",
        "payer_id",
        PROGRAM_YEAR,
        payment_count,
        "amount",
        "paid_on",
        "payer",
        CORRUPT_LINE,
    )


def ingest_csv_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the research files with only two typed fields: the amount (as a float) and the payment date."""
    output_dir = create_temp_folder(spark, "ingest")
    field_types = {
        "Total_Amount_of_Payment_USDollars": FieldType.FLOAT,
        "Date_of_Payment": FieldType.DATETIME,
    }
    output_settings = {
        "output_path": f"{output_dir}/research",
        "rejects_path": f"{output_dir}/rejects",
    }
    entries = {
        version: describe_layout(Layout(layout.fields, field_types)) | output_settings
        for version, layout in LAYOUTS["research"].items()
    }
    return select_fields(
        _load_landing_dataset(spark, data_dir, "research", entries),
        *_TYPED_COLUMNS,
        "payer",
        "study",
    )


def csv_to_combined_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the general and research files, then build the combined funding report from the loaded datasets."""
    output_dir = create_temp_folder(spark, "ingest")
    with (
        _stage_landing_config(
            spark,
            data_dir,
            "general",
            _build_year_partitioned_entries("general", output_dir, max_files=None),
        ) as general_config,
        _stage_landing_config(
            spark,
            data_dir,
            "research",
            _build_year_partitioned_entries("research", output_dir, max_files=None),
        ) as research_config,
    ):
        return load_and_combine(
            spark, general_config, research_config, f"{output_dir}/report"
        )
