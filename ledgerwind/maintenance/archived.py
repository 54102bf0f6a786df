"""Backfill the stored research dataset with streamed payments from the ORC archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.numbers import parse_digits
from ledgerwind.functions.text import empty_to_null, quoted
from ledgerwind.ingest.decode import REASON
from ledgerwind.layouts import LAYOUTS, RESEARCH_MESSAGE, merged_schema
from ledgerwind.operators.ranking import first_per_key
from ledgerwind.payments import PROGRAM_YEAR, PUBLICATION, select_fields
from ledgerwind.sources import storage
from ledgerwind.sources.datasets import read_layouts
from ledgerwind.sources.sinks import overwrite_json, write_parquet
from ledgerwind.streaming.records import archive_stored_topic, read_archive
from ledgerwind.workspace import create_temp_folder

_VERSION_KEYS = ["record_id", PUBLICATION]


def backfill_from_archive(
    spark: SparkSession, archive_path: str, dataset_path: str, rejects_path: str
) -> None:
    """Append archived record versions missing from the dataset, keeping the lowest message id per version.

    The archive must have been written `with_ids`, and is never modified. Appended rows keep their `message_id`.
    `rejects_path` is overwritten with the messages that lack a parsable record id or a publication date.
    New rows are found by an anti join against the dataset, so the job is idempotent and safe to interrupt.
    """
    storage.ensure_no_overlap(spark, [archive_path], dataset_path)
    storage.ensure_no_overlap(spark, [archive_path, dataset_path], rejects_path)
    messages = read_archive(spark, archive_path, partition_by=(), with_ids=True)
    if not messages.filter("message_id IS NULL").isEmpty():
        raise ValueError(f"the archive {archive_path} was written without message ids")

    record_id = parse_digits(F.col("record_id"), "bigint")
    reject_reason = F.when(record_id.isNull(), "record_id").when(
        empty_to_null(PUBLICATION).isNull(), "publication_date"
    )
    messages = messages.selectExpr(
        *map(quoted, RESEARCH_MESSAGE.columns), "message_id"
    ).withColumn(REASON, reject_reason)
    write_parquet(
        messages.filter(F.col(REASON).isNotNull()), rejects_path, mode="overwrite"
    )

    typed_columns = {
        "record_id": record_id,
        PROGRAM_YEAR: parse_digits(F.col(PROGRAM_YEAR), "int"),
    }
    valid_messages = (
        messages.filter(F.col(REASON).isNull()).drop(REASON).withColumns(typed_columns)
    )
    storage.make_folder(spark, dataset_path)
    existing_keys = _read_dataset(spark, dataset_path).select(*_VERSION_KEYS).distinct()
    new_versions = first_per_key(valid_messages, _VERSION_KEYS, ["message_id"]).join(
        existing_keys, _VERSION_KEYS, "anti"
    )
    write_parquet(new_versions, dataset_path, partition_by=[PROGRAM_YEAR])


def write_backfill_report(
    spark: SparkSession, dataset_path: str, report_path: str
) -> DataFrame:
    """Overwrite `report_path` with total funding and existing and backfilled row counts per specialty and year."""
    storage.ensure_no_overlap(spark, [dataset_path], report_path)
    payments = select_fields(
        _read_dataset(spark, dataset_path),
        "specialty",
        PROGRAM_YEAR,
        "amount",
        "message_id",
    )
    funding = payments.groupBy("specialty", PROGRAM_YEAR).agg(
        F.count_if(F.isnull("message_id")).alias("n_stored"),
        F.count("message_id").alias("n_added"),
        F.sum("amount").cast("double").alias("total"),
    )
    return overwrite_json(funding, report_path)


def backfill_and_report(
    spark: SparkSession,
    archive_path: str,
    dataset_path: str,
    rejects_path: str,
    report_path: str,
) -> DataFrame:
    storage.ensure_no_overlap(spark, [archive_path, rejects_path], report_path)
    backfill_from_archive(spark, archive_path, dataset_path, rejects_path)
    return write_backfill_report(spark, dataset_path, report_path)


def _read_dataset(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        f"{merged_schema(LAYOUTS['research'].values())}, message_id bigint"
    ).parquet(path)


def archive_to_research_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the JSON topic, run the backfill twice on a copy of the research dataset, and return the report."""
    folder = create_temp_folder(spark, "archived")
    archive_path = f"{folder}/archive"
    dataset_path = f"{folder}/research"
    rejects_path = f"{folder}/rejects"
    archive_stored_topic(spark, data_dir, folder, with_ids=True)
    for payments in read_layouts(spark, data_dir, "research").values():
        write_parquet(payments, dataset_path, partition_by=[PROGRAM_YEAR])
    backfill_from_archive(spark, archive_path, dataset_path, rejects_path)
    return backfill_and_report(
        spark, archive_path, dataset_path, rejects_path, f"{folder}/report"
    )
