"""Incrementally apply new publications to stored payments and their aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.text import quoted
from ledgerwind.operators.joins import split_duplicate_candidates
from ledgerwind.operators.ranking import first_per_key
from ledgerwind.operators.reshape import union_aligned
from ledgerwind.payments import (
    PROGRAM_YEAR,
    PUBLICATION,
    field,
    is_deleted,
    latest_versions,
    select_fields,
    published,
)
from ledgerwind.sources.datasets import read_table
from ledgerwind.sources.versioned import TableVersion, VersionedTable
from ledgerwind.workspace import job_workspace, materialize, create_temp_folder

_STATE, _SUPERSEDED = "row_state", "superseded"
_ROW_KEY = ["record_id", "_merge"]
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_TOTAL_KEYS = ["payer", PROGRAM_YEAR]
_TOTAL_TYPE = "decimal(38,2)"


def _version() -> Column:
    return F.struct(published().alias("day"), PUBLICATION)


class CurrentPayments:
    """A merge-on-read Parquet table of each payment's latest version, partitioned by program year.

    A merge appends only new and updated rows, plus a delete marker for each superseded row so that readers
    skip it. A year is compacted once superseded rows exceed `fold_share` of its data rows.

    A deleted record's last row is kept as a tombstone in a partition that readers skip. Without it, a
    late-arriving stale publication would reinsert the record.
    """

    def __init__(self, spark: SparkSession, path: str, fold_share: float = 0.25):
        self._table = VersionedTable(spark, path, (_STATE, PROGRAM_YEAR))
        self._fold_share = fold_share

    def read(self) -> DataFrame:
        """Return the current payments, each with its `origin`."""
        return (
            _filter_current_rows(self._table.read())
            .filter(F.col(_STATE) == "current")
            .drop(_STATE, "_merge", "_content")
        )

    def merge(self, publication_df: DataFrame, origin: str) -> None:
        """Upsert each record's latest row, unless the stored row was published later or is identical.

        Conflicts are resolved using only IDs, dates and a content hash. The merge is atomic and
        idempotent: repeating it writes nothing.
        """
        table_version = self._table.latest()
        duplicate_candidates_df, unique_df = split_duplicate_candidates(
            publication_df, ["record_id"]
        )
        latest_df = unique_df.unionByName(
            latest_versions(duplicate_candidates_df)
        ).withColumn("origin", F.lit(origin))
        hash_args = ", ".join(
            f"{name}, isnull({name})" for name in map(quoted, sorted(latest_df.columns))
        )
        incoming_df = latest_df.withColumns(
            {
                _STATE: F.when(is_deleted(), "deleted").otherwise("current"),
                "_merge": F.lit(table_version.number + 1 if table_version else 0),
                "_content": F.expr(f"xxhash64({hash_args})"),
            }
        )
        if table_version is None:
            self._table.commit(None, incoming_df)
            return

        with job_workspace(publication_df.sparkSession):
            incoming_df, stored_df = materialize(
                incoming_df, "incoming"
            ), self._table.read(table_version)
            source_df = incoming_df.select(
                "record_id",
                _version().alias("offered"),
                F.col("_content").alias("content"),
            )
            target_df = _filter_current_rows(stored_df).select(
                *_ROW_KEY, PROGRAM_YEAR, _version().alias("held"), "_content"
            )
            should_update = (
                "offered > held OR offered = held AND content <> _content AS wins"
            )
            matched_df = target_df.join(source_df, "record_id").selectExpr(
                *_ROW_KEY, PROGRAM_YEAR, should_update
            )
            matched_df = materialize(matched_df, "contests")

            upserts_df = incoming_df.join(
                matched_df.filter("NOT wins"), "record_id", "anti"
            )
            markers_df = (
                matched_df.filter("wins")
                .drop("wins")
                .withColumn(_STATE, F.lit(_SUPERSEDED))
            )
            if not upserts_df.isEmpty():
                table_version = self._table.commit(
                    table_version,
                    union_aligned([stored_df.limit(0), upserts_df, markers_df]),
                )
        self._fold(table_version)

    def _fold(self, table_version: TableVersion) -> None:
        df = self._table.read(table_version)
        is_marker = F.col(_STATE) == _SUPERSEDED
        exceeds_threshold = F.count_if(is_marker) > self._fold_share * F.count_if(
            ~is_marker
        )
        years = [
            year
            for year, needs_compaction in df.groupBy(PROGRAM_YEAR)
            .agg(exceeds_threshold)
            .collect()
            if needs_compaction
        ]
        partition_suffixes = tuple(
            f"/{PROGRAM_YEAR}={_NULL_PARTITION if year is None else year}"
            for year in years
        )
        if folders := [
            folder
            for folder in table_version.folders
            if folder.endswith(partition_suffixes)
        ]:
            self._table.commit(
                table_version,
                _filter_current_rows(self._table.read(table_version, folders)),
                replacing=folders,
            )


def _filter_current_rows(df: DataFrame) -> DataFrame:
    """Return the rows that have not been superseded by a later merge."""
    is_marker = F.col(_STATE) == _SUPERSEDED
    current_df = df.filter(~is_marker).join(
        df.filter(is_marker).select(*_ROW_KEY), _ROW_KEY, "anti"
    )
    return current_df.selectExpr(*map(quoted, df.columns))


class FundingTotals:
    """Incrementally maintained counts and sums of current payments per payer and year.

    A narrow ledger acts as a change log, holding each changed record's contribution before and after
    a publication. Ledger versions are applied to the totals in order, so if a run stops between the
    two commits, the next run catches up.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = VersionedTable(spark, f"{path}/ledger")
        self._totals = VersionedTable(spark, f"{path}/totals")

    def read(self) -> DataFrame:
        """Return a snapshot of `payer`, `program_year`, `n` and `total` that later updates do not affect."""
        return self._totals.read()

    def apply(self, publication_df: DataFrame) -> None:
        """Apply a publication to the totals, ignoring stale or already applied rows."""
        previous_version = self._ledger.latest()
        ledger_version = self._ledger.commit(
            previous_version, self._changes(publication_df, previous_version)
        )
        totals_version = self._totals.latest()
        for version_number in range(
            totals_version.number + 1 if totals_version else 0,
            ledger_version.number + 1,
        ):
            totals_version = self._follow(
                self._ledger.version(version_number), totals_version
            )

    def _changes(
        self, publication_df: DataFrame, ledger_version: TableVersion | None
    ) -> DataFrame:
        """Build the next ledger entries. `was` and `now` are null where the record is absent or deleted."""
        payment = F.struct(
            field("payer").alias("payer"), PROGRAM_YEAR, field("amount").alias("amount")
        )
        entry_number = F.lit(ledger_version.number + 1 if ledger_version else 0).alias(
            "entry"
        )
        projected_df = publication_df.select(
            "record_id", PUBLICATION, F.when(~is_deleted(), payment).alias("now")
        )
        incoming_df = latest_versions(projected_df).select(
            "record_id", _version().alias("version"), "now", entry_number
        )
        if ledger_version is None:
            return incoming_df.withColumn(
                "was", F.lit(None).cast(incoming_df.schema["now"].dataType)
            )

        entries_df = self._ledger.read(ledger_version).join(
            publication_df.select("record_id").distinct(), "record_id", "semi"
        )
        latest_entries_df = first_per_key(entries_df, ["record_id"], [F.desc("entry")])
        previous_df = latest_entries_df.selectExpr(
            "record_id", "version AS held", "now AS was"
        )
        is_new_or_updated = (
            "held IS NULL OR version > held OR version = held AND NOT now <=> was"
        )
        return (
            incoming_df.join(previous_df, "record_id", "left")
            .filter(is_new_or_updated)
            .drop("held")
        )

    def _follow(
        self, ledger_version: TableVersion, totals_version: TableVersion | None
    ) -> TableVersion:
        """Apply the entries added in one ledger version to the totals and commit the result."""
        contributions_df = (
            self._ledger.read(
                ledger_version, ledger_version.folders_since(ledger_version.number)
            )
            .selectExpr("stack(2, 1L, now, -1L, was) AS (n, payment)")
            .filter("payment IS NOT NULL")
            .select("payment.*", "n")
            .selectExpr(*_TOTAL_KEYS, "n", "IF(n > 0, amount, -amount) AS total")
        )
        if totals_version:
            contributions_df = contributions_df.unionByName(
                self._totals.read(totals_version)
            )
        updated_df = contributions_df.groupBy(*_TOTAL_KEYS).agg(
            F.sum("n").alias("n"),
            F.coalesce(F.sum("total"), F.lit(0)).cast(_TOTAL_TYPE).alias("total"),
        )
        return self._totals.commit(
            totals_version,
            updated_df.filter("n > 0"),
            replacing=totals_version.folders if totals_version else (),
        )


def upsert_general_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the refresh into the v2 general payments and return the current records."""
    payments = CurrentPayments(spark, create_temp_folder(spark, "payments"))
    payments.merge(read_table(spark, data_dir, "general_v2", spread=True), "stored")
    payments.merge(
        read_table(spark, data_dir, "general_refresh", spread=True), "refresh"
    )
    output_columns = ("change_type", PROGRAM_YEAR, "payer", "amount", "origin")
    return select_fields(
        payments.read(), "record_id", published().alias("published"), *output_columns
    )


def refresh_funding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals per payer and year before and after applying the refresh."""
    totals = FundingTotals(spark, create_temp_folder(spark, "totals"))
    snapshots = []
    for suffix, table in (("before", "general_v2"), ("after", "general_refresh")):
        totals.apply(read_table(spark, data_dir, table))
        snapshots.append(
            totals.read().withColumnsRenamed(
                {"n": f"n_{suffix}", "total": f"total_{suffix}"}
            )
        )
    measure_types = {
        "n_before": "bigint",
        "n_after": "bigint",
        "total_before": "double",
        "total_after": "double",
    }
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).cast(dtype).alias(name)
        for name, dtype in measure_types.items()
    ]
    return union_aligned(snapshots).groupBy(*_TOTAL_KEYS).agg(*sums)
