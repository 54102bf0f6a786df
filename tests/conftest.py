"""Shared fixtures: a session-scoped SparkSession and the sample data directories."""

import os
import uuid

import pytest
from pyspark.sql import SparkSession

from ledgerwind.session import job_defaults
from ledgerwind.sources import storage
from tests.feed import StreamHarness
from tests.odd_tables import generate_edge_case_tables, write_data_folder
from tests.rows import make_payment_table, write


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # The suite runs many short jobs that finish before the JVM's C2 JIT compiler would pay off.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # A large UTC offset with daylight saving time exposes jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
    )


@pytest.fixture
def payments(spark, tmp_path):
    """Return a factory that builds a Parquet-backed payments DataFrame from rows with short column names."""

    def make_payments_df(rows, layout="general_v2"):
        return spark.read.parquet(
            write(make_payment_table(rows, layout), tmp_path / uuid.uuid4().hex)
        )

    return make_payments_df


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins, so that joins are planned as they would be for large tables."""
    with job_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def stop_before(monkeypatch):
    """Simulate a job crash by failing the next call to a `storage` function that has `substring` in an argument."""

    def inject_failure(func_name, substring):
        original_func = getattr(storage, func_name)

        def fail_once(spark, *args):
            if not any(substring in arg for arg in args):
                return original_func(spark, *args)
            monkeypatch.undo()
            raise OSError("stopped")

        monkeypatch.setattr(storage, func_name, fail_once)
        return pytest.raises(Exception, match="stopped")

    return inject_failure
