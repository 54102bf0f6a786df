"""Tests for workspace folders and per-job Spark configuration defaults."""

import os
from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from ledgerwind.session import job_defaults
from ledgerwind.sources import storage
from ledgerwind.workspace import (
    job_workspace,
    materialize,
    scratch_folder,
    get_shared_folder,
)


def test_materialize_writes_to_configured_shared_folder(spark):
    df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )
    assert df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_only_scratch_folder_is_deleted_on_failure(spark):
    retained_df = materialize(spark.range(3), "kept")
    with pytest.raises(ZeroDivisionError), scratch_folder(spark, "brief") as folder:
        materialize(spark.range(3), "numbers", folder)
        raise ZeroDivisionError
    assert not os.path.exists(folder)
    assert retained_df.count() == 3


def test_job_workspace_deletes_only_its_own_tables(spark):
    with job_workspace(spark):
        temp_files = materialize(spark.range(3), "brief").inputFiles()
    retained_df = materialize(spark.range(3), "kept")
    assert temp_files and not any(storage.exists(spark, file) for file in temp_files)
    assert retained_df.count() == 3


def test_job_defaults_preserve_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    with job_defaults(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_job_default_remains_set_until_last_overlapping_job_ends(spark):
    key = "spark.sql.files.minPartitionNum"
    with ExitStack() as first_job_stack:
        first_job_stack.enter_context(job_defaults(spark, {key: "3"}))
        with job_defaults(spark, {key: "3"}):
            first_job_stack.close()
            assert spark.conf.get(key) == "3"
    assert spark.conf.get(key, None) is None
