"""Tests for the storage location and cleanup of staged intermediate results."""

from types import SimpleNamespace

import pytest

from cloakroom.sources.sandbox import Sandbox
from cloakroom.staging import (
    CHECKPOINT_DIR,
    RollingStage,
    get_shared_folder,
    snapshot,
    stage,
    staging_scope,
)
from tests.support import local_path, get_staging_dirs


def test_staged_data_stays_in_shared_folder_until_owning_scope_exits(spark):
    initial_dirs = get_staging_dirs(spark)
    with staging_scope():
        outer_df = stage(spark.range(3))
        with pytest.raises(ZeroDivisionError), staging_scope():
            stage(outer_df)
            raise ZeroDivisionError
        (staging_dir,) = get_staging_dirs(spark) - initial_dirs
        assert all(
            local_path(path).is_relative_to(staging_dir)
            for path in outer_df.inputFiles()
        )
        assert outer_df.count() == 3
    assert get_staging_dirs(spark) == initial_dirs


def test_scope_exit_drops_sandbox_and_preserves_attached_files(spark, tmp_path):
    parquet_path = str(tmp_path / "numbers")
    spark.range(3).write.parquet(parquet_path)
    with staging_scope():
        sandbox = Sandbox(spark)
        sandbox.attach("numbers", parquet_path)
        sandbox.store("copy", sandbox.read("numbers"))
        sandbox_dir = local_path(sandbox.folder("tables")).parent
    assert not spark.catalog.databaseExists(sandbox.database)
    assert not sandbox_dir.exists()
    assert spark.read.parquet(parquet_path).count() == 3


def test_snapshot_is_skipped_only_for_plain_projections_of_file_scans(spark, sandbox):
    sandbox.store("numbers", spark.range(3).selectExpr("id", "id AS copy"))
    scan_df = sandbox.read("numbers").select("id")
    assert snapshot(scan_df) is scan_df
    for derived_df in (
        scan_df.filter("rand() < 0.5"),
        scan_df.selectExpr("now() AS id"),
        scan_df.limit(1),
    ):
        assert snapshot(derived_df) is not derived_df


def test_rolling_stage_retains_only_latest_iteration(spark):
    initial_dirs = get_staging_dirs(spark)
    rolling_stage, df = RollingStage(), spark.range(5)
    for lower_bound in range(3):
        df = rolling_stage.advance(df.filter(f"id > {lower_bound}"))
    assert df.count() == 2
    assert len(get_staging_dirs(spark) - initial_dirs) == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_DIR: "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
