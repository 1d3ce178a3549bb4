from pathlib import Path

import pytest

from nestmill import storage
from nestmill.session import apply_default_settings, run_concurrently
from tests.support import to_multiset, temporary_spark_conf, list_data_files


def test_stage_writes_to_configured_checkpoint_dir(spark, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with temporary_spark_conf(spark, settings):
        staged_df = storage.stage(
            spark.range(50).selectExpr("rand() AS `a.b`", "uuid() AS `A.B`")
        )
    assert list_data_files(tmp_path)
    assert staged_df.columns == ["a.b", "A.B"]
    assert to_multiset(staged_df) == to_multiset(staged_df.repartition(3))


def test_shared_folder_setting_is_required_except_in_local_mode(spark, monkeypatch):
    checkpoint_dirs = [None]
    monkeypatch.setattr(storage, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    with monkeypatch.context() as cluster_patch, pytest.raises(
        RuntimeError, match="spark.never.set"
    ):
        cluster_patch.setattr(spark.sparkContext, "master", "yarn")
        storage.get_shared_folder(spark)
    assert Path(storage.get_shared_folder(spark)).is_dir()


def test_default_settings_are_temporary_and_do_not_override_session_conf(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with apply_default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in range(3)]) == [
        0,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
