"""Tests for working directories, concurrent jobs and temporary setting overrides."""

from types import SimpleNamespace

import pytest
from flagfall.session import override_settings
from flagfall.workspace import ScratchDir, new_output_path, get_checkpoint_folder


def mock_session_without_shared_storage(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_output_path_is_under_session_checkpoint_dir(spark):
    assert new_output_path(spark, "label").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_session_without_shared_storage("yarn"))


def test_scratch_dir_cleans_up_only_its_own_files(spark, tmp_path, base):
    (tmp_path / "neighbour").touch()
    with pytest.raises(InterruptedError), ScratchDir(spark, parent=base) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_override_settings_restores_original_values(spark):
    original_settings = spark.conf.getAll
    with override_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.flagfall.new": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_settings
