"""Tests for checkpoint locations and staging of intermediate data."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from castledger.operators.stages import frees_stages, materialize, staged
from castledger.sources.locations import Location, checkpoint_root


def session_without_checkpoints(master, configured_dir=None):
    spark = Mock()
    spark.conf.get.return_value = configured_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_configured_checkpoint_dir_is_used():
    spark = session_without_checkpoints("yarn", "hdfs:///shared")
    assert checkpoint_root(spark).path == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "spark://localhost:7077"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session_without_checkpoints(master))


def test_local_mode_falls_back_to_local_checkpoint_dir():
    assert Path(checkpoint_root(session_without_checkpoints("local[4]")).path).is_dir()


def test_staged_collects_metrics_writes_to_checkpoint_dir_and_cleans_up(spark):
    with staged(spark.range(10), total=F.sum("id")) as result:
        files = [Location(spark, file) for file in result.rows.inputFiles()]
        assert (result.count, result.measures) == (10, {"total": 45})
        assert all(
            checkpoint_root(spark).name in file.path and file.exists() for file in files
        )
    assert not any(file.exists() for file in files)


def test_write_text_once_and_rename_do_not_overwrite(spark, tmp_path):
    first = Location(spark, tmp_path) / "first"
    second = Location(spark, tmp_path) / "second"
    for location, text in [(first, "é"), (first, "ignored"), (second, "b")]:
        location.write_text_once(text)
    with pytest.raises(FileExistsError):
        second.rename(first)
    assert (first.read_text(), second.read_text()) == ("é", "b")


def test_frees_stages_keeps_only_stages_referenced_by_result(spark, scratch_root):
    @frees_stages
    def inner():
        return materialize(materialize(spark.range(5)).filter("id > 1"))

    @frees_stages
    def outer(fail=False):
        result_df = materialize(inner().filter("id > 2")).union(inner())
        if fail:
            raise RuntimeError("power cut")
        return result_df

    assert sorted(row.id for row in outer().collect()) == [2, 3, 3, 4, 4]
    with pytest.raises(RuntimeError, match="power cut"):
        outer(fail=True)
    assert len(scratch_root.glob("stage-*")) == 2
