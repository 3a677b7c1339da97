"""Session helpers: sizing and the shared work folder."""

from __future__ import annotations

from citelake.session import checkpoint_dir, scale_conf, work_root


def test_scale_conf_grows_with_input():
    small = scale_conf(10 * 1024**2, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_conf(100 * 1024**4, total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 1024**2)


def test_work_root_is_under_the_checkpoint_folder(spark):
    root = checkpoint_dir(spark)
    assert work_root(spark, "a", "b").startswith(root.rstrip("/"))
    assert spark.sparkContext.getCheckpointDir() is not None
