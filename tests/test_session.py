"""Tests for resolving the shared directory that stores intermediate results."""

from unittest.mock import Mock

import pytest

from cuadre.session import get_shared_dir


def session(master, checkpoint_dir=None):
    """Return a mock SparkSession whose context has no checkpoint directory set yet."""
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///checkpoints")
    get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session(master))
