from unittest import mock

import pytest

from wickline.scratch import CHECKPOINT_DIR_KEY, get_scratch_dir


def session(master, checkpoint_dir):
    spark = mock.Mock(
        **{
            "conf.get.return_value": checkpoint_dir,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    spark.sparkContext.master = master
    return spark


@pytest.mark.parametrize("master", ["yarn", "local[8]"])
def test_uses_configured_checkpoint_dir(master):
    spark = session(master, "hdfs:///shared")
    get_scratch_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(session("yarn", None))
