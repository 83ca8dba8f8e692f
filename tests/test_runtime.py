"""Test working directory resolution, reliable checkpoints and concurrent actions."""

from unittest.mock import Mock

import pytest

from tickloom.runtime import (
    checkpoint,
    run_concurrently,
    new_output_path,
    get_shared_dir,
)


def create_spark_session(
    master, checkpoint_dir=None, warehouse="file:/home/me/warehouse"
):
    session = Mock()
    session.conf = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.warehouse.dir": warehouse,
    }
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_configured_dir_is_used_for_checkpoints_and_outputs():
    session = create_spark_session("yarn", "hdfs:///shared/")
    assert new_output_path(session, "models").startswith(
        "hdfs:///shared/tickloom/models-"
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(create_spark_session(master))


@pytest.mark.parametrize(
    ("master", "warehouse"), [("local[4]", "file:/w"), ("yarn", "hdfs:///w")]
)
def test_falls_back_to_warehouse_when_accessible_to_all_executors(master, warehouse):
    assert (
        get_shared_dir(create_spark_session(master, warehouse=warehouse))
        == f"{warehouse}/tickloom-work"
    )


def test_checkpoint_is_reliable_and_survives_source_deletion(spark, tmp_path):
    source = tmp_path / "numbers.txt"
    source.write_text("1\n2\n3\n")
    checkpointed_df = checkpoint(spark.read.text(str(source)))
    source.unlink()
    assert checkpointed_df.count() == 3
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()


def test_concurrent_actions_preserve_local_properties_and_result_order(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "research")
    results = run_concurrently(
        spark, lambda item: (item, context.getLocalProperty("team")), "abc"
    )
    context.setLocalProperty("team", None)
    assert results == [(item, "research") for item in "abc"]
