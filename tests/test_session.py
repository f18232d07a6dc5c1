from types import SimpleNamespace

import pytest

from gradfree import session
from gradfree.sources.files import checkpoint_root


def mock_session_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    spark = mock_session_without_checkpoint_dir(master)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(spark)
    spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert checkpoint_root(spark) == "hdfs:///shared"


def test_local_session_creates_and_reuses_checkpoint_dir():
    spark = mock_session_without_checkpoint_dir("local[2]")
    assert checkpoint_root(spark) == checkpoint_root(spark) == spark.sparkContext.folder


def test_sibling_session_inherits_config_and_isolates_overrides(spark):
    parent = spark.newSession()
    parent.conf.set("fs.example.setting", "kept")
    parent.conf.set("spark.sql.shuffle.partitions", "3")
    parent.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    parent.conf.set("spark.executor.memory", "3g")
    parent.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")

    sibling = session.sibling_session(parent, {"spark.sql.codegen.wholeStage": "false"})
    assert sibling.conf.get("fs.example.setting") == "kept"
    assert sibling.conf.get("spark.sql.shuffle.partitions") == "3"
    assert sibling.conf.get("spark.sql.codegen.wholeStage") == "false"
    assert parent.conf.get("spark.sql.codegen.wholeStage") == "true"


def test_temporary_config_does_not_override_user_settings(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    original_conf = spark.conf.getAll
    with session.session_config(spark, {user_set_key: "77", unset_key: "77"}):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == (
            original_conf[user_set_key],
            "77",
        )
    assert spark.conf.getAll == original_conf


def test_key_batches_preserve_order_and_respect_size_limit(monkeypatch):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", 10)
    assert session.batch_keys_by_size({"a": 4, "b": 6, "c": 1, "d": 10}) == [
        ["a", "b"],
        ["c"],
        ["d"],
    ]
    assert session.batch_keys_by_size({}) == []


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(session.collect_small(spark.range(3), max_rows=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        session.collect_small(spark.range(4), max_rows=3)
