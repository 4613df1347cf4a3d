from types import SimpleNamespace

import pytest

from kerbstream.session import default_settings
from kerbstream.storage import scratch_path


def make_stub_session(spark, checkpoint_dir, context=None):
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=context or spark.sparkContext,
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    first_path, second_path = (
        str(scratch_path(make_stub_session(spark, str(tmp_path)))) for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(f"file:{tmp_path}/")


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark):
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_stub_session(spark, None, cluster_context))


def test_default_settings_preserve_user_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("test.chosen", "by the user")
    with default_settings(session, {"test.chosen": "default", "test.open": "default"}):
        assert (session.conf.get("test.chosen"), session.conf.get("test.open")) == (
            "by the user",
            "default",
        )
    assert (session.conf.get("test.chosen"), session.conf.get("test.open", None)) == (
        "by the user",
        None,
    )
