"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

from counterflow.session import REQUIRED_CONF, build_session, checkpoint_root


def test_build_session_applies_required_settings(spark):
    session = build_session(master="local[2]")
    assert session is spark or session.sparkContext is spark.sparkContext
    for key, value in REQUIRED_CONF.items():
        assert session.conf.get(key) == value


def test_checkpoint_root_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert checkpoint_root(spark) == (configured or spark.sparkContext.getCheckpointDir()).rstrip("/")


def test_checkpoint_root_defaults_to_the_shared_warehouse():
    class Unset:
        """A stand-in session with no checkpoint folder configured."""

        class conf:
            @staticmethod
            def get(key, default=None):
                return "hdfs://store/warehouse/" if key == "spark.sql.warehouse.dir" else default

        class sparkContext:
            @staticmethod
            def getCheckpointDir():
                return None

    assert checkpoint_root(Unset()) == "hdfs://store/warehouse/_checkpoints"
