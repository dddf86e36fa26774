"""Session settings and output locations."""

from tillroll.session import RECOMMENDED_CONF, checkpoint_root, fresh_dir, local_path, shared_dir
from tillroll.operators.validation import split_invalid


def test_recommended_settings_are_applied(spark):
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.session.timeZone"):
        assert spark.conf.get(key) == RECOMMENDED_CONF[key]


def test_outputs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert shared_dir(spark, "exports", "x").startswith(root + "/tillroll/")
    assert fresh_dir(spark, "a") != fresh_dir(spark, "a")


def test_local_path_strips_the_file_scheme():
    assert local_path("file:///tmp/x") == "/tmp/x"
    assert local_path("file:/tmp/x") == "/tmp/x"
    assert local_path("/tmp/x") == "/tmp/x"
