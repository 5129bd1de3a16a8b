"""Shared work folders."""

from epiframe import session
from epiframe.sources import tables


def test_shared_root_uses_the_session_setting(spark):
    root = session.shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = session.run_folder(spark, "x"), session.run_folder(spark, "x")
    assert a != b and a.startswith(root + "/epiframe/x/")
    assert session.stable_folder(spark, "y") == root + "/epiframe/y"


def test_tasks_read_little_of_a_panel_unless_the_session_says_otherwise(spark, data_dir):
    fresh, own = spark.newSession(), spark.newSession()
    own.conf.set(session.SCAN_CONF, "1g")
    for each, limit in ((fresh, f"{session.SCAN_BYTES}b"), (own, "1g")):
        tables.read_outcomes(each, f"{data_dir}/sf0.001")
        tables.read_vaccinations(each, f"{data_dir}/sf0.001")
        assert each.conf.get(session.SCAN_CONF) == limit


def test_tasks_behind_a_shuffle_read_little_unless_the_session_says_otherwise(spark, data_dir):
    fresh, own = spark.newSession(), spark.newSession()
    own.conf.set(session.SHUFFLE_CONF, "1g")
    for each, limit in ((fresh, f"{session.SHUFFLE_BYTES}b"), (own, "1g")):
        tables.read_outcomes(each, f"{data_dir}/sf0.001")
        assert each.conf.get(session.SHUFFLE_CONF) == limit
