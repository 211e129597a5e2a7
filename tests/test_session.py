"""Test config inheritance and isolation between a job's SparkSession and the caller's."""

from millrace.plans.session import create_job_session
from millrace.storage import get_shared_folder


def test_inherits_cluster_config_set_by_second_builder(spark, tmp_path):
    caller_session = spark.newSession()
    # Simulate calling ``builder.config(...).getOrCreate()`` when a session is already running.
    caller_session._jconf.setConfString("spark.driver.memory", "1g")
    caller_session._jconf.setConfString("spark.checkpoint.dir", str(tmp_path))
    assert get_shared_folder(create_job_session(caller_session)).path == str(tmp_path)


def test_job_config_overrides_apply_without_modifying_caller_session(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.ansi.enabled": "true"}
    original_conf = spark.conf.getAll
    session = create_job_session(spark, overrides)
    assert {key: session.conf.get(key) for key in overrides} == overrides
    assert spark.conf.getAll == original_conf
