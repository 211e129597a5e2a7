"""Create an isolated Spark session for a job."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SQL_SEMANTICS_CONF = {
    # Invalid casts, division by zero and out-of-range indexes return null instead of failing the
    # stream, and the last value wins for duplicate keys. Spark 2 statements rely on both.
    "spark.sql.ansi.enabled": "false",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Record timestamps have no time zone and are interpreted as UTC.
    "spark.sql.session.timeZone": "UTC",
}

# Defaults that the caller's session can override.
_TUNING_CONF = {
    # The library can't salt joins in user SQL, so rely on AQE to split skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Merge session windows locally to reduce shuffle volume for hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Store state off-heap in RocksDB and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition of a stream-stream join instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Jobs add no jars or files of their own, so they can share Python workers and compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_job_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session that inherits the config of ``spark`` but isolates views and functions."""
    session = spark.newSession()
    current_conf = _get_session_conf(session)
    for key, value in {
        **_TUNING_CONF,
        **_get_session_conf(spark),
        **_SQL_SEMANTICS_CONF,
    }.items():
        if current_conf.get(key) != value:
            # If Spark is already running, a builder stores cluster settings (e.g. the shared
            # folder) in the session. They must be copied too, but ``conf.set`` would reject them.
            session._jconf.setConfString(key, value)
    for key, value in (settings or {}).items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def _get_session_conf(spark: SparkSession) -> dict[str, str]:
    """Fetch ``spark.conf.getAll`` in one JVM call instead of five per setting."""
    serialized_conf = spark.conf._jconf.getAll().mkString("\0")
    return dict(pair.split(" -> ", 1) for pair in serialized_conf.split("\0"))
