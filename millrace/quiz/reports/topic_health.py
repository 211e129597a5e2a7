"""Topic health reports: data quality, offset gaps, schema drift and load."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.decode import EMPTY, MALFORMED
from millrace.operators.gaps import measure_gaps
from millrace.operators.shapes import profile_field_types
from millrace.operators.timestamps import MICROS_PER_SECOND, epoch_micros
from millrace.quiz.tables import (
    SCORE_TOTAL,
    SCORES,
    TOPIC_SCHEMAS,
    archive,
    read_decoded_messages,
    messages,
    read_repartitioned_messages,
)

SAMPLE_FRACTION = 0.1
CANDIDATE_BATCH_SECONDS = [1, 5, 60]


def decode_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode score messages permissively, setting missing or invalid fields to null."""
    decoded_df = read_decoded_messages(spark, data_dir, SCORES).selectExpr(
        "message_id",
        "record.*",
        f"coalesce(reason NOT IN ('{EMPTY}', '{MALFORMED}'), true) AS is_record",
        "reason IS NULL AS valid",
    )
    return decoded_df.distinct()


def score_topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the score topic in one row: deliveries, valid records, people, ages and scores."""
    df = read_decoded_messages(spark, data_dir, SCORES).selectExpr(
        "IF(reason IS NULL, record, NULL) AS valid"
    )
    metrics_df = df.select("valid.*").selectExpr(
        "name",
        "age",
        "array_size(array_compact(score)) AS scores",
        f"{SCORE_TOTAL} AS total",
    )
    totals_df = metrics_df.selectExpr(
        "count(*) AS messages",
        "count(name) AS records",
        "count(DISTINCT name) AS people",
        "min(age) AS min_age",
        "max(age) AS max_age",
        "coalesce(sum(scores), 0) AS scores",
        "sum(IF(scores > 0, total, NULL)) AS score_sum",
    )
    return totals_df.withColumn("score_mean", F.try_divide("score_sum", "scores"))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered and lost messages for each topic partition."""
    keys = ["topic", "partition_no"]
    deliveries_df = archive(data_dir, *TOPIC_SCHEMAS).read(spark)
    counts_df = deliveries_df.groupBy(keys).agg(
        F.count("*").alias("deliveries"),
        (F.count("*") - F.count_distinct("message_id")).alias("redelivered"),
    )
    return counts_df.join(
        measure_gaps(deliveries_df, keys, "offset_no"), keys
    ).selectExpr(
        *keys,
        "deliveries",
        "redelivered",
        "first AS first_offset",
        "last AS last_offset",
        "gaps",
        "missing AS lost",
        "longest_gap",
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each observed top-level field by JSON type, and whether the schema declares it."""
    topic_dfs = (
        read_repartitioned_messages(spark, data_dir, topic) for topic in TOPIC_SCHEMAS
    )
    is_declared = F.lit(False)
    for topic, schema in TOPIC_SCHEMAS.items():
        is_declared |= (F.col("topic") == topic) & F.col("field").isin(*schema)
    return profile_field_types(reduce(DataFrame.union, topic_dfs), ["topic"]).select(
        "topic",
        "field",
        "kind",
        is_declared.alias("declared"),
        "messages",
        "first_seen",
        "last_seen",
    )


def batch_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batch size statistics for each topic and candidate batch interval.

    A job keeps up only if its largest batches finish within the interval, so use this report to
    tune batch_seconds and size the cluster. Empty intervals are excluded.
    """
    per_second_df = (
        archive(data_dir, *TOPIC_SCHEMAS)
        .read(spark)
        .groupBy(
            "topic",
            F.floor(epoch_micros("arrived_at") / MICROS_PER_SECOND).alias("second"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.octet_length("payload")).alias("bytes"),
        )
    )
    per_batch_df = (
        per_second_df.withColumn(
            "batch_seconds", F.explode(F.lit(CANDIDATE_BATCH_SECONDS))
        )
        .groupBy("topic", "batch_seconds", F.expr("floor(second / batch_seconds)"))
        .agg(F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes"))
    )
    return per_batch_df.groupBy("topic", "batch_seconds").agg(
        F.count("*").alias("batches"),
        F.avg("messages").alias("mean_messages"),
        F.percentile("messages", 0.99).alias("p99_messages"),
        F.max("messages").alias("peak_messages"),
        F.zeroifnull(F.max("bytes")).alias("peak_bytes"),
    )


def message_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% sample of the score messages for testing a job.

    Sampling uses a hash of the message id, so it is deterministic across reruns and task retries.
    """
    normalized_hash = F.xxhash64("message_id") / 2.0**64 + 0.5
    sampled_df = messages(spark, data_dir, SCORES).filter(
        normalized_hash < SAMPLE_FRACTION
    )
    return sampled_df.select(
        "message_id", "arrived_at", "msg_key", "payload"
    ).distinct()


def message_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each score message's payload and key for reconciliation with other systems."""
    digests_df = read_repartitioned_messages(spark, data_dir, SCORES).selectExpr(
        "message_id",
        "sha2(payload, 256) AS payload_sha256",
        "crc32(payload) AS payload_crc32",
        "md5(msg_key) AS key_md5",
        r"replace(base64(msg_key), '\r\n') AS key_base64",
    )
    return digests_df.distinct()
