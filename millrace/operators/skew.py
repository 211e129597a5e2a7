"""Hot key detection and salted joins that spread skewed keys across tasks."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.sizing import fits_broadcast, get_shuffle_partitions
from millrace.storage import cached, materialize

SAMPLE_FRACTION = 0.01

# Keys with fewer sampled rows than this can't be distinguished from sampling noise.
_MIN_SAMPLED_ROWS = 20
# Salts may hash to the same partition, so each is sized to a fraction of a partition.
_SALTS_PER_SPLIT = 4
_LOOKUP_JOINS = ("left", "inner", "semi", "anti")


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Return a sample large enough to detect hot keys."""
    return df.sample(SAMPLE_FRACTION, seed=0)


def hot_keys(sample: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that would fill more than one shuffle partition, or None if there are none.

    ``_ways`` is the number of partitions each key would fill. By definition there are fewer hot
    keys than partitions, so the result is safe to broadcast. It is materialized so that both
    sides of a join and every retry see the same keys.
    """
    num_partitions = get_shuffle_partitions(sample.sparkSession)
    # Sampling evaluates the whole upstream plan, so cache the counts to sample only once.
    with cached(sample.groupBy(*keys).agg(F.count("*").alias("_rows"))) as key_counts:
        total_rows, max_rows = key_counts.select(F.sum("_rows"), F.max("_rows")).first()
        if (
            not total_rows
            or max_rows < _MIN_SAMPLED_ROWS
            or max_rows / total_rows * num_partitions <= 1
        ):
            return None
        return materialize(
            key_counts.filter(F.col("_rows") >= _MIN_SAMPLED_ROWS)
            .select(
                *keys,
                F.ceil(F.col("_rows") / total_rows * num_partitions)
                .cast("int")
                .alias("_ways"),
            )
            .filter("_ways > 1")
        )


def with_split_counts(
    df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the ``_ways`` column from :func:`hot_keys` to ``df``, defaulting to 1 for other keys."""
    aliases = {key: f"_hot_{index}" for index, key in enumerate(keys)}
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    joined = df.join(
        F.broadcast(hot_keys_df.withColumnsRenamed(aliases)), join_condition, "left"
    )
    return joined.drop(*aliases.values()).withColumn(
        "_ways", F.expr("coalesce(_ways, 1)")
    )


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Run ``facts.join(table, keys, how)``, handling skewed join keys in ``facts``.

    ``how`` is left, inner, semi or anti. ``table`` is broadcast if it is within the broadcast
    threshold. Otherwise, each hot key is salted in proportion to its row count, and only the
    rows of ``table`` with those keys are replicated.

    Hot keys are estimated from ``sample``. Pass one if it is cheaper to compute than all of
    ``facts``, for example by sampling messages before decoding them.
    """
    if how in _LOOKUP_JOINS and fits_broadcast(table):
        return facts.join(
            F.broadcast(table), keys if isinstance(keys, str) else list(keys), how
        )
    return salted_join(facts, table, keys, how, sample)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`lookup` without the broadcast hint, for a table that grows with ``facts``."""
    if how not in _LOOKUP_JOINS:
        raise ValueError(f"a lookup can't be a {how} join")
    keys = [keys] if isinstance(keys, str) else list(keys)
    hot_keys_df = hot_keys(sample_for_skew(facts) if sample is None else sample, keys)
    if hot_keys_df is None:
        return facts.join(table, keys, how)
    hot_keys_df = hot_keys_df.withColumn("_ways", F.col("_ways") * _SALTS_PER_SPLIT)
    # Salting by input partition also spreads exact duplicate rows.
    salt = F.expr("pmod(spark_partition_id(), _ways)")
    salted_facts = (
        with_split_counts(facts, hot_keys_df, keys)
        .withColumn("_salt", salt)
        .drop("_ways")
    )
    all_salts = F.expr("explode(sequence(0, _ways - 1))")
    replicated_table = (
        with_split_counts(table, hot_keys_df, keys)
        .withColumn("_salt", all_salts)
        .drop("_ways")
    )
    return salted_facts.join(replicated_table, [*keys, "_salt"], how).drop("_salt")
