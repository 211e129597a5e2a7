"""Size-based broadcast and repartitioning heuristics."""

from pyspark.sql import DataFrame, SparkSession

# Below this size, task overhead outweighs the gain from more parallelism.
_MIN_REPARTITION_BYTES = 256 * 1024
# With up to this many input partitions, a key with a third of the rows is about one partition's size.
_SPLITS_SAFE_TO_HASH = 4


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a newly read DataFrame whose partitions would use at most half the cores.

    Call this before expensive per-row work. Large inputs have enough partitions and are never
    shuffled. Inputs with very few partitions are hash partitioned by ``keys``, which is cheaper
    than round-robin partitioning and avoids a shuffle in a later aggregation.
    """
    if estimate_size_bytes(df) < _MIN_REPARTITION_BYTES:
        return df
    num_partitions = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if num_partitions * 2 > num_cores:
        return df
    return df.repartition(
        num_cores, *(keys if num_partitions <= _SPLITS_SAFE_TO_HASH else ())
    )
