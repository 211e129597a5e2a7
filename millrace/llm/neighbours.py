"""Nearest-neighbour search by inner product, with one vantage-point tree per vector shard.

Vectors and queries are hash-partitioned by id into shards and blocks of bounded size, so duplicate
vectors cause no skew. Each tree is written once to a shared folder. A query block reads the trees
sequentially, using its results so far to prune the next tree. Trees are never shuffled, collected
or broadcast, so shuffle size scales with vectors plus queries rather than their product.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.files import create_file, open_file, get_target_parallelism
from millrace.llm.vptree import VantageTree, search_forest
from millrace.storage import Folder, materialize, scratch_folder, stored

_MANIFEST_SCHEMA = "shard long, vectors long"
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class TreeSearchConfig:
    """Parameters for building and searching the index.

    Attributes:
        neighbours: number of neighbours to return per query.
        factor: approximation factor. A branch is pruned unless the triangle inequality allows it to
            hold a point this many times nearer than the worst neighbour so far. 1 is exact search.
        shard_numbers: approximate number of vector components per tree.
        block_numbers: approximate number of vector components per query block. Every block reads
            every tree, so blocks much smaller than trees cause read amplification.
        leaf_size: maximum points per leaf; each leaf is searched with one matrix product.
    """

    neighbours: int = 20
    factor: float = 1.5
    shard_numbers: int = 1 << 20
    block_numbers: int = 1 << 19
    leaf_size: int = 256

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError("the factor and all sizes must be at least 1")


@dataclass(frozen=True)
class VectorIndex:
    """A persistent index, stored as one file per tree and reusable across jobs.

    The Parquet table ``manifest`` lists the shards. It is written last and marks the index as
    complete. See :func:`nearest_neighbours` for how invalid and duplicate rows are handled.
    """

    folder: Folder

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        folder: Folder,
        config: TreeSearchConfig = TreeSearchConfig(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> VectorIndex:
        """Index all ``vectors`` in ``folder``, which must be new and shared by all executors."""
        if folder.names():
            raise FileExistsError(f"{folder.path} isn't empty")
        index_uri = folder.uri

        def write_tree(rows: pa.Table, manifest_row: pa.Table) -> pa.Table:
            with create_file(
                _tree_path(index_uri, manifest_row["shard"][0].as_py())
            ) as stream:
                if len(rows):
                    tree = VantageTree.build(
                        rows["id"].to_numpy(), _to_matrix(rows), config.leaf_size
                    )
                    np.savez(buffer := io.BytesIO(), **vars(tree))
                    stream.write(buffer.getbuffer())
            return manifest_row.append_column("vectors", [[len(rows)]])

        with stored(
            _select_valid_vectors(vectors, id_column, vector_column)
        ) as valid_vectors:
            num_shards = _estimate_num_buckets(valid_vectors, config.shard_numbers)
            by_shard = valid_vectors.withColumn(
                "shard", _hash_bucket(num_shards)
            ).groupBy("shard")
            # A shard without vectors gets an empty file, so a missing file is always an error.
            all_shards = folder.spark.range(num_shards).toDF("shard").groupBy("shard")
            manifest = by_shard.cogroup(all_shards).applyInArrow(
                write_tree, _MANIFEST_SCHEMA
            )
            manifest.write.parquet((folder / "manifest").path)
        return cls(folder)

    def nearest(
        self,
        queries: DataFrame,
        config: TreeSearchConfig = TreeSearchConfig(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Search the index lazily, returning the same result as :func:`nearest_neighbours`."""
        spark = queries.sparkSession
        index_uri = self.folder.uri
        num_shards = spark.read.parquet((self.folder / "manifest").path).count()
        valid_queries = materialize(
            _select_valid_vectors(queries, id_column, vector_column)
        )
        num_blocks = _estimate_num_buckets(valid_queries, config.block_numbers)
        # If there are too few blocks to saturate the cluster, replicate them across lanes, each of
        # which searches a subset of the shards.
        num_lanes = min(
            num_shards, math.ceil(get_target_parallelism(spark) / num_blocks)
        )

        def search_lane(block: pa.Table) -> pa.Table:
            trees = _read_trees(
                index_uri, range(block["lane"][0].as_py(), num_shards, num_lanes)
            )
            # Fetch one extra neighbour, since the results may include the query's own vector.
            k = config.neighbours + 1
            indices, *matches = search_forest(
                trees, _to_matrix(block), k, config.factor
            )
            return pa.table(
                [block["id"].take(indices), *matches], ["query_id", "vec_id", "score"]
            )

        lane = F.explode(F.sequence(F.lit(0), F.lit(num_lanes - 1))).alias("lane")
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            valid_queries.select("*", _hash_bucket(num_blocks).alias("block"), lane)
            # Pin the partition count: each row costs far more compute than its size suggests.
            .repartition(num_blocks * num_lanes, "block", "lane")
            .groupBy("block", "lane")
            .applyInArrow(search_lane, _NEIGHBOURS_SCHEMA)
            .filter("vec_id <> query_id")
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= config.neighbours)
        )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    config: TreeSearchConfig = TreeSearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` of each query's neighbours.

    The score is the inner product in double precision; ties go to the smaller id. The vector with
    the query's own id is excluded. If there are too few candidates, all are returned.

    Rows are dropped if the id or vector is null, or the vector is zero or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector
    that sorts first. Other columns are ignored, and the result is empty if either input is empty.

    The index is temporary; build a :class:`VectorIndex` to reuse it across searches.
    """
    with scratch_folder(vectors.sparkSession) as scratch:
        index = VectorIndex.build(vectors, scratch, config, id_column, vector_column)
        return materialize(index.nearest(queries, config, id_column, vector_column))


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the ``exact`` neighbours (from ``factor=1``) in ``retrieved``."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed = df.select(
        df[id_column].cast("long").alias("id"), df[vector_column].alias("vector")
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid = typed.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid.groupBy("id").agg(F.min("vector").alias("vector"))


def _estimate_num_buckets(df: DataFrame, bucket_size: int) -> int:
    """Return the bucket count that gives about ``bucket_size`` padded vector components each."""
    count, max_dim = df.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first()
    return max(1, math.ceil(count * max_dim / bucket_size))


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_buckets))


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten()
    return matrix


def _tree_path(index_uri: str, shard: int) -> str:
    return f"{index_uri}/tree-{shard:08d}.npz"


def _read_trees(index_uri: str, shards: Iterable[int]) -> Iterator[VantageTree]:
    for shard in shards:
        with open_file(_tree_path(index_uri, shard)) as stream:
            payload = stream.read()
        if payload:
            yield VantageTree(**np.load(io.BytesIO(payload)))
