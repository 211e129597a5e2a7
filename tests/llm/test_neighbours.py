import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from millrace.llm import vptree
from millrace.llm.jobs import nearest_embeddings, read_table
from millrace.llm.neighbours import (
    TreeSearchConfig,
    VectorIndex,
    nearest_neighbours,
    recall,
)
from millrace.llm.vptree import VantageTree, search_forest
from tests.compare import assert_rows
from tests.llm.corpus import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: math.sumprod(vectors[query_id], vectors[vec_id])
            for vec_id in {*vectors} - {query_id}
        }
        top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("dimensions", [1, 3, 32])
def test_factor_one_is_exact_with_ties_and_unequal_norms(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.choice([-3.0, -1, 1, 2], (900, dimensions)) * rng.integers(
        1, 4, (900, 1)
    )
    ids = rng.permutation(900)
    query_indices, neighbour_ids, scores = VantageTree.build(ids, vectors, 4).search(
        vectors[:50], 7, factor=1
    )
    for i, dot_products in enumerate(vectors[:50] @ vectors.T):
        top_k = np.lexsort([ids, -dot_products])[:7]
        assert neighbour_ids[query_indices == i].tolist() == ids[top_k].tolist()
        assert scores[query_indices == i].tolist() == dot_products[top_k].tolist()


@pytest.fixture
def visits(monkeypatch):
    """Return a list of counters whose last entry is incremented each time a query scans a leaf."""
    counts = []
    original_scan = vptree._SearchState._scan

    def counting_scan(state, leaf, active):
        counts[-1] += len(active)
        original_scan(state, leaf, active)

    monkeypatch.setattr(vptree._SearchState, "_scan", counting_scan)
    return counts


def generate_unit_vectors(count, dimensions=4):
    vectors = np.random.default_rng(0).normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_prunes_most_leaves_and_larger_factor_prunes_more(visits):
    vectors = generate_unit_vectors(4096)
    tree = VantageTree.build(np.arange(4096), vectors, 16)
    results = []
    for factor in (1, TreeSearchConfig().factor):
        visits.append(0)
        results.append(set(zip(*tree.search(vectors[:100], 20, factor)[:2])))
    assert visits[1] < visits[0] < 0.2 * 100 * 256
    assert len(results[0] & results[1]) >= 0.9 * len(results[0])


def test_results_from_earlier_trees_prune_later_ones(visits):
    vectors = generate_unit_vectors(16_384)
    trees = [
        VantageTree.build(ids, vectors[ids], 8)
        for ids in np.arange(16_384).reshape(16, -1)
    ]
    visits.append(0)
    for tree in trees:
        tree.search(vectors[:100], 20, factor=1)
    visits.append(0)
    query_indices, ids, _ = search_forest(trees, vectors[:100], 20, factor=1)
    assert visits[1] < visits[0] / 3
    assert (
        ids.tolist() == np.argsort(-vectors[:100] @ vectors.T)[:, :20].ravel().tolist()
    )
    approximate = search_forest(trees, vectors[:100], 20, TreeSearchConfig().factor)
    assert len(set(zip(query_indices, ids)) & set(zip(*approximate[:2]))) >= 0.9 * len(
        ids
    )


@pytest.mark.parametrize("stretch", [3, 4, 10])
def test_approximate_search_maintains_recall_with_large_norm_outliers(stretch):
    vectors = generate_unit_vectors(8000, 64)
    config = TreeSearchConfig()
    vectors[999::1000] *= stretch
    shards = np.arange(8000).reshape(2, -1)
    trees = [VantageTree.build(ids, vectors[ids], config.leaf_size) for ids in shards]
    query_indices, ids, _ = search_forest(trees, vectors[:100], 20, config.factor)
    exact = np.argsort(-vectors[:100] @ vectors.T)[:, :20]
    assert (exact[query_indices] == ids[:, None]).sum() >= 0.99 * exact.size


def test_job_is_exact_with_large_norm_outlier(spark, tmp_path):
    points = (generate_unit_vectors(2000, 64) * 100).round()
    points[7] *= 3
    vectors = dict(enumerate(points.tolist()))
    table(spark, [*vectors.items()], VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    exact = brute_force_neighbours(vectors, range(0, 2000, 20), 20)
    assert_rows(nearest_embeddings(spark, str(tmp_path)), exact)


def test_persisted_index_supports_queries_of_any_dimension(spark, folder):
    vectors = table(
        spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [-1.0])], VECTOR_SCHEMA
    )
    config = TreeSearchConfig(neighbours=2, shard_numbers=1)
    VectorIndex.build(vectors, folder, config)
    queries = table(spark, [(8, [2.0]), (9, [1.0, 3.0, 5.0])], VECTOR_SCHEMA)
    expected = [(8, 1, 1, 2.0), (8, 2, 2, 0.0), (9, 1, 2, 3.0), (9, 2, 1, 1.0)]
    assert_rows(VectorIndex(folder).nearest(queries, config), expected)
    with pytest.raises(FileExistsError):
        VectorIndex.build(vectors, folder)
    (folder / folder.names()[-1]).remove()
    with pytest.raises(PythonException, match="FileNotFoundError"):
        VectorIndex(folder).nearest(queries, config).collect()


def test_edge_case_rows_across_many_shards(no_broadcast):
    vectors = {
        vec_id: [float(vec_id % 5 - 2), float(vec_id % 3), 1.0] for vec_id in range(60)
    }
    vectors |= {vec_id: [1.0, 1.0, 1.0] for vec_id in range(100, 130)} | {
        -1: [9.0, 0.0, 0.0]
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [None, 9.0, 9.0],
        [math.nan, 9.0, 9.0],
        [math.inf, 9.0, 9.0],
    ]
    rows = [*(vectors | {-1: [9.0]}).items(), (7, vectors[7]), (None, [9.0] * 3)]
    rows = with_conflicting_columns(
        table(no_broadcast, [*rows, *enumerate(invalid_vectors, 200)], VECTOR_SCHEMA)
    )
    config = TreeSearchConfig(
        neighbours=5, factor=1, shard_numbers=60, block_numbers=90, leaf_size=2
    )
    assert_rows(
        nearest_neighbours(rows, rows, config),
        brute_force_neighbours(vectors, vectors, 5),
    )
    subset_df = rows.filter("vec_id IN (1, 2)")
    assert_rows(
        nearest_neighbours(subset_df, subset_df), [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]
    )
    assert_rows(nearest_neighbours(rows, rows.limit(0)), [])
    assert_rows(nearest_neighbours(rows.limit(0), rows), [])


def test_job_has_high_recall_against_brute_force(spark, sample_dir):
    embeddings_df = read_table(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors = dict(embeddings_df.collect())
    exact = list(
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    )
    result_df = nearest_embeddings(spark, sample_dir).cache()
    assert result_df.count() == len(exact)
    assert recall(result_df, table(spark, exact, RESULT_SCHEMA)) >= 0.99
    for row in result_df.collect():
        assert row.score == pytest.approx(
            math.sumprod(vectors[row.query_id], vectors[row.vec_id])
        )
