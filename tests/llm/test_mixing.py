import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.llm.jobs import production_mixture, read_table, source_mixture
from millrace.llm.mixing import MixtureConfig, mix_sources, named_weights, plan_mixture
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import DOCUMENT_SCHEMA, table, with_conflicting_columns


def reference_targets(sizes):
    """Allocate the word budget by weight, redistributing excess until no source exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[name] for name in names if name not in capped)
        allocations = {
            name: remaining * weights[name] / total_weight
            for name in names
            if name not in capped
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in allocations
            if allocations[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def assert_valid_mixture(docs, plan):
    sizes, by_source = Counter(), defaultdict(list)
    docs, plan = (
        sorted(rows, key=lambda row: row.doc_id or 0) for rows in (docs, plan)
    )
    for doc, row in zip(docs, plan, strict=True):
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", doc.text or ""))
        sizes[doc.source] += row.size
        by_source[doc.source].append(row)
    for source, target in reference_targets(sizes).items():
        rows = by_source[source]
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        copy_counts = {row.taken / row.size for row in rows if row.size}
        assert all(
            abs(count - target / sizes[source]) < 1 and count <= 3
            for count in copy_counts
        )


def test_job_meets_targets_without_python_udfs(spark, sample_dir):
    plan = source_mixture(spark, sample_dir)
    assert_valid_mixture(
        read_table(spark, sample_dir, "documents").collect(), plan.collect()
    )
    assert not re.search("Python|Arrow", get_physical_plan(plan))


def test_edge_case_rows_and_upsampling_caps(spark, no_broadcast):
    rows = [(1, "a\xa0b c", None, "A"), (2, None, None, "B"), (3, " ", None, "B")]
    rows += [
        (4, "x " * 100_000, None, "a"),
        (None, "y\ty", None, "\uffff"),
        (6, "", None, "A"),
    ]
    rows += [(7, "z z z", None, "😀")] * 2
    rows += [
        (doc_id, "w " * (doc_id % 90), None, [None, "a", "é"][doc_id % 3])
        for doc_id in range(10, 900)
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    plan = plan_mixture(docs, production_mixture())
    assert_valid_mixture(
        docs.collect(), plan.withColumn("taken", F.expr("size * copies")).collect()
    )

    reordered_df = with_conflicting_columns(
        table(no_broadcast, rows[::-1], DOCUMENT_SCHEMA)
    )
    mixed_df = mix_sources(reordered_df, production_mixture())
    assert mixed_df.columns == docs.columns
    expected = [(row.doc_id,) for row in plan.collect() for _ in range(row.copies)]
    assert_rows(mixed_df.select("doc_id"), expected)


def test_sample_has_fixed_size_and_is_weighted_by_importance(spark):
    rows = [(i, "word", "kept", [1, 4, 100, None][i % 4]) for i in range(8000)]
    rows += [(-i, "word", "unwanted", 1) for i in range(1, 2001)]
    docs = table(spark, rows, "doc_id long, text string, source string, quality int")
    config = MixtureConfig(
        named_weights({"kept": 1}), 0.21, importance=lambda _: F.col("quality")
    )
    counts = dict(mix_sources(docs, config).groupBy("quality").count().collect())
    assert sum(counts.values()) == 2100 and counts[100] == 2000 and None not in counts
    assert counts[4] == pytest.approx(80, abs=12)


def test_empty_input(spark):
    assert_rows(
        plan_mixture(table(spark, [], DOCUMENT_SCHEMA), production_mixture()), []
    )
