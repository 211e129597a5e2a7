"""Test skew-resistant operators against brute force, with a third of the rows on one hot key."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from millrace.operators.chains import trace_roots
from millrace.operators.funnel import count_stages_reached
from millrace.operators.gaps import measure_gaps
from millrace.operators.logistic import LogisticModel
from millrace.operators.ordered import (
    BLOCK_COLUMN,
    Farthest,
    Max,
    Nearest,
    OrderedGroups,
    TrailingValues,
    WindowFrame,
    Sum,
)
from millrace.operators.peers import compare_with_peers
from millrace.operators.ranges import range_join
from millrace.operators.sketch import CountMinSketch
from millrace.operators.skew import hot_keys, lookup
from millrace.operators.timeline import (
    as_of_join,
    aggregate_events_in_ranges,
    trailing_sums,
)
from millrace.storage import cached
from tests.compare import assert_rows, max_partition_fraction, get_physical_plan
from tests.topics import at

INPUT_SCHEMA = "id INT, key STRING, time TIMESTAMP_NTZ, value INT"


def _rows(num_rows: int, seed: int = 0, keys: int = 40) -> list[tuple]:
    """Generate skewed rows matching :data:`INPUT_SCHEMA`, with tied timestamps and null values."""
    rng = random.Random(seed)
    return [
        (
            row_id,
            "hot" if row_id % 3 == 0 else f"key{rng.randrange(keys)}",
            at(rng.randrange(200)),
            rng.choice([None, *range(-3, 4)]),
        )
        for row_id in rng.sample(range(num_rows), num_rows)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_above_broadcast_threshold_salts_hot_keys(no_broadcast, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    facts_df = no_broadcast.range(30_000, numPartitions=12).selectExpr(key_expr, "id")
    lookup_df = no_broadcast.range(1000).selectExpr("id - id % 2 AS key", "id AS match")
    joined_df = lookup(facts_df, lookup_df, "key", how)
    assert_rows(joined_df, facts_df.join(lookup_df, "key", how).collect())
    hot_key_df = joined_df.filter("key IS NULL" if how == "anti" else "key = 2")
    assert max_partition_fraction(hot_key_df) < 0.5
    regular_key_df = joined_df.filter("key = 7" if how == "anti" else "key = 4")
    assert max_partition_fraction(regular_key_df) == 1


@pytest.mark.parametrize(
    "keys, expected",
    [
        ([], None),
        (["few"] * 19, None),
        ([*"abcdefgh"] * 20, None),
        (["hot"] * 40 + [None] * 20 + ["few"] * 19 + [""], [("hot", 4), (None, 2)]),
    ],
)
def test_hot_keys_evaluates_sample_once(spark, keys, expected):
    read_count = spark.sparkContext.accumulator(0)
    count_reads = F.udf(lambda key: read_count.add(1) or key).asNondeterministic()
    with cached(spark.createDataFrame(zip(keys), "key STRING")) as df:
        hot_keys_df = hot_keys(df.select(count_reads("key").alias("key")), ["key"])
    assert read_count.value == len(keys)
    if expected:
        assert_rows(hot_keys_df, expected)
    else:
        assert hot_keys_df is None


def test_lookup_broadcasts_only_tables_within_threshold(spark):
    facts_df = spark.range(10**7)
    assert "Broadcast" in get_physical_plan(lookup(facts_df, spark.range(10), "id"))
    assert "Broadcast" not in get_physical_plan(
        lookup(facts_df, spark.range(10**9), "id")
    )


def test_fold_over_skewed_groups_matches_window_functions(spark):
    df = spark.createDataFrame(_rows(3000), INPUT_SCHEMA)
    df = df.withColumn("key", F.expr("IF(id % 3 = 1, NULL, key)"))
    groups = OrderedGroups(df, ["key"], ["time", "id"])
    assert (
        groups.rows.groupBy("key", BLOCK_COLUMN).count().agg(F.max("count")).first()[0]
        < 400
    )

    result_df = groups.fold(
        total=Sum("value"),
        highest=Max("id", WindowFrame.BEFORE),
        upcoming=Nearest("value", WindowFrame.AFTER),
        final=Farthest("value", WindowFrame.AFTER),
        recent=TrailingValues("id", 3),
    )
    over_clause = "OVER (PARTITION BY key ORDER BY time, id ROWS BETWEEN"
    expected_df = df.selectExpr(
        "*",
        f"sum(value) {over_clause} UNBOUNDED PRECEDING AND CURRENT ROW)",
        f"max(id) {over_clause} UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"first(value, true) {over_clause} 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
        f"last(value, true) {over_clause} 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
        f"collect_list(struct(id AS value)) {over_clause} 2 PRECEDING AND CURRENT ROW)",
    )
    assert_rows(result_df, expected_df.collect())


def test_as_of_join_matches_latest_change_at_or_before_timestamp(spark):
    rows, changes = _rows(900), _rows(300, seed=1)
    dfs = (
        spark.createDataFrame(data + data[::2], INPUT_SCHEMA)
        for data in (rows, changes)
    )
    joined_df = as_of_join(*dfs, "key", "time", "id", into="change")

    def get_latest_change_id(key, time):
        return max(
            ((t, n) for n, k, t, _ in changes if k == key and t <= time), default=[None]
        )[-1]

    assert_rows(
        joined_df.select("id", "change.id"),
        [(n, get_latest_change_id(k, t)) for n, k, t, _ in rows],
    )


def test_aggregates_events_in_overlapping_ranges(spark):
    events = _rows(600)
    ranges = [(n, key, start, at(n % 200)) for n, key, start, _ in _rows(500, seed=1)]
    result_df = aggregate_events_in_ranges(
        spark.createDataFrame(
            ranges, "id INT, key STRING, start TIMESTAMP_NTZ, end TIMESTAMP_NTZ"
        ),
        spark.createDataFrame(events, INPUT_SCHEMA),
        {"events": F.lit(1)},
    )
    expected = [
        (range_id, len(times), min(times), max(times))
        for range_id, key, start, end in ranges
        if (times := [t for _, k, t, _ in events if k == key and start <= t <= end])
    ]
    assert_rows(result_df, expected)


def test_trailing_sums_include_both_bounds_and_all_ties(spark):
    rows = _rows(900)
    df = spark.createDataFrame(rows, INPUT_SCHEMA)
    result_df = trailing_sums(df, "key", "time", "id", 10, {"total": F.col("id")})

    def compute_expected_sum(key, time):
        return sum(
            n
            for n, k, t, _ in rows
            if k == key and 0 <= (time - t).total_seconds() <= 10
        )

    assert_rows(
        result_df,
        [(n, key, time, compute_expected_sum(key, time)) for n, key, time, _ in rows],
    )


def test_peer_comparison_matches_self_join(no_broadcast):
    rows = [
        (n, key, f"owner{n % 4 // 3}", value or 0)
        for n, key, _, value in _rows(600, keys=150)
    ]
    df = no_broadcast.createDataFrame(
        rows, "id INT, key STRING, owner STRING, value INT"
    )
    expected = []
    for row_id, key, owner, value in rows:
        peers = [v for _, k, o, v in rows if k == key and o != owner]
        num_lower = sum(peer < value for peer in peers)
        expected.append(
            (row_id, key, owner, value, len(peers), num_lower, max(peers, default=None))
        )
    assert_rows(compare_with_peers(df, ["key"], "owner", "value", sample=df), expected)


def test_range_join_is_planned_as_equi_join(no_broadcast):
    points = [-(2**31), -4097, -17, -1, 0, 15, 16, 4095, 4096, 70_000, 2**31 - 1]
    ranges = [(low, high) for low in [None, *points] for high in [None, *points]]
    values_df = no_broadcast.createDataFrame(zip([None, *points]), "value INT")
    ranges_df = no_broadcast.createDataFrame(ranges, "low INT, high INT")
    joined_df = range_join(values_df, "value", ranges_df, "low", "high")
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)
    expected = [
        (value, low, high)
        for value in points
        for low, high in ranges
        if (low is None or low <= value) and (high is None or value < high)
    ]
    assert_rows(joined_df, expected)


def test_measures_gaps_across_blocks(spark):
    sequences = {
        "one": [5],
        "wide": [-3, 0, 0, 1, 2**20 - 1, 2**20, 2**20 + 2, 2**42, 2**60],
    }
    sequences["dense"] = sorted(random.Random(5).sample(range(-500, 500), 980))
    rows = [(key, number) for key, numbers in sequences.items() for number in numbers]
    expected = []
    for key, numbers in sequences.items():
        gaps = [b - a - 1 for a, b in pairwise(numbers) if b - a > 1]
        expected.append(
            (key, numbers[0], numbers[-1], len(gaps), sum(gaps), max(gaps, default=0))
        )
    df = spark.createDataFrame(rows, "key STRING, number BIGINT")
    assert_rows(measure_gaps(df, ["key"], "number"), expected)


def test_funnel_counts_stages_in_order_across_days(spark):
    day = 86_400
    journeys = {
        "all at once": ([(0, "c"), (0, "b"), (0, "a")], 3),
        "over days": ([(0, "a"), (day, "c"), (day + 1, "b"), (3 * day, "c")], 3),
        "too early": ([(0, "b"), (day, "a"), (day, "c")], 1),
        "never began": ([(0, "b"), (1, "x")], 0),
    }
    rows = [
        (key, at(time), step)
        for key, (steps, _) in journeys.items()
        for time, step in steps
    ]
    events_df = spark.createDataFrame(
        rows * 2, "key STRING, time TIMESTAMP_NTZ, step STRING"
    )
    result_df = count_stages_reached(
        events_df, ["key"], "time", "step", ["a", "b", "c"]
    )
    assert_rows(
        result_df, [(key, num_stages) for key, (_, num_stages) in journeys.items()]
    )


def test_trace_roots_handles_long_chains_and_cycles(spark):
    rng = random.Random(3)
    parents = {node: rng.choice([None, -1, *range(200)]) for node in range(200)}
    parents |= {200: None} | {node: node - 1 for node in range(201, 500)}
    parents |= {500: 500, 501: 502, 502: 501, 503: 502}

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    edges_df = spark.createDataFrame(parents.items(), "id INT, parent INT")
    assert_rows(
        trace_roots(edges_df, "id", "parent"),
        [(node, *find_root_and_depth(node)) for node in parents],
    )


def test_sketch_with_collisions_has_bounded_size_and_never_underestimates(spark):
    rows = _rows(3000, keys=500)
    df = spark.createDataFrame([*rows, (0, None, None, 0)], INPUT_SCHEMA)
    count_min = CountMinSketch(3, 64)
    sketch_df = count_min.summarize(df, "key")
    assert sketch_df.count() <= 3 * 64
    assert spark.range(1).select(count_min.total(sketch_df)).first()[0] == len(rows)
    estimates = dict(
        count_min.estimate(sketch_df, df.select("key"), "key", "estimate").collect()
    )
    exact_counts = Counter(key for _, key, _, _ in rows)
    assert all(
        count <= estimates[key] < count + 100 for key, count in exact_counts.items()
    )


def test_saved_logistic_model_recovers_true_probabilities_despite_outliers(
    spark, folder
):
    probability_expr = "1 / (1 + exp((50 - id % 101) / 10))"
    mark_expr = "CASE id % 50 WHEN 0 THEN 2e9 WHEN 1 THEN double('NaN') ELSE id % 101 END AS mark"
    training_df = spark.range(50_000).selectExpr(
        mark_expr, f"rand(1) < {probability_expr} AS passed"
    )
    LogisticModel.train(training_df, ["mark"], "passed").save(
        spark, (folder / "model").path
    )
    model = LogisticModel.load(spark, (folder / "model").path)
    assert (
        spark.range(101)
        .selectExpr(f"max(abs({model.sql('id')} - {probability_expr}))")
        .first()[0]
        < 0.1
    )
