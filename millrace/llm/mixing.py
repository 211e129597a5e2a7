"""Mixing sources to target weights by Pareto order sampling, with built-in functions only.

If a source's target is 2.4 times its size, every document first gets two guaranteed copies. For
the remaining 0.4, each document gets an inclusion probability p proportional to its importance and
a deterministic random number u, and is ranked by u/(1-u) divided by p/(1-p) (Rosén, 1997). The
sample is a prefix of that ranking. Its size is fixed in words, so a source misses its target by at
most half a document, which independent sampling can't guarantee.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.skew import lookup
from millrace.storage import materialize, stored

_WORD = r"[^\x20\x09-\x0D]+"


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted sources."""
    weight = F.lit(default)
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), value).otherwise(weight)
    return weight


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.array(*map(F.lit, weights))[source_index % len(weights)]


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration of the target mixture. Sizes are in words, split on ASCII whitespace.

    Attributes:
        weight: an expression over the ``source`` column of a table with one row per source.
            Sources with a null or non-positive weight are excluded.
        budget: the size of the mixture, as a multiple of the total input size.
        max_copies: maximum copies of any document. A source's shortfall under this cap is
            redistributed to the other sources by weight.
        importance: maps a document's size to its relative probability of an extra copy within its
            source. It may also reference the documents' own columns. Documents with null or
            non-positive importance are sampled last. The default slightly favours longer documents.
        seed: seed for the random numbers, which otherwise depend only on a document's id and size.
    """

    weight: Column
    budget: float = 1.0
    max_copies: int = 3
    importance: Callable[[Column], Column] = F.log1p
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError("need budget >= 0 and max_copies >= 1")


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the number of copies of each row of ``docs`` in the mixture.

    ``docs`` must have ``doc_id``, ``source`` and ``text``. The output columns are ``doc_id``,
    ``source``, ``size``, ``source_size``, the source's ``target`` and ``copies``.

    A null text has size 0, and a source without words gets no copies. Null is treated as a regular
    source. Rows of a source with the same id (including null) and size are counted separately but
    sampled together. Other columns are ignored; empty input gives empty output.
    """
    sizes = materialize(_compute_document_sizes(docs, config))
    plan = _with_copy_counts(sizes, _compute_quotas(sizes, config))
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its copy count from :func:`plan_mixture`.

    The plan reduces to a few values per source, so applying it doesn't shuffle the texts.
    """
    with stored(_compute_document_sizes(docs, config)) as sizes:
        quotas = _compute_quotas(sizes, config)
    plan = _with_copy_counts(
        _compute_document_sizes(docs, config, F.struct("*").alias("row")), quotas
    )
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _compute_document_sizes(
    docs: DataFrame, config: MixtureConfig, *extra_columns: Column
) -> DataFrame:
    size = F.regexp_count(F.coalesce(docs["text"], F.lit("")), F.lit(_WORD)).cast(
        "long"
    )
    raw_importance = F.nanvl(config.importance(size).cast("double"), F.lit(0.0))
    importance = F.greatest(raw_importance, F.lit(0.0)).alias("importance")
    sizes = docs.select(
        "doc_id", "source", size.alias("size"), importance, *extra_columns
    )
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "size"), 12
    )
    return sizes.withColumn("random", (random_bits + 0.5) / 2.0**52)


def _compute_source_targets(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per source with its target size, split into whole copies and a remainder."""
    sources = (
        sizes.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            # Decimal sums are order-independent, which keeps reruns deterministic.
            F.sum(F.expr("size * importance").cast("decimal(38, 10)")).alias("mass"),
            F.ceil(F.sqrt(F.count("*"))).alias("bins"),
        )
        .withColumn("weight", F.greatest(config.weight.cast("double"), F.lit(0.0)))
        .withColumn("cap", F.expr("IF(weight > 0, source_size, 0)") * config.max_copies)
    )
    # Water-filling: sources reach their caps in this order. For any prefix assumed to be capped,
    # the remaining budget per unit weight is at most the true level; the correct prefix attains it.
    fill_order = Window.orderBy(F.expr("try_divide(cap, weight)"), "source")
    preceding = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_budget = F.sum("source_size").over(all_rows) * float(config.budget)
    words_left = word_budget - F.coalesce(F.sum("cap").over(preceding), F.lit(0))
    weight_left = F.sum("weight").over(all_rows) - F.coalesce(
        F.sum("weight").over(preceding), F.lit(0)
    )
    return (
        sources.withColumn("level", F.try_divide(words_left, weight_left))
        .withColumn(
            "target", F.least("cap", F.max("level").over(all_rows) * F.col("weight"))
        )
        .withColumn(
            "whole", F.expr("int(coalesce(try_divide(target, source_size), 0))")
        )
        .withColumn("rest", F.expr("target - whole * source_size"))
        .withColumn("rate", F.expr("coalesce(try_divide(rest, double(mass)), 0)"))
        .withColumn("key", F.struct("source"))
        .select("key", "source_size", "target", "whole", "rest", "rate", "bins")
    )


def _with_pareto_rank(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join the source targets and add ``rank``, the Pareto odds ratio mapped to [0, ``bins``].

    Documents with inclusion probability >= 1 rank below that range and those with probability <= 0
    above it, each in random order.
    """
    rank_expr = """bins * CASE WHEN chance >= 1 THEN random - 1
                          WHEN chance <= 0 THEN random + 1
                          ELSE 1 / (1 + chance / (1 - chance) / (random / (1 - random))) END"""
    joined = lookup(sizes.withColumn("key", F.struct("source")), targets, "key")
    return joined.withColumn("chance", F.expr("rate * importance")).withColumn(
        "rank", F.expr(rank_expr)
    )


def _compute_quotas(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the source targets with ``cutoff``, the rank below which documents get an extra copy.

    To avoid sorting a whole source, a histogram of its ranks locates the bin containing the cutoff,
    and only that bin is sorted. For a source of n rows, both have about sqrt(n) rows.
    """
    with stored(_compute_source_targets(sizes, config)) as targets:
        ranked = (
            _with_pareto_rank(sizes, targets)
            .filter("rest > 0")
            .withColumn("bin", F.floor("rank"))
        )
        histogram = ranked.groupBy("key", "rest", "bin").agg(
            F.sum("size").alias("size")
        )
        boundary_bins = (
            histogram.withColumn("earlier", _cumulative_size_before("bin"))
            .filter("earlier <= rest AND rest < earlier + size")
            .selectExpr("key", "bin", "rest - earlier AS missing")
        )
        with stored(boundary_bins) as boundary_bins:
            boundary_rows = lookup(ranked, boundary_bins, ["key", "bin"], "inner")
            cutoffs = (
                boundary_rows.groupBy("key", "bin", "missing", "rank")
                .agg(F.sum("size").alias("size"))
                .withColumn(
                    "drawn",
                    _cumulative_size_before("rank") + F.col("size") / 2
                    < F.col("missing"),
                )
                .groupBy("key")
                .agg(F.expr("min(IF(drawn, bin + 1, rank)) AS cutoff"))
            )
            return materialize(targets.join(cutoffs, "key", "left"))


def _cumulative_size_before(order_column: str) -> Column:
    return F.sum("size").over(Window.partitionBy("key").orderBy(order_column)) - F.col(
        "size"
    )


def _with_copy_counts(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    return _with_pareto_rank(sizes, quotas).withColumn(
        "copies", F.expr("whole + IF(rank < cutoff, 1, 0)")
    )
