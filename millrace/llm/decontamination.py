"""Detect benchmark items in a corpus, including reformatted or partly reworded copies.

The benchmark is indexed (see :mod:`millrace.llm.cgk`) and sent to the tasks that scan the corpus,
so the documents are never shuffled and no text or passage can become a hot key.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import as_strings, folding_table, text_slices
from millrace.llm.cgk import EditIndex
from millrace.storage import materialize

_MAX_BATCH_BYTES = 1 << 20
_MATCHES_TYPE = "array<struct<item_id: long, start: long, end: long, edits: long>>"
_MATCH_FIELDS = ("item_id", "start", "end", "edits")


@dataclass(frozen=True)
class EditSearchConfig:
    """Settings for approximate matching of benchmark items.

    Texts are compared as sequences of words, which are lowercased runs of letters and digits.

    Attributes:
        edit_rate: the maximum edit distance as a fraction of the item's word count, rounded down.
            An edit inserts, deletes or replaces a word.
        recall: the minimum recall at the maximum edit distance. Recall is higher for fewer edits,
            and exact matches are always found. There are no false positives.
        shard_chars: the approximate number of benchmark characters held in memory and sent to the
            executors at a time. A larger benchmark takes one pass over the corpus per shard.
        seed: the random seed for the embeddings and the sampled steps.
    """

    edit_rate: float = 0.25
    recall: float = 0.99
    shard_chars: int = 8_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate <= 0.5 and 0 < self.recall < 1 and self.shard_chars > 0
        ):
            raise ValueError(
                "need 0 <= edit_rate <= 0.5, 0 < recall < 1 and shard_chars > 0"
            )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: EditSearchConfig = EditSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Search the full text of each row of ``docs`` and return its ``doc_id`` and ``matches``.

    ``benchmark`` has the columns ``item_id`` (an integer) and ``text``. Each match contains the
    ``item_id``, the zero-based code point offsets ``start`` and ``end`` (exclusive), and the
    number of ``edits``. Matches are sorted. When matches of the same item overlap or are nearly
    adjacent, only the one with the fewest edits is returned, with ties going to the earliest.

    Documents and items whose text is null or has no words never match, and an empty benchmark
    gives no matches. Null ids pass through. Duplicate documents are preserved, duplicate items
    count once, and other columns are ignored.
    """
    df = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    return _with_matches(df, F.col("text"), benchmark, config).drop("text")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: EditSearchConfig = EditSearchConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that have no :func:`find_benchmark_items` matches."""
    df = docs.select(F.struct("*").alias("row"))
    matches_df = _with_matches(df, F.col("row")[text_column], benchmark, config)
    return matches_df.filter(F.size("matches") == 0).select("row.*")


def _with_matches(
    df: DataFrame, text: Column, benchmark: DataFrame, config: EditSearchConfig
) -> DataFrame:
    items = (
        benchmark.filter("text <> ''")
        .select(F.col("item_id").cast("long"), "text")
        .distinct()
    )
    total_chars = items.select(F.sum(F.length("text"))).first()[0] or 0
    num_shards = math.ceil(total_chars / config.shard_chars)
    df = df.withColumn("matches", F.array().cast(_MATCHES_TYPE))
    for i in range(num_shards):
        if i:
            # Materialize the previous pass so executors can free its index before loading the next.
            df = materialize(df)
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == i
        ).toArrow()
        matches = _build_matches_column(
            text, shard.sort_by([(name, "ascending") for name in items.columns]), config
        )
        df = df.withColumn("matches", F.sort_array(F.concat("matches", matches)))
    return df


def _build_matches_column(
    text: Column, items: pa.Table, config: EditSearchConfig
) -> Column:
    item_ids = items["item_id"].to_pylist()
    alphabet = folding_table("LMN")
    index = EditIndex(
        as_strings(items["text"]),
        alphabet,
        config.edit_rate,
        config.recall,
        config.seed,
    )

    @F.arrow_udf(_MATCHES_TYPE)
    def benchmark_matches(texts: pa.Array) -> pa.Array:
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for batch in text_slices(texts, _MAX_BATCH_BYTES):
            for row_idx, item_idx, *match_fields in index.search(
                as_strings(texts[batch])
            ):
                matches[batch.start + row_idx].append(
                    (item_ids[item_idx], *match_fields)
                )
        return pa.array(
            matches, pa.list_(pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.int64())))
        )

    return benchmark_matches(text)
