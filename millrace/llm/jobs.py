"""Jobs that run the corpus operators on stored tables with production settings.

Each job takes a Spark session and a directory containing these Parquet tables:

- ``documents``: doc_id, text, lang, source
- ``benchmark``: item_id, text
- ``pages``: page_id, url, html
- ``embeddings``: vec_id, embedding
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import find_benchmark_items
from millrace.llm.language_id import LanguageModel, fit_language_model
from millrace.llm.mixing import MixtureConfig, round_robin_weights, plan_mixture
from millrace.llm.neighbours import TreeSearchConfig, nearest_neighbours
from millrace.llm.simhash import near_duplicate_components
from millrace.llm.style_tree import extract_main_text
from millrace.llm.token_shards import read_token_shards, write_token_shards
from millrace.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from millrace.operators.sizing import repartition_if_needed
from millrace.storage import Folder, create_run_folder

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
QUERY_ID_INTERVAL = 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits small rows. With documents, each batch would be copied several times,
    off-heap and in the Python worker, and neither releases that memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "3m")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and closest match."""
    docs = repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    matches_df = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    closest_expr = (
        "array_min(transform(matches, m -> struct(m.edits, m AS copy))).copy AS closest"
    )
    return matches_df.selectExpr("*", closest_expr).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(array_distinct(matches.item_id)) AS n_items",
        "closest.item_id",
        "closest.edits",
        "closest.start AS span_start",
        "closest.end AS span_end",
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching URL rule and verdict."""
    rule_structs = [F.struct(*map(F.lit, rule)) for rule in URL_RULES.items()]
    rules_df = (
        spark.range(1).select(F.inline(F.array(*rule_structs))).toDF("rule", "verdict")
    )
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(urls, rules_df).drop("url")


def held_out() -> Column:
    """Return a predicate that selects the 25% of documents held out from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_language_classifier(docs: DataFrame) -> LanguageModel:
    """Train a language classifier on the labelled documents outside the holdout set."""
    use_small_batches(docs.sparkSession)
    return fit_language_model(docs.filter(~held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging held-out documents for model evaluation."""
    docs = read_table(spark, data_dir, "documents")
    prediction = train_language_classifier(docs).predict(F.col("text")).alias("guess")
    return (
        repartition_if_needed(docs.select("doc_id", "text"))
        .select("doc_id", held_out().alias("held_out"), prediction)
        .selectExpr("doc_id", "held_out", "guess.language AS lang_pred", "guess.score")
    )


def pack_and_verify(
    docs: DataFrame, folder: Folder | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token shards and read them back for verification.

    Returns each document's offset in the token stream and a checksum of its token ids. By default,
    shards are written to a new run folder under the shared folder, and the tokenizer is loaded
    from ``$TOKENIZER_DIR``.
    """
    use_small_batches(docs.sparkSession)
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    folder = folder or create_run_folder(docs.sparkSession, "tokens")
    write_token_shards(docs, folder, tokenizer_path, END_OF_DOCUMENT)
    tokens_df = read_token_shards(folder, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids; see :func:`pack_and_verify`."""
    return pack_and_verify(read_table(spark, data_dir, "documents"))


def production_mixture() -> MixtureConfig:
    """Return the config for a corpus-sized mixture with up to three copies of each document."""
    return MixtureConfig(round_robin_weights(SOURCE_WEIGHTS), budget=1.0, max_copies=3)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled size, in words."""
    plan = plan_mixture(read_table(spark, data_dir, "documents"), production_mixture())
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product, using every twentieth id as a query."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_INTERVAL == 0)
    return nearest_neighbours(queries, vectors, TreeSearchConfig(factor=1))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return near_duplicate_components(docs).withColumn("fingerprint", fingerprint_hex)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted = extract_main_text(
        repartition_if_needed(read_table(spark, data_dir, "pages"))
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
