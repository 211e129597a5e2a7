"""Five-stage pipeline that converts raw documents to packed token IDs.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
but the last preserve the input schema, including any extra columns. See the individual operators
for how nulls, duplicate rows and empty tables are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.decontamination import drop_contaminated
from millrace.llm.jobs import (
    train_language_classifier,
    pack_and_verify,
    production_mixture,
    read_table,
    use_small_batches,
)
from millrace.llm.language_id import has_letter, filter_by_language
from millrace.llm.mixing import mix_sources
from millrace.llm.simhash import drop_near_duplicates
from millrace.operators.sizing import repartition_if_needed
from millrace.storage import (
    Folder,
    materialize,
    releasing_intermediates,
    get_shared_folder,
)

MIN_LANGUAGE_SCORE = 0.3


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    Without labelled documents to train on, every document that contains a letter is kept.
    """
    model = train_language_classifier(docs)
    if not model.languages:
        return docs.filter(has_letter(docs["text"]))
    return filter_by_language(repartition_if_needed(docs), model, MIN_LANGUAGE_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest ID in each cluster."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or near match of an item in the ``benchmark`` table."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original ID."""
    return mix_sources(docs, production_mixture())


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: Folder | None = None
) -> DataFrame:
    """Write token shards and return the location and checksum of each row written."""
    return pack_and_verify(docs, output)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: Folder | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet.

    Shards are written to ``output``, which defaults to a new folder under the shared folder.
    Intermediate tables are deleted once the shards are written.
    """
    *transform_stages, (_, write_shards) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with releasing_intermediates(spark):
        for _, stage in transform_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize(
            write_shards(spark, docs, sf_dir, output), get_shared_folder(spark)
        )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed token ids."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token shards")
    arguments = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    manifest_df = run(spark, arguments.tables, Folder(spark, arguments.output))
    n_docs, n_tokens = manifest_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    print(f"{n_docs} documents, {n_tokens} tokens in {arguments.output}")


if __name__ == "__main__":
    main()
