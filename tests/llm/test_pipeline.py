import pytest

import corpus_pipeline
from millrace.storage import materialize
from tests.compare import assert_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_text,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("item", 40)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 60, language), language, f"source {doc_id % 2}")
    for doc_id, language in enumerate([*SYLLABLES] * 20)
] + [(None, generate_text("nameless", 60), None, None)]
UNKNOWN_LANGUAGE_DOCS = [
    (100, None, "en", None),
    (101, "", None, "x"),
    (102, "Другой язык", None, "x"),
]
DUPLICATE_DOCS = [(110, CLEAN_DOCS[0][1].title(), "en", "x"), CLEAN_DOCS[1]]
CONTAMINATED_DOCS = [
    (
        120,
        f"{generate_text('host', 50)} {BENCHMARK_ITEM.replace(' ', ' new ', 1)}",
        "en",
        "x",
    )
]


@pytest.fixture
def tables(spark, tmp_path):
    benchmark = table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, tables):
    docs = with_conflicting_columns(
        table(
            spark,
            CLEAN_DOCS + UNKNOWN_LANGUAGE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
            DOCUMENT_SCHEMA,
        )
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], tables)))
    _, known_language_df, deduplicated_df, decontaminated_df, mixed_df, tokens_df = (
        results
    )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    doc_columns = ["doc_id", "text", "lang", "source"]
    assert_rows(
        known_language_df.select(doc_columns),
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    )
    assert_rows(deduplicated_df.select(doc_columns), CLEAN_DOCS + CONTAMINATED_DOCS)
    assert_rows(decontaminated_df.select(doc_columns), CLEAN_DOCS)
    assert_rows(
        mixed_df.groupBy("source").count(),
        [("source 0", 41), ("source 1", 17), (None, 3)],
    )
    assert_rows(tokens_df.select("doc_id"), mixed_df.select("doc_id").collect())


def test_language_filter_keeps_short_texts_and_drops_unknown_languages(spark, tables):
    short_docs = [
        (doc_id, generate_text(doc_id, 1 + doc_id // 3 % 3, language), None, "x")
        for doc_id, language in enumerate([*SYLLABLES] * 30, 200)
    ]
    # Synthetic samples of gibberish and non-Latin scripts.
    texts = ["xkqjv", "bzzgk jjxw", "язык", "語言"]
    unknown_docs = [(doc_id, text, None, "x") for doc_id, text in enumerate(texts, 300)]
    docs = table(spark, CLEAN_DOCS + short_docs + unknown_docs, DOCUMENT_SCHEMA)
    assert_rows(
        corpus_pipeline.identify_languages(spark, docs, tables), CLEAN_DOCS + short_docs
    )


def test_empty_corpus(spark, tables):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tables}/documents.parquet")
    assert_rows(corpus_pipeline.run(spark, tables), [])


def test_drops_only_non_alphabetic_documents_when_unlabelled(spark, tables):
    docs = table(
        spark, [(1, "words", None, None), (2, "123", None, None)], DOCUMENT_SCHEMA
    )
    assert_rows(
        corpus_pipeline.identify_languages(spark, docs, tables).select("doc_id"), [(1,)]
    )
