import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.arrays import folding_table
from millrace.llm.jobs import document_languages, train_language_classifier, read_table
from millrace.llm.language_id import (
    SpectrumFeaturizer,
    TrainingConfig,
    fit_language_model,
    filter_by_language,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELLED_DOCS = [
    (doc_id, generate_text(doc_id, 3 + doc_id, language), language, "s")
    for doc_id, language in enumerate([*SYLLABLES] * 40)
]


def reference_kernel(text_a, text_b):
    ngrams_a, ngrams_b = (
        {
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        }
        for text in (text_a, text_b)
    )
    return len(ngrams_a & ngrams_b) / (len(ngrams_a) * len(ngrams_b)) ** 0.5


def test_feature_dot_products_match_blended_spectrum_presence_kernel():
    texts = ["the cat", "a hat that sat", "zz"]
    features = SpectrumFeaturizer(folding_table("LM"), 3, 20).features(
        texts, np.arange(1 << 20)
    )
    expected = [
        [reference_kernel(text_a, text_b) for text_b in texts] for text_a in texts
    ]
    assert features @ features.T == pytest.approx(np.array(expected), abs=1e-6)


def test_matches_kernel_ridge_regression_when_all_rows_are_landmarks(spark):
    rows = LABELLED_DOCS[:9]
    config = TrainingConfig(longest_ngram=3, hash_bits=22)
    model = fit_language_model(table(spark, rows, DOCUMENT_SCHEMA), config)
    texts = [row[1] for row in rows]
    kernel = np.array(
        [[reference_kernel(text_a, text_b) for text_b in texts] for text_a in texts]
    )
    targets = np.array(
        [[row[2] == language for language in model.languages] for row in rows]
    )
    expected = kernel @ np.linalg.solve(
        kernel + config.ridge * np.eye(len(rows)), targets
    )
    outputs = model.spectrum.features(texts, model.columns) @ model.weights
    assert outputs == pytest.approx(expected, abs=0.01)


def test_edge_case_rows(spark):
    invalid_rows = [
        (1, None, "xx", None),
        (2, "123", "yy", None),
        (3, "text", None, None),
    ]
    training_df = with_conflicting_columns(
        table(spark, [*LABELLED_DOCS, *LABELLED_DOCS, *invalid_rows], DOCUMENT_SCHEMA)
    )
    model = fit_language_model(training_df, TrainingConfig(max_rows=150, landmarks=50))
    assert model.languages == ["de", "en", "fr"]
    padded_text = "1 " * 400_000 + generate_text("late", 80, "fr")
    uppercase_text = generate_text("new", 30, "de").upper()
    texts = [
        None,
        "",
        "12 + 3 😀",
        "Это текст на другом языке",
        uppercase_text,
        padded_text,
    ]
    docs = with_conflicting_columns(
        table(spark, [*enumerate(texts)], "doc_id long, text string")
    )
    predictions = dict(docs.select("doc_id", model.predict(F.col("text"))).collect())
    assert [predictions[doc_id] for doc_id in range(3)] == [("und", 0.0)] * 3
    assert [predictions[4].language, predictions[5].language] == ["de", "fr"]
    assert_rows(
        filter_by_language(docs, model, 0.3), docs.filter("doc_id >= 4").collect()
    )
    assert_rows(filter_by_language(docs, model, 0.3, ["fr"]).select("doc_id"), [(5,)])


def test_training_ignores_duplicates_and_non_alphabetic_rows(spark):
    distinct_df = table(spark, LABELLED_DOCS[:30], DOCUMENT_SCHEMA).select(
        "text", "lang"
    )
    duplicates_df = spark.range(20_000).select(F.lit(LABELLED_DOCS[1][1]), F.lit("de"))
    numeric_df = spark.range(20_000).select(F.col("id").cast("string"), F.lit("fr"))
    config = TrainingConfig(max_rows=24, landmarks=12)
    model = fit_language_model(
        distinct_df.union(duplicates_df).union(numeric_df), config
    )
    assert model.languages == ["de", "en", "fr"]
    assert model.weights == pytest.approx(
        fit_language_model(distinct_df, config).weights, abs=1e-5
    )


def test_training_excludes_held_out_documents(spark):
    held_out = [row for row in LABELLED_DOCS if zlib.crc32(b"%d" % row[0]) % 4 == 2]
    docs = table(spark, held_out, DOCUMENT_SCHEMA)
    predictions = docs.select(
        train_language_classifier(docs).predict(F.col("text"))
    ).distinct()
    assert predictions.collect() == [(("und", 0.0),)]


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
