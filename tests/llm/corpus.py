"""Synthetic text and small DataFrames for testing the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": "th e an ing er ou wh sh ly ed".split(),
    "de": "sch ung ei ü ch keit ver zu ß pf".split(),
    "fr": "é eau oi que ç è aux ment ier le".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row key host path rule verdict matches size rank copies random importance fingerprint
    identity count stays label hash place tree id vector message parent level lines""".split()


def generate_text(seed: object, num_words: int, language: str = "en") -> str:
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions, cached to make repeated reads cheap."""
    return spark.createDataFrame(rows, schema).coalesce(3).cache()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )
