"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct character n-grams, of
all lengths up to a limit, that two texts share, normalised so that self-similarity is 1. Languages
are fitted one-vs-rest on the kernel values against a small set of landmark texts (the
Nyström method).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrays import as_strings, fold, folding_table
from millrace.storage import stored

UNDETERMINED = "und"

_MAX_BATCH_TEXTS = 32
_MAX_BATCH_CHARS = 1 << 18
_MULTIPLIER = np.uint32(0x9E3779B1)
# Each training task returns a landmarks-by-landmarks matrix, so keep the task count low.
_FITTING_TASKS = 8
_OVERSAMPLING = 1.5
# Oversampling alone would often leave small per-label quotas unfilled.
_EXTRA_SAMPLE_ROWS = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for a :class:`LanguageModel`.

    Attributes:
        max_rows: maximum number of labelled texts to train on. Each language gets an equal quota,
            filled by the distinct texts with the smallest hashes.
        landmarks: number of training texts used as landmarks, also split equally by language.
            Must be at least the number of languages.
        longest_ngram: maximum n-gram length in characters; all lengths from 1 up are used.
        hash_bits: width of the n-gram hash in bits.
        ridge: regularisation strength.
    """

    max_rows: int = 8000
    landmarks: int = 384
    longest_ngram: int = 4
    hash_bits: int = 16
    ridge: float = 0.05


@dataclass(frozen=True, eq=False)
class SpectrumFeaturizer:
    """The kernel's feature map. Case-insensitive; non-letters are treated as spaces."""

    alphabet: np.ndarray
    longest_ngram: int
    hash_bits: int

    def ngrams(self, text: str) -> np.ndarray:
        """Return a boolean mask of the n-gram hashes present in the text."""
        present = np.zeros(1 << self.hash_bits, bool)
        text = f" {text} "
        for start in range(0, len(text), _MAX_BATCH_CHARS):
            codes = fold(
                text[start : start + _MAX_BATCH_CHARS + self.longest_ngram],
                self.alphabet,
            )
            hashes = np.ones(len(codes) + 1, np.uint32)
            for offset in range(self.longest_ngram):
                hashes = (hashes[:-1] + codes[offset:]) * _MULTIPLIER
                present[(hashes >> (32 - self.hash_bits)).astype(np.intp)] = True
        return present

    def features(self, texts: Sequence[str], columns: np.ndarray) -> np.ndarray:
        """Return ``columns`` of the L2-normalised vectors whose inner products are the kernel."""
        matrix = np.empty((len(texts), len(columns)), np.float32)
        for row, text in zip(matrix, texts):
            present = self.ngrams(text)
            scale = np.float32(np.count_nonzero(present) ** -0.5)
            np.multiply(present.take(columns, mode="clip"), scale, out=row)
        return matrix


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted classifier. Its size depends on hash width and language count, not corpus size.

    Attributes:
        languages: the learned labels, sorted.
        columns: the n-gram hashes present in any landmark; no others contribute to the kernel.
        weights: landmark features times their coefficients, with shape (columns, languages). A
            single matrix product with it sums a batch's kernel values over all landmarks.
    """

    spectrum: SpectrumFeaturizer
    languages: list[str]
    columns: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Classify each whole text, returning a struct of ``language`` and ``score``.

        The score is the highest regression output, clipped to [0, 1]; it is low for a text unlike
        every learned language. Ties go to the first language. A text that is null or has no
        letters gets ``und`` and 0, as does every text if no language was learned.
        """
        return self.assess(text).dropFields("familiarity")

    def assess(self, text: Column) -> Column:
        """Return the :meth:`predict` struct with an extra ``familiarity`` field in [0, 1].

        Familiarity is the fraction of the text's n-grams known to the model, corrected for hash
        collisions. Unlike the score, it doesn't decrease for short texts.
        """
        fields = {
            "language": pa.string(),
            "score": pa.float64(),
            "familiarity": pa.float64(),
        }

        @F.arrow_udf("language string, score double, familiarity double")
        def detect_language(texts: pa.Array) -> pa.Array:
            predictions = []
            for start in range(0, len(texts), _MAX_BATCH_TEXTS):
                predictions += self._classify(
                    as_strings(texts[start : start + _MAX_BATCH_TEXTS])
                )
            return pa.array(predictions, pa.struct(fields))

        return detect_language(text)

    def _classify(self, texts: list[str]) -> list[tuple[str, float, float]]:
        features = self.spectrum.features(texts, self.columns)
        outputs = features @ self.weights
        return [
            (
                (
                    self.languages[output.argmax()],
                    min(1.0, max(0.0, float(output.max()))),
                    familiarity,
                )
                if self.languages and any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0, 0.0)
            )
            for text, output, familiarity in zip(
                texts, outputs, self._familiarities(features)
            )
        ]

    def _familiarities(self, features: np.ndarray) -> list[float]:
        coverage = np.einsum("ij,ij->i", features, features)
        collision_rate = len(self.columns) / (1 << self.spectrum.hash_bits)
        if collision_rate == 1:
            return [0.0] * len(coverage)
        return ((coverage - collision_rate) / (1 - collision_rate)).clip(0, 1).tolist()


def fit_language_model(
    labelled: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model to a bounded sample of ``labelled``; the sample doesn't depend on row order.

    Rows with a null label or no letters are skipped, duplicate rows count once, and other columns
    are ignored. If no rows remain, the model has no languages.
    """
    featurizer = SpectrumFeaturizer(
        folding_table("LM"), config.longest_ngram, config.hash_bits
    )
    examples = labelled.select(
        labelled[label_column].cast("string").alias("label"),
        labelled[text_column].alias("text"),
    ).filter(F.col("label").isNotNull() & has_letter(F.col("text")))
    max_labels = min(config.landmarks, config.max_rows)
    distinct_count = F.approx_count_distinct(F.xxhash64("text"))
    counts = dict(examples.groupBy("label").agg(distinct_count).take(max_labels + 1))
    if len(counts) > max_labels:
        raise ValueError(
            "every language needs at least one landmark and one training row"
        )
    num_labels = max(1, len(counts))
    with stored(
        _sample_per_label(examples, counts, config.max_rows // num_labels)
    ) as sample:
        landmark_rows = sample.filter(F.col("place") <= config.landmarks // num_labels)
        languages, columns, landmarks = _build_landmarks(landmark_rows, featurizer)
        gram, moments = _compute_normal_equations(
            sample, featurizer, languages, columns, landmarks
        )
    features = _normalize_rows(landmarks)
    # Diagonal jitter keeps the system non-singular when two landmarks are near-identical.
    penalty = config.ridge * (features @ features.T + 1e-4 * np.eye(len(features)))
    coefficients = np.linalg.solve(gram + penalty, moments).astype(np.float32)
    return LanguageModel(featurizer, languages, columns, features.T @ coefficients)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float,
    languages: Sequence[str] | None = None,
    text_column: str = "text",
    min_familiarity: float = 0.8,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose text is classified as one of ``languages``.

    A text must reach either ``min_score`` or ``min_familiarity``, since even clean text scores low
    when it is short; see :meth:`LanguageModel.assess`. All learned languages are allowed by
    default. Null texts and texts without letters are always dropped.
    """
    prediction = model.assess(docs[text_column])
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    confident = (prediction["score"] >= min_score) | (
        prediction["familiarity"] >= min_familiarity
    )
    return docs.filter(prediction["language"].isin(sorted(allowed)) & confident)


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_per_label(
    examples: DataFrame, counts: dict[str, int], per_label: int
) -> DataFrame:
    """Sample the texts with the smallest hashes per label, with their rank by hash as ``place``.

    Rows are pre-filtered by a hash threshold estimated from each label's distinct count, so few
    extra texts are shuffled.
    """
    sample_size = _OVERSAMPLING * per_label + _EXTRA_SAMPLE_ROWS
    fractions = [F.lit(sample_size / count) for count in counts.values()]
    fraction_by_label = F.map_from_arrays(
        F.array(*map(F.lit, counts)), F.array(*fractions)
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    return (
        examples.withColumn("hash", F.xxhash64("text") / 2.0**64 + 0.5)
        .filter(
            F.col("hash")
            <= fraction_by_label.cast("map<string, double>")[F.col("label")]
        )
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= per_label)
    )


def _build_landmarks(
    landmark_rows: DataFrame, featurizer: SpectrumFeaturizer
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the landmarks' distinct labels, the union of their hashes, and a presence matrix."""

    @F.arrow_udf("binary")
    def pack_ngrams(texts: pa.Array) -> pa.Array:
        packed = (
            np.packbits(featurizer.ngrams(text)).tobytes() for text in as_strings(texts)
        )
        return pa.array(packed, pa.binary())

    rows = sorted(
        landmark_rows.select(
            "label", "place", pack_ngrams("text").alias("bits")
        ).collect()
    )
    bits = np.unpackbits(np.frombuffer(b"".join(row.bits for row in rows), np.uint8))
    present = bits.view(bool).reshape(len(rows), 1 << featurizer.hash_bits)
    columns = np.flatnonzero(present.any(axis=0))
    return sorted({row.label for row in rows}), columns, present[:, columns]


def _compute_normal_equations(
    sample: DataFrame,
    featurizer: SpectrumFeaturizer,
    languages: list[str],
    columns: np.ndarray,
    landmarks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y for the sample-by-landmark kernel matrix K and one-hot targets Y."""
    shape = (len(landmarks), len(landmarks) + len(languages))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _normalize_rows(landmarks)
        sums = np.zeros(shape)
        for batch in batches:
            examples = zip(batch["label"].to_pylist(), as_strings(batch["text"]))
            for chunk in batched(examples, _MAX_BATCH_TEXTS):
                labels, texts = zip(*chunk)
                kernel = (featurizer.features(texts, columns) @ features.T).astype(
                    np.float64
                )
                targets = [
                    [label == language for language in languages] for label in labels
                ]
                sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partials = (
        sample.repartition(_FITTING_TASKS)
        .mapInArrow(sum_partition, "sums binary")
        .collect()
    )
    sums = sum(
        (np.frombuffer(row.sums).reshape(shape) for row in partials), np.zeros(shape)
    )
    return sums[:, : len(landmarks)], sums[:, len(landmarks) :]


def _normalize_rows(present: np.ndarray) -> np.ndarray:
    return present / np.sqrt(present.sum(axis=1, keepdims=True, dtype=np.float32))
