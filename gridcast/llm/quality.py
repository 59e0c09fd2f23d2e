"""A quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Good and poor documents are each modelled as a Gaussian over a few text statistics, which are
chosen to be language-independent and transformed to be approximately normally distributed.
"""

from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import ByteStrings, apply_arrow_udf
from gridcast.sources import filesystem

STATISTICS = (
    "log_words",
    "log_word_length",
    "capitals",
    "symbols",
    "exclamations",
    "punctuation",
    "repeated_words",
    "repeated_triples",
)

# Whitespace, followed by the characters counted as capitals, symbols, exclamations and punctuation.
_CHARACTER_CLASSES = (" \t\n\v\f\r", ascii_uppercase, "#*$%&|<>{}[]^~\\", "!?", ".,;:")
_CLASS_OF_BYTE = bytes(
    next(
        (index for index, chars in enumerate(_CHARACTER_CLASSES) if chr(byte) in chars),
        255,
    )
    for byte in range(256)
)

# Additive smoothing: pseudo-counts of plain text that keep short texts from becoming outliers.
_PLAIN_WORDS, _PLAIN_CHARACTERS = 20, 100

# Weight of the pooled covariance in each class covariance, and the ridge added to the diagonal.
POOLING = 0.25
RIDGE = 1e-3


def _compute_chunk_statistics(texts: ByteStrings) -> np.ndarray:
    data, bounds = texts
    num_texts = len(bounds) - 1

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))

    char_classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    is_word_byte = char_classes != 0
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[bounds] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_counts = count_per_text(is_word_start)
    char_counts = np.diff(bounds) - count_per_text(~is_word_byte | (data >> 6 == 0b10))

    word_bytes = data[is_word_byte]
    word_bounds = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    word_ids = (
        ByteStrings(word_bytes, word_bounds)
        .to_arrow()
        .dictionary_encode()
        .indices.to_numpy()
    )
    text_ids = np.repeat(np.arange(num_texts), word_counts)
    repeated_word_text_ids = text_ids[1:][
        (word_ids[1:] == word_ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    trigrams = pa.table(
        {
            "owner": text_ids[2:],
            "a": word_ids[:-2],
            "b": word_ids[1:-1],
            "c": word_ids[2:],
        }
    )
    distinct_trigrams = (
        trigrams.filter(text_ids[2:] == text_ids[:-2])
        .group_by(trigrams.column_names, use_threads=False)
        .aggregate([])
    )
    trigram_repeats = np.maximum(word_counts - 2, 0) - np.bincount(
        distinct_trigrams["owner"].to_numpy(), minlength=num_texts
    )

    word_counts, char_counts = (
        word_counts + _PLAIN_WORDS,
        char_counts + _PLAIN_CHARACTERS,
    )
    ratios = [
        *(
            count_per_text(char_classes == class_id) / char_counts
            for class_id in range(1, len(_CHARACTER_CLASSES))
        ),
        np.bincount(repeated_word_text_ids, minlength=num_texts) / word_counts,
        trigram_repeats / word_counts,
    ]
    return np.column_stack(
        [
            np.log(word_counts),
            np.log(char_counts / word_counts),
            *np.arcsin(np.sqrt(ratios)),
        ]
    )


def statistics(texts: pa.Array) -> np.ndarray:
    """Compute `STATISTICS` for each full text: log sizes and arcsine-square-root ratios."""
    chunk_stats = map(_compute_chunk_statistics, ByteStrings.of(texts).runs())
    return np.concatenate([np.empty((0, len(STATISTICS))), *chunk_stats])


@dataclass(frozen=True)
class ClassDensity:
    """A weighted Gaussian whose covariance is Cholesky-factorised once, at fit time."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, count: int, mean: np.ndarray, covariance: np.ndarray) -> "ClassDensity":
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(count) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.inverse_cholesky.T).sum(
            axis=1
        )
        return self.log_weight - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The two class densities. A class with no training examples is None and is never predicted."""

    poor: ClassDensity | None
    good: ClassDensity | None

    def probability_of_good(self, features: np.ndarray) -> np.ndarray:
        if self.poor is None or self.good is None:
            return np.full(len(features), (1 + bool(self.good) - bool(self.poor)) / 2)
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def save_quality_model(spark: SparkSession, model: QualityModel, location: str) -> None:
    """Write a model, including its inverse Cholesky factors, to a new JSON file."""
    classes = {
        name: density
        and {field: np.asarray(value).tolist() for field, value in density.items()}
        for name, density in asdict(model).items()
    }
    filesystem.publish_json(
        spark, location, {"statistics": STATISTICS, "classes": classes}
    )


def load_quality_model(spark: SparkSession, location: str) -> QualityModel:
    payload = filesystem.read_json(spark, location)
    if tuple(payload["statistics"]) != STATISTICS:
        raise ValueError(f"The model at {location} was fitted on other statistics")
    classes = {
        name: params
        and ClassDensity(**{field: np.array(value) for field, value in params.items()})
        for name, params in payload["classes"].items()
    }
    return QualityModel(**classes)


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
    return pa.ListArray.from_arrays(offsets, statistics(texts).ravel())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    ridge: float = RIDGE,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit a model on all documents labelled 0 (poor) or 1 (good) in `labels`.

    Only the statistics are shuffled, and one row of moments per class is collected to the driver.
    Other label values, null labels and null ids are ignored; duplicate labels count once.
    """
    features_df = docs.select(
        doc_id,
        apply_arrow_udf(
            _compute_statistics_array, F.col(text).cast("binary"), "array<double>"
        ),
    ).toDF("doc_id", "x")
    labels_df = labels.select(doc_id, F.col(label).cast("int")).toDF("doc_id", "label")
    features = [F.col("x")[index] for index in range(len(STATISTICS))]
    class_moments = (
        features_df.filter(F.isnotnull("doc_id"))
        .join(labels_df.filter("label IN (0, 1)").distinct(), "doc_id")
        .groupBy("label")
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, features)).alias("mean"),
            F.array(
                *(F.avg(a * b) for a, b in combinations_with_replacement(features, 2))
            ).alias("raw"),
        )
        .collect()
    )
    covariances = {}
    for row in class_moments:
        second_moments = np.zeros((len(features), len(features)))
        upper_indices = np.triu_indices(len(features))
        second_moments[upper_indices] = second_moments.T[upper_indices] = row.raw
        covariances[row.label] = second_moments - np.outer(row.mean, row.mean)
    total_count = sum(row.size for row in class_moments)
    pooled_covariance = sum(
        covariances[row.label] * row.size / total_count for row in class_moments
    )
    regularisation = pooling * pooled_covariance + ridge * np.eye(len(features))
    densities = {
        row.label: ClassDensity.of(
            row.size,
            np.array(row.mean),
            (1 - pooling) * covariances[row.label] + regularisation,
        )
        for row in class_moments
    }
    return QualityModel(densities.get(0), densities.get(1))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add the probability that each document is good, using only its full text and no shuffle.

    Null texts are scored as empty, and identical texts get identical scores. The score is always 1
    for a model trained only on good documents, 0 for only poor ones, and 0.5 for no documents.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability_of_good(statistics(texts)))

    return docs.withColumn(
        output, apply_arrow_udf(score_batch, F.col(text).cast("binary"), "double")
    )
