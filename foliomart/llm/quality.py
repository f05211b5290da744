"""Compression-based text quality classifier.

Two zstandard dictionaries are trained, one per label. A text's compression gain (``advantage`` in
the model's fields) is the number of bytes that the good dictionary saves over the bad one, per byte
of text. Isotonic regression on out-of-fold gains calibrates the probability of the good label.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from foliomart.llm.hashing import batch_texts
from foliomart.operators.rows import union_all

# Compress texts in chunks; otherwise a long text would soon act as its own dictionary.
_CHUNK_BYTES = 1024
# Smooth each text with this many bytes at the median gain, so short texts avoid extreme scores.
_PRIOR_BYTES = 100
_MIN_TRAINING_CHUNKS = 16
_BOILERPLATE_DOC_THRESHOLD = 3
_NUM_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) compression dictionaries and the calibration curve from gain to score."""

    dictionaries: tuple[bytes, bytes]
    typical_advantage: float
    advantages: tuple[float, ...]
    scores: tuple[float, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 4000,
    sample_bytes: int = 4096,
    dictionary_bytes: int = 32 * 1024,
) -> QualityModel:
    """Fit a model on the documents that ``labels`` marks with ``quality`` 1 (good) or 0 (bad).

    Samples at most ``sample_docs`` documents per label by hash, taking ``sample_bytes`` from the
    middle of each, and reweights them to the original class distribution. Null labels and empty
    texts are ignored, and a document with both labels counts as bad. Unless both classes are
    present, the model predicts a constant: the fraction of good labels, or 0.5 without labels.
    """
    labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    label_counts = dict(labels.groupBy("quality").count().collect())
    texts, is_good = _sample_training_data(docs, labels, sample_docs, sample_bytes)
    if is_good.all() or not is_good.any():
        base_rate = (
            label_counts.get(1, 0) / sum(label_counts.values()) if label_counts else 0.5
        )
        return QualityModel((b"", b""), 0.0, (0.0,), (base_rate,))

    weights = np.where(
        is_good, label_counts[1] / is_good.sum(), label_counts[0] / (~is_good).sum()
    )
    # Assign folds by content hash so that duplicates cannot leak between training and validation.
    folds = np.array([zlib.crc32(text) % _NUM_FOLDS for text in texts])
    cleaned = _remove_boilerplate(texts, is_good)
    saved = np.zeros(len(texts))
    for fold in range(_NUM_FOLDS):
        held_out = folds == fold
        dictionaries = _train_dictionaries(
            cleaned[~held_out], is_good[~held_out], dictionary_bytes
        )
        saved[held_out] = _compute_bytes_saved(
            _create_compressors(dictionaries), texts[held_out]
        )
    sizes = np.array([len(text) for text in texts])
    median = float(
        np.quantile(saved / sizes, 0.5, weights=weights, method="inverted_cdf")
    )
    curve = _fit_isotonic_curve(
        _smoothed_compression_gain(saved, sizes, median), is_good, weights
    )
    return QualityModel(
        _train_dictionaries(cleaned, is_good, dictionary_bytes), median, *curve
    )


def score_quality(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the probability that the full ``text`` is good.

    A null or empty text scores 0. Rows are scored independently, without a shuffle.
    """

    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _create_compressors(model.dictionaries)
        for batch in batches:
            for texts in batch_texts(batch):
                sizes = np.array([len(text) for text in texts])
                saved = _compute_bytes_saved(compressors, texts)
                gains = _smoothed_compression_gain(
                    saved, sizes, model.typical_advantage
                )
                yield pa.array(
                    np.interp(gains, model.advantages, model.scores) * (sizes > 0)
                )

    return docs.withColumn(column, score_batches("text"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    scored = score_quality(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("score") >= threshold).select("row.*")


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, sample_docs: int, sample_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return excerpts from a sample of labelled documents and a mask of the good ones."""
    sampled_labels = union_all(
        labels.filter(col("quality") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(sample_docs)
        for label in (0, 1)
    )
    start = greatest((octet_length("text") - sample_bytes) / 2, lit(0)).cast("int") + 1
    excerpt = substring(col("text").cast("binary"), start, sample_bytes)
    rows = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .filter(col("text") != "")
        .groupBy("doc_id")
        .agg(F.max(excerpt).alias("excerpt"), F.min("quality").alias("quality"))
        .collect()
    )
    rows.sort()
    texts = np.array([bytes(row.excerpt) for row in rows], object)
    return texts, np.array([row.quality == 1 for row in rows], bool)


def _remove_boilerplate(texts: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Drop lines shared by many texts, unless they appear only in bad texts.

    Both dictionaries would memorize these lines, so a good text made of them would show no gain.
    """
    doc_counts = Counter(line for text in set(texts) for line in set(text.splitlines()))
    good_lines = {line for text in texts[is_good] for line in text.splitlines()}
    boilerplate = {
        line for line in good_lines if doc_counts[line] >= _BOILERPLATE_DOC_THRESHOLD
    }
    cleaned = (
        [line for line in text.splitlines() if line not in boilerplate]
        for text in texts
    )
    return np.array([b"\n".join(lines) for lines in cleaned], object)


def _pieces(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _train_dictionaries(
    texts: np.ndarray, is_good: np.ndarray, size: int
) -> tuple[bytes, bytes]:
    def train_dictionary(examples: Sequence[bytes]) -> bytes:
        chunks = [chunk for text in examples for chunk in _pieces(text)]
        if sum(map(len, chunks)) < _CHUNK_BYTES:
            return b" ".join(chunks)
        chunks *= -(-_MIN_TRAINING_CHUNKS // len(chunks))
        return zstandard.train_dictionary(
            size, chunks, k=200, d=6, split_point=1.0
        ).as_bytes()

    return train_dictionary(texts[~is_good]), train_dictionary(texts[is_good])


def _create_compressors(
    dictionaries: Sequence[bytes],
) -> list[zstandard.ZstdCompressor]:
    return [
        zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(data), write_dict_id=False
        )
        for data in dictionaries
    ]


def _compute_bytes_saved(
    compressors: Sequence[zstandard.ZstdCompressor], texts: Sequence[bytes]
) -> np.ndarray:
    compress_bad, compress_good = (compressor.compress for compressor in compressors)
    return np.array(
        [
            sum(len(compress_bad(c)) - len(compress_good(c)) for c in _pieces(text))
            for text in texts
        ]
    )


def _smoothed_compression_gain(
    saved: np.ndarray, sizes: np.ndarray, prior: float
) -> np.ndarray:
    return (saved + prior * _PRIOR_BYTES) / (sizes + _PRIOR_BYTES)


def _fit_isotonic_curve(
    gains: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Fit an isotonic regression by pooling adjacent violators (PAVA) and return its knots.

    A linear ramp from 0 to 0.001 breaks ties, so that scores preserve the order of the gains.
    """
    unique_gains, inverse = np.unique(gains, return_inverse=True)
    pools = []
    for high, positives, total in zip(
        unique_gains,
        np.bincount(inverse, weights * is_good),
        np.bincount(inverse, weights),
    ):
        low = high
        while pools and pools[-1][2] / pools[-1][3] >= positives / total:
            low, _, prev_positives, prev_total = pools.pop()
            positives, total = positives + prev_positives, total + prev_total
        pools.append((low, high, positives, total))
    knots = {
        float(x): positives / total
        for *bounds, positives, total in pools
        for x in bounds
    }
    scores = 0.999 * np.array(list(knots.values())) + np.linspace(0, 0.001, len(knots))
    return tuple(knots), tuple(scores.clip(0, 1).tolist())
