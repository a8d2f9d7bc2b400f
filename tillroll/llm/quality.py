"""Classify text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good text and one on bad. The margin is the number of bytes the good dictionary
saves over the bad one, per input byte. A logistic curve fitted on a holdout set maps it to a probability.
Margins are noisy for short texts, so their scores are shrunk towards the base rate.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.samples import LabelSample, sample_by_label
from tillroll.llm.text_batches import clean_text, map_text_batches

# Compress in chunks so that back-references within a long text do not outweigh the dictionary.
CHUNK_BYTES = 1024
COMPRESSION_LEVEL = 3

# Every Nth sampled text is held out of dictionary training and used for calibration.
HOLDOUT_INTERVAL = 4


@dataclass(frozen=True)
class QualityModel:
    """Per-class compression dictionaries, the prior log odds of good quality, and calibration coefficients."""

    bad_dictionary: bytes
    good_dictionary: bytes
    base_log_odds: float
    slope: float
    intercept: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_size: int = 2000,
    dictionary_bytes: int = 110 * 1024,
) -> QualityModel:
    """Fit a model on up to ``sample_size`` documents per class (0 is bad, 1 is good), using one chunk of each.

    The prior is computed from all labelled documents, not just the sample. Null labels, other label values
    and labels with no matching document are ignored. If either class has no text, the model always predicts
    the smoothed proportion of good labels.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    samples = sample_by_label(
        docs.select("doc_id", "text").join(valid_labels, "doc_id"),
        sample_size,
        CHUNK_BYTES,
        2,
    )
    n_rows, excerpts = zip(
        *(samples.get(label, LabelSample(0, [])) for label in (0, 1))
    )
    base_log_odds = math.log((n_rows[1] + 1) / (n_rows[0] + 1))
    if not all(excerpts):
        return QualityModel(b"", b"", base_log_odds, 0.0, 0.0)

    texts_by_class = [[text.encode() for text in texts] for texts in excerpts]
    train_sets = [
        [text for i, text in enumerate(texts) if i % HOLDOUT_INTERVAL] or texts
        for texts in texts_by_class
    ]
    holdout_sets = [texts[::HOLDOUT_INTERVAL] for texts in texts_by_class]

    # Cap both dictionaries at the smaller training set's size; a larger dictionary would compress any text better.
    size = min(dictionary_bytes, *(sum(map(len, texts)) for texts in train_sets))
    dictionaries = [_train_dictionary(texts, size) for texts in train_sets]
    compute_margin = partial(_compression_margin, *map(_build_compressor, dictionaries))
    margins = [np.array(list(map(compute_margin, texts))) for texts in holdout_sets]
    n_bytes = np.array([len(text) for texts in holdout_sets for text in texts])
    return QualityModel(
        *dictionaries, base_log_odds, *_calibrate(margins, n_bytes, base_log_odds)
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (probability of good quality, based only on the text) and ``predicted`` (1 if score >= 0.5).

    Existing columns with those names are replaced. Null or empty text is scored at the base rate.
    Rows are processed independently, so duplicates and null ids are preserved.
    """
    score = _score_column(model)
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, leaving their columns unchanged."""
    return docs.filter(_score_column(model) >= min_score)


def _score_column(model: QualityModel) -> Column:
    dictionaries = model.bad_dictionary, model.good_dictionary
    margin = map_text_batches(
        lambda: partial(_compression_margins, *map(_build_compressor, dictionaries)),
        "double",
    )
    length_weight = F.sqrt(
        F.least(F.octet_length(clean_text()) / CHUNK_BYTES, F.lit(1.0))
    )
    return 1 / (
        1
        + F.exp(
            -(
                length_weight * (margin * model.slope + model.intercept)
                + model.base_log_odds
            )
        )
    )


def _compression_margins(
    bad: zstandard.ZstdCompressor, good: zstandard.ZstdCompressor, texts: pa.Array
) -> pa.Array:
    return pa.array(
        [
            _compression_margin(bad, good, text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        pa.float64(),
    )


def _compression_margin(
    bad: zstandard.ZstdCompressor, good: zstandard.ZstdCompressor, text: bytes
) -> float:
    chunks = (
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    )
    return sum(
        len(bad.compress(chunk)) - len(good.compress(chunk)) for chunk in chunks
    ) / max(len(text), 1)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the concatenated texts if training fails (e.g. too few samples)."""
    try:
        return zstandard.train_dictionary(
            size, texts, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:size]


def _calibrate(
    margins: list[np.ndarray], n_bytes: np.ndarray, base_log_odds: float
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept with damped Newton steps, weighting each class by its prior."""
    class_sizes = np.array(list(map(len, margins)))
    weights = np.repeat(
        _sigmoid(np.array([-base_log_odds, base_log_odds])) / class_sizes, class_sizes
    )
    targets = np.repeat([1, class_sizes.sum() + 1], class_sizes) / (
        class_sizes.sum() + 2
    )
    length_weights = np.sqrt(np.minimum(n_bytes / CHUNK_BYTES, 1))
    features = np.column_stack(
        [length_weights * np.concatenate(margins), length_weights]
    )

    def log_loss(coefs: np.ndarray) -> float:
        log_odds = base_log_odds + features @ coefs
        return weights @ (np.logaddexp(0, log_odds) - targets * log_odds)

    coefs = np.zeros(2)
    for _ in range(30):
        probs = _sigmoid(base_log_odds + features @ coefs)
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + 1e-12 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
        coefs = min(
            [coefs, *(coefs + step / 2**halvings for halvings in range(8))],
            key=log_loss,
        )
    return float(coefs[0]), float(coefs[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
