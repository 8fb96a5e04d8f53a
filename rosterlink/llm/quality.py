"""Quality scoring using regularised quadratic discriminant analysis over document statistics.

Each class is modelled as a Gaussian over transformed text statistics. Its covariance is shrunk
towards the pooled covariance and the identity (Friedman, "Regularized discriminant analysis",
1989). Texts are read once; fitting and scoring use only the narrow statistics table.
"""

import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rosterlink.llm.corpus import doc_id, make_text_udf, sanitize_text
from rosterlink.llm.texts import (
    ASCII_SPACE,
    SLICE_BYTES,
    PhraseHasher,
    Words,
    expand_segments,
    is_oversized,
    sizes_to_offsets,
    get_utf8_buffers,
    hash_windows,
    iter_window_chunks,
)
from rosterlink.llm.training import softmax

# ASCII character classes. The fraction of a text's bytes in each class is used as a feature.
CHARACTER_KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "white_space": ASCII_SPACE,
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`{|}~",
}
STATISTICS = (
    *CHARACTER_KINDS,
    "short_words",
    "doubled_words",
    "repeated_words",
    "commonest_word",
    "repeated_phrases",
    "repeated_lines",
    "words",
    "word_length",
    "line_length",
)

_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3
# Smooths ratios near 0 or 1 so that a single character cannot produce a log-odds outlier.
_SHARE_FLOOR = 0.01


def _count_repeats(
    text_idx: np.ndarray, hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total duplicate hash count and the maximum for any single hash."""
    keys, counts = np.unique(
        text_idx.view(np.uint64) << 40 | hashes >> 24, return_counts=True
    )
    key_text_idx = (keys >> 40).view(np.int64)
    max_repeats = np.zeros(n, np.int64)
    np.maximum.at(max_repeats, key_text_idx, counts - 1)
    return np.bincount(key_text_idx, counts - 1, n), max_repeats


def _compute_counts(texts: pa.Array) -> np.ndarray:
    """Return one column per text: byte, word, line and word-byte totals, then ratio numerators."""
    n = len(texts)
    data, offsets = get_utf8_buffers(texts)
    sizes = np.diff(offsets)
    kind_offsets = np.zeros(256, np.int64)
    for kind, chars in enumerate(CHARACTER_KINDS.values(), 1):
        kind_offsets[list(chars)] = kind * n
    bins = kind_offsets.take(data) + np.repeat(np.arange(n), sizes)
    char_counts = np.bincount(bins, minlength=(len(CHARACTER_KINDS) + 1) * n).reshape(
        -1, n
    )[1:]

    words = Words.split(texts)
    lines = Words.split(texts, b"\n")
    text_idx, word_pos = expand_segments(words.counts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    phrase_text_idx, starts, ends = words.windows(_PHRASE_WORDS)
    word_stats = [
        np.bincount(text_idx[lengths <= _SHORT_WORD_BYTES], minlength=n),
        np.bincount(
            text_idx[(hashes == np.roll(hashes, 1)) & (word_pos > 0)], minlength=n
        ),
        *_count_repeats(text_idx, hashes, n),
        _count_repeats(phrase_text_idx, PhraseHasher(hashes)(starts, ends), n)[0],
    ]
    repeated_lines, _ = _count_repeats(
        expand_segments(lines.counts)[0], lines.hashes(), n
    )
    totals = [sizes, words.counts, lines.counts, np.bincount(text_idx, lengths, n)]
    return np.vstack([*totals, char_counts, *word_stats, repeated_lines])


def _count_repeats_in_place(hash_buffer: bytearray) -> tuple[int, int]:
    """Compute `_count_repeats` for one text's 64-bit hashes, shifting and sorting them in place."""
    hashes = np.frombuffer(hash_buffer, np.uint64)
    hashes >>= 24
    hashes.sort()
    run_bounds = np.flatnonzero(
        np.diff(hashes[1:] == hashes[:-1], prepend=False, append=False)
    )
    run_lengths = run_bounds[1::2] - run_bounds[::2]
    return run_lengths.sum(), run_lengths.max(initial=0)


def _compute_counts_chunked(text: pa.Array, part_bytes: int) -> np.ndarray:
    """Chunked `_compute_counts` for one large text; buffers one chunk plus 8 bytes per word."""
    data, _ = get_utf8_buffers(text)
    chunks = np.split(data, range(part_bytes, len(data), part_bytes))
    byte_counts = sum(np.bincount(chunk, minlength=256) for chunk in chunks)
    char_counts = [byte_counts[list(chars)].sum() for chars in CHARACTER_KINDS.values()]

    hash_buffer = bytearray()
    n_short = 0
    n_doubled = 0
    for _, words in Words.in_parts(text, part_bytes):
        hashes = words.hashes().tobytes()
        n_doubled += np.count_nonzero(
            np.diff(np.frombuffer(hash_buffer[-8:] + hashes, np.uint64)) == 0
        )
        n_short += np.count_nonzero(words.ends - words.starts <= _SHORT_WORD_BYTES)
        hash_buffer += hashes
    n_words = len(hash_buffer) // 8
    word_stats = [n_short, n_doubled, *_count_repeats_in_place(hash_buffer)]

    hash_buffer = bytearray()
    for words in iter_window_chunks(text, _PHRASE_WORDS, part_bytes):
        hash_buffer += hash_windows(words, _PHRASE_WORDS).tobytes()
    word_stats.append(_count_repeats_in_place(hash_buffer)[0])

    hash_buffer = bytearray()
    for line in re.finditer(b"[^\n]+", data):
        hash_buffer += blake2b(data[slice(*line.span())], digest_size=8).digest()
    totals = [
        len(data),
        n_words,
        len(hash_buffer) // 8,
        len(data) - byte_counts[list(ASCII_SPACE)].sum(),
    ]
    return np.vstack(
        [*totals, *char_counts, *word_stats, _count_repeats_in_place(hash_buffer)[0]]
    )


def _compute_statistics(texts: pa.Array, part_bytes: int = SLICE_BYTES) -> pa.Array:
    """Compute `STATISTICS` for each text: log-odds of the ratios, then log-scaled sizes."""
    counts = (
        _compute_counts_chunked(texts, part_bytes)
        if is_oversized(texts, part_bytes)
        else _compute_counts(texts)
    )
    totals, char_counts, word_stats, line_stats = np.split(
        counts, [4, 4 + len(CHARACTER_KINDS), -1]
    )
    sizes, word_counts, line_counts, word_bytes = totals
    n_bytes, n_words, n_lines = np.maximum([sizes, word_counts, line_counts], 1)
    ratios = np.vstack(
        [char_counts / n_bytes, word_stats / n_words, line_stats / n_lines]
    )
    log_odds = np.log((ratios + _SHARE_FLOOR) / (1 - ratios + _SHARE_FLOOR))
    size_features = [word_counts, word_bytes / n_words, word_counts / n_lines]
    values = np.vstack([log_odds, np.log1p(size_features)]).T.ravel()
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.full(len(texts), len(STATISTICS))), values
    )


def _as_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return (doc_id, statistics) for every row, computed over the full text.

    All values are finite. Null text is treated as empty.
    """
    statistics = make_text_udf(_compute_statistics, "array<double>")(sanitize_text())
    return docs.select(doc_id(), statistics.alias("statistics"))


class Gaussian(NamedTuple):
    """Class-conditional Gaussian distribution.

    The covariance is factorised once, so each Mahalanobis distance costs one triangular product.
    """

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.inverse_cholesky.T).sum(
            axis=1
        )
        return self.log_weight - mahalanobis / 2


class QualityModel(NamedTuple):
    poor: Gaussian
    good: Gaussian


def _compute_class_moments(labelled_df: DataFrame) -> np.ndarray:
    """Sum the outer product of (1, statistics) with itself over the rows of each class."""
    shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = np.insert(_as_matrix(batch["statistics"]), 0, 1, axis=1)
            for label in (0, 1):
                class_features = features[batch["label"].to_numpy() == label]
                sums[label] += class_features.T @ class_features
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = labelled_df["label", "statistics"].mapInArrow(
        compute_partial_sums, "cell long, part double"
    )
    moments = np.zeros(shape)
    for flat_idx, total in partial_sums.groupBy("cell").sum("part").collect():
        moments.flat[flat_idx] = total
    return moments


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a model on `compute_document_statistics` output joined to `clean_binary_labels` output.

    `pooling` shrinks each class covariance towards the pooled covariance. `shrinkage`, which must
    be positive, then shrinks it towards the identity scaled by each feature's overall variance. If
    either class has no examples, every text with words scores the smoothed prior of the good class
    (0.5 when there are no labels).
    """
    moments = _compute_class_moments(statistics.join(labels, "doc_id"))
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        zero_mean = np.zeros(len(STATISTICS))
        identity = np.eye(len(STATISTICS))
        return QualityModel(
            *(Gaussian.of(zero_mean, identity, prior) for prior in priors)
        )

    def compute_mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[0, 1:] / sums[0, 0]
        return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

    means, covariances = map(np.array, zip(*map(compute_mean_and_covariance, moments)))
    pooled_covariance = np.average(covariances, axis=0, weights=counts)
    shrinkage_target = np.diag(
        np.diag(compute_mean_and_covariance(moments.sum(axis=0))[1]) + _SHARE_FLOOR
    )
    covariances = (1 - pooling) * covariances + pooling * pooled_covariance
    covariances = (1 - shrinkage) * covariances + shrinkage * shrinkage_target
    return QualityModel(*map(Gaussian.of, means, covariances, priors))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return (doc_id, score) for every row of `compute_document_statistics` output.

    The score is the posterior probability of the good class. Text with no words (null, empty or
    blank) has no training value and scores 0 under any model. Other outliers are assigned to the
    nearer class, so train on every type of low-quality text. Null ids and duplicate rows are scored
    normally, identical texts get identical scores, and empty input returns no rows.
    """

    def compute_posterior(batch: pa.Array) -> pa.Array:
        features = _as_matrix(batch)
        _, prob_good = softmax(
            np.array([gaussian.log_density(features) for gaussian in model])
        )
        return pa.array(prob_good * (features[:, STATISTICS.index("words")] > 0))

    score = arrow_udf(compute_posterior, "double")("statistics")
    return statistics.select("doc_id", score.alias("score"))
