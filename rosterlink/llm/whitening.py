"""PCA whitening: transform embeddings to have uncorrelated, unit-variance coordinates.

Embeddings are quantized to integers so that `bit_slices` can compute their Gram matrix exactly.
Centering also uses integer arithmetic, so no precision is lost when the mean is large relative to
the standard deviation. Only the aggregated matrix is collected for the eigendecomposition.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, floor, forall, lit, size, transform

from rosterlink.llm.bit_slices import as_matrix, aggregate_gram_matrix
from rosterlink.operators.frames import aggregate
from rosterlink.sources.scratch import materialize

_QUANTIZATION_LIMIT = 2.0**62
_MAX_LONG = 2**63 - 1


def quantize_embeddings(
    embeddings: DataFrame, scale: float = 64, offset: int = 0, column: str = "embedding"
) -> DataFrame:
    """Return (vec_id, vector), quantizing each element x to the long floor(scale * x) + offset.

    Drops rows whose vector is null or has an element that is null, non-finite, or at least 2 ** 62
    in magnitude after scaling. Null ids and duplicate rows are kept. Other columns are not read.
    """
    scaled = transform(column, lambda x: x.cast("double") * scale)
    valid = embeddings.where(forall(scaled, lambda x: F.abs(x) < _QUANTIZATION_LIMIT))
    vector = transform(scaled, lambda x: floor(x) + offset)
    return valid.select("vec_id", vector.alias("vector"))


class WhiteningModel(NamedTuple):
    """Whitening parameters fitted on `n` distinct vectors, in descending order of variance."""

    n: int
    sums: np.ndarray  # shape (dimensions,), stored as Python integers
    axes: np.ndarray  # shape (dimensions, components)
    variances: np.ndarray  # shape (components,)
    explained: np.ndarray  # shape (components,), fraction of total variance explained
    identity_error: float = 0.0

    def _from_mean(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors minus the floored mean, and `n` times the mean's fractional part."""
        return vectors - (self.sums // self.n).astype(np.int64), (
            self.sums % self.n
        ).astype(np.int64)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates, with shape (rows, components)."""
        shifted, remainders = self._from_mean(vectors)
        return (shifted - remainders / self.n) @ (self.axes / np.sqrt(self.variances))

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return n ** 2 times each vector's squared distance from the mean.

        Results are exact, or null if they overflow a long.
        """
        shifted, remainders = self._from_mean(vectors)
        bound = len(self.sums) * (self.n * (int(np.abs(shifted).max()) + 1)) ** 2
        scaled = (
            shifted.astype(np.int64 if bound <= _MAX_LONG else object) * self.n
            - remainders
        )
        sq_norms = (scaled * scaled).sum(axis=1)
        return pa.array(
            np.minimum(sq_norms, _MAX_LONG).astype(np.int64), mask=sq_norms > _MAX_LONG
        )


def _infer_dimensions(vectors: DataFrame) -> int:
    length_counts = aggregate(
        vectors, [size("vector").alias("length")], rows="count(*)"
    )
    most_common = (
        length_counts.where("length > 0").orderBy(desc("rows"), "length").first()
    )
    return most_common.length if most_common else 0


def _has_length(dimensions: int) -> Column:
    return (size("vector") == dimensions) & lit(dimensions > 0)


def _decompose(gram_matrix: np.ndarray, components: int) -> WhiteningModel:
    n, sums = gram_matrix[0, 0], gram_matrix[0, 1:]
    scatter = n * gram_matrix[1:, 1:] - np.outer(sums, sums)
    covariance = (scatter / max(n, 1) ** 2).astype(np.float64)
    variances, axes = np.linalg.eigh(covariance)
    tolerance = variances.max(initial=0) * len(sums) * np.finfo(np.float64).eps
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:components]
    variances, axes = variances[top_indices], axes[:, top_indices]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T]
    return WhiteningModel(
        n, sums, axes * signs, variances, variances / covariance.trace()
    )


def _identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute error between the whitened data's covariance and the identity."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            augmented = np.insert(
                model.project(as_matrix(batch["vector"])), 0, 1, axis=1
            )
            products = (augmented.T @ augmented).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(products)), "product": products}
            )

    partial_sums = vectors.mapInArrow(compute_moments, "cell long, product double")
    totals = (
        aggregate(partial_sums, ["cell"], product="sum(product)")
        .toArrow()
        .sort_by("cell")
    )
    moments = (
        totals["product"].to_numpy().reshape(len(model.variances) + 1, -1) / model.n
    )
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def fit_whitening(
    vectors: DataFrame, components: int = 16, dimensions: int | None = None
) -> WhiteningModel:
    """Fit a whitening model with at most `components` axes on `quantize_embeddings` output.

    Vectors are deduplicated, with map-side aggregation before the shuffle. Only vectors of length
    `dimensions` are used, which defaults to the most common nonzero length (the smallest on a tie).
    Zero-variance directions cannot be whitened, so n vectors yield at most n - 1 components and
    empty input yields none. Each axis is signed so that its largest-magnitude element is positive.
    Axes with equal variance form an arbitrary orthogonal basis of their eigenspace.
    """
    dimensions = dimensions or _infer_dimensions(vectors)
    training_data = materialize(
        vectors.where(_has_length(dimensions)).select("vector").distinct()
    )
    model = _decompose(aggregate_gram_matrix(training_data, dimensions), components)
    if not len(model.variances):
        return model
    return model._replace(identity_error=_identity_error(training_data, model))


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return (vec_id, whitened, deviation) for each quantized vector with the model's dimensions.

    `whitened` has one coordinate per component; `deviation` comes from `WhiteningModel.deviations`.
    Null ids and duplicate rows are processed like any other row. Empty input returns no rows.
    """

    def whiten_batch(batch: pa.Array) -> pa.Array:
        matrix = as_matrix(batch)
        offsets = np.arange(len(matrix) + 1) * len(model.variances)
        whitened = pa.ListArray.from_arrays(offsets, model.project(matrix).ravel())
        fields = [whitened, model.deviations(matrix)]
        return pa.StructArray.from_arrays(fields, ["whitened", "deviation"])

    result = arrow_udf(whiten_batch, "whitened array<double>, deviation long")("vector")
    valid = vectors.where(_has_length(len(model.sums) if model.n else 0))
    return valid.select("vec_id", result.alias("result")).select("vec_id", "result.*")
