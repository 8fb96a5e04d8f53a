"""Exact Gram matrices of integer vectors, computed with bit-sliced arithmetic.

Bit `p` of one dimension is packed across 64 rows into a word. An AND and a popcount give the number
of rows where bit planes `p` and `q` are both set, and each such row adds 2 ** (p + q) to the dot
product of the two dimensions (O'Neil and Quass, 1997). There is no rounding, so the result does not
depend on how the rows are partitioned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterlink.operators.frames import aggregate

# Sized so that the words of one pair of bit planes fit in the CPU cache.
_ROW_BATCH_SIZE = 8_192
# Arbitrary-precision sums are split into digits of this many bits so Spark can add them as longs.
_DIGIT_BITS = 32


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length lists without nulls to a matrix indexed by (row, dimension)."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack unsigned (dimension, row) values into words indexed by (dimension, plane, 64-row block)."""
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % 64)))
    bits = range(int(values.max()).bit_length())
    planes = [np.packbits((values >> bit & 1).astype(bool), axis=1) for bit in bits]
    return np.ascontiguousarray(np.stack(planes, axis=1)).view(np.uint64)


def compute_gram_matrix(rows: np.ndarray) -> np.ndarray:
    """Sum outer(v, v) over all rows as Python integers, where v is a row with a 1 prepended.

    The first row of the result is therefore the row count followed by the sum of each dimension.
    """
    # Shift each dimension to start at 0, so that its bit planes only need to cover its range.
    min_values = rows.min(axis=0)
    shifted = np.vstack(
        [np.ones(len(rows), np.uint64), (rows - min_values).view(np.uint64).T]
    )
    planes = _to_bit_planes(shifted)
    num_dims, bit_depth, _ = planes.shape
    dtype = np.int64 if 2 * bit_depth + len(rows).bit_length() < 64 else object
    weights = np.array([1 << bit for bit in range(bit_depth)], dtype)

    gram = np.zeros((num_dims, num_dims), object)
    for dim, dim_planes in enumerate(planes):
        popcounts = [
            np.bitwise_count(plane & planes[dim:]).sum(axis=2) for plane in dim_planes
        ]
        gram[dim, dim:] = gram[dim:, dim] = weights @ (
            np.array(popcounts).astype(dtype) @ weights
        )

    offsets = np.append(0, min_values).astype(object)
    cross_terms = np.outer(offsets, gram[0])
    return gram + cross_terms + cross_terms.T + len(rows) * np.outer(offsets, offsets)


def _compute_partition_gram_digits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    gram = sum(
        compute_gram_matrix(as_matrix(batch.column(0)[start : start + _ROW_BATCH_SIZE]))
        for batch in batches
        for start in range(0, len(batch), _ROW_BATCH_SIZE)
    )
    upper = np.triu(np.atleast_2d(gram)).ravel()
    cells = np.flatnonzero(upper)
    signs = np.sign(upper[cells])
    magnitudes = abs(upper[cells])
    digit_index = 0
    while magnitudes.any():
        digits = (signs * (magnitudes % (1 << _DIGIT_BITS))).astype(np.int64)
        yield pa.record_batch(
            {"cell": cells, "place": np.full(len(cells), digit_index), "digit": digits}
        )
        magnitudes = magnitudes >> _DIGIT_BITS
        digit_index = digit_index + 1


def aggregate_gram_matrix(vectors: DataFrame, num_dims: int) -> np.ndarray:
    """Run `compute_gram_matrix` over a DataFrame whose only column holds arrays of `num_dims` longs."""
    digits = vectors.mapInArrow(
        _compute_partition_gram_digits, "cell long, place long, digit long"
    )
    digit_sums = aggregate(digits, ["cell", "place"], digit="sum(digit)").toArrow()
    cells, digit_indices, digit_values = (
        column.to_numpy() for column in digit_sums.columns
    )
    upper = np.zeros((num_dims + 1) ** 2, object)
    np.add.at(
        upper,
        cells,
        digit_values.astype(object) << (_DIGIT_BITS * digit_indices).astype(object),
    )
    upper = upper.reshape(num_dims + 1, -1)
    return upper + np.triu(upper, 1).T
