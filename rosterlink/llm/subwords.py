"""Bag-of-subwords features: character n-grams hashed into a fixed number of buckets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterlink.llm.texts import (
    SLICE_BYTES,
    iter_bounded_chunks,
    byte_lookup_table,
    get_utf8_buffers,
)

# N-gram lengths in characters, including word boundaries. Buckets are interleaved by length.
LENGTHS = range(3, 7)
NUM_BUCKETS = 2**20
# Smoothing count added to each bag's total, equivalent to 200 neutral words. Without it, one
# accidental subword match would carry too much weight in a very short text.
NEUTRAL_SUBWORDS = 3_000

_MULTIPLIER = np.uint32(0x9E3779B1)
_HASHES_PER_BUCKET = 2**32 // (NUM_BUCKETS // len(LENGTHS))
_ENDS_WORD = byte_lookup_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def _hash_chunk_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    codes = np.frombuffer(
        str(get_utf8_buffers(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    text_idx = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(padded).to_numpy()
    )
    in_word = np.strings.isalnum(codes.view("<U1"))
    codes = (codes * in_word + 1) * _MULTIPLIER

    last_pos = np.flatnonzero(in_word)
    hashes = codes[last_pos - 1]
    text_indices = []
    buckets = []
    for length in range(2, LENGTHS.stop):
        hashes = ((hashes ^ hashes >> 15) + codes[last_pos]) * _MULTIPLIER
        if length in LENGTHS:
            text_indices.append(text_idx[last_pos])
            buckets.append(
                hashes // _HASHES_PER_BUCKET * len(LENGTHS) + LENGTHS.index(length)
            )
        extendable = np.flatnonzero(in_word[last_pos])
        last_pos = last_pos[extendable] + 1
        hashes = hashes[extendable]
    return np.concatenate(text_indices), np.concatenate(buckets)


def hash_subwords(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every subword, in chunks of about `limit` bytes.

    Words are lowercased runs of letters and digits.
    """
    for first_idx, chunk in iter_bounded_chunks(texts, _ENDS_WORD.take, limit):
        text_idx, buckets = _hash_chunk_subwords(chunk)
        yield first_idx + text_idx, buckets


class Bags(NamedTuple):
    """Sparse COO matrix of smoothed subword frequency (`share`) by text and hash bucket (`row`)."""

    text: np.ndarray
    row: np.ndarray
    share: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        keys, counts = np.empty((2, 0), np.int64)
        for text_idx, buckets in hash_subwords(texts):
            new_keys, new_counts = np.unique(
                text_idx.astype(np.int64) * NUM_BUCKETS + buckets, return_counts=True
            )
            if len(keys):
                new_keys, inverse = np.unique(
                    np.append(keys, new_keys), return_inverse=True
                )
                new_counts = np.bincount(inverse, np.append(counts, new_counts))
            keys, counts = new_keys, new_counts
        text_idx, buckets = (
            coords.astype(np.int32) for coords in np.divmod(keys, NUM_BUCKETS)
        )
        totals = np.bincount(text_idx, counts, len(texts)) + NEUTRAL_SUBWORDS
        return cls(
            text_idx,
            buckets,
            (counts / totals[text_idx]).astype(np.float32),
            len(texts),
        )

    def average(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.text, self.share * row_values.take(self.row), self.n_texts
        )

    def spread_back(self, text_values: np.ndarray, n_rows: int) -> np.ndarray:
        """Apply the transpose of `average`, mapping per-text values to per-row weighted sums."""
        return np.bincount(self.row, self.share * text_values.take(self.text), n_rows)
