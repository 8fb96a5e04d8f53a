"""Hash-partition texts into buckets by signature and generate candidate pairs within each bucket.

A name has hundreds of signatures, and most never match. One row per signature would take several
times the size of the name, so each batch is shuffled as a single packed row (a *parcel*) per bucket.

`max_edit_ratio` is the fraction of two texts' combined length that may remain unaligned.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# Each row holds compressed texts, their signature counts in the bucket, and a 32-bit key per signature.
PACKED_BUCKET_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "is_left": pa.bool_(),
        "texts": pa.binary(),
        "text_bytes": pa.int64(),
        "counts": pa.list_(pa.int32()),
        "keys": pa.list_(pa.int32()),
    }
)
PAIR_SCHEMA = pa.schema({"text": pa.string(), "other_text": pa.string()})

# Terminates each text in a packed row. UTF-8 never uses this byte.
_TERMINATOR = b"\xff"
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BATCH_SIZE = 4_000
_BYTES_AT_ONCE = 48 * 1024 * 1024
_BYTES_PER_SIGNATURE = 32
# Sized so that each step's matrices fit in the CPU cache.
_PAIR_BATCH_SIZE = 128 * 1024


class SaltGrid(NamedTuple):
    """The number of left (`lines`) and right (`columns`) salt partitions for a skewed signature."""

    signature: int
    lines: int
    columns: int


def _salt_skewed_signatures(
    batch: pa.RecordBatch, grids: Sequence[SaltGrid], is_left: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return all signatures and their row indices, salting skewed signatures by grid cell.

    A left text is replicated across one grid row and a right text across one grid column.
    """
    hashes = batch["hashes"].flatten()
    counts = batch["hashes"].value_lengths().fill_null(0)
    signatures = hashes.to_numpy()
    row_idx = np.repeat(np.arange(len(batch), dtype=np.int32), counts)
    if not grids:
        return signatures, row_idx
    skewed_signatures, grid_heights, grid_widths = np.array(grids, np.int64).T
    salt_counts, replication_factors = (
        (grid_heights, grid_widths) if is_left else (grid_widths, grid_heights)
    )
    grid_idx = pc.index_in(hashes, pa.array(skewed_signatures)).fill_null(-1).to_numpy()
    is_unskewed = grid_idx < 0
    skewed_idx = np.flatnonzero(grid_idx >= 0)
    repeats = replication_factors[grid_idx[skewed_idx]]
    skewed_idx = np.repeat(skewed_idx, repeats)
    salts = (
        batch["salt"].to_numpy()[row_idx[skewed_idx]]
        % salt_counts[grid_idx[skewed_idx]]
    )
    replica_idx = np.arange(len(skewed_idx)) - np.repeat(
        np.cumsum(repeats) - repeats, repeats
    )
    grid_row, grid_col = (salts, replica_idx) if is_left else (replica_idx, salts)
    salted_signatures = (
        signatures[skewed_idx] + grid_row * grid_widths[grid_idx[skewed_idx]] + grid_col
    )
    return np.append(signatures[is_unskewed], salted_signatures), np.append(
        row_idx[is_unskewed], row_idx[skewed_idx]
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32) * _HASH_FACTOR


def _find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(np.concatenate([[True], changes, [True]]))


def _pack_buckets(
    texts: pa.Array,
    signatures: np.ndarray,
    row_idx: np.ndarray,
    buckets: int,
    is_left: bool,
) -> pa.RecordBatch:
    hashes = _mix_hashes(signatures.view(np.uint64))
    bucket_ids = ((_mix_hashes(hashes) >> 32) * buckets >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    row_idx = row_idx[order]
    keys = (hashes >> 32).astype(np.int32)[order]
    text_offsets = _find_run_boundaries(bucket_ids, row_idx)
    bucket_ids = bucket_ids[text_offsets[:-1]]
    row_idx = row_idx[text_offsets[:-1]]
    bucket_offsets = _find_run_boundaries(bucket_ids)

    terminated_texts = pc.binary_join_element_wise(
        texts.cast(pa.binary()), b"", _TERMINATOR
    )
    payloads = pc.binary_join(
        pa.ListArray.from_arrays(bucket_offsets, terminated_texts.take(row_idx)), b""
    )
    codec = pa.Codec("zstd")
    columns = [
        bucket_ids[bucket_offsets[:-1]].astype(np.int32),
        np.full(len(payloads), is_left),
        [codec.compress(payload.as_buffer(), asbytes=True) for payload in payloads],
        pc.binary_length(payloads).cast(pa.int64()),
        pa.ListArray.from_arrays(
            bucket_offsets, np.diff(text_offsets).astype(np.int32)
        ),
        pa.ListArray.from_arrays(text_offsets[bucket_offsets], keys),
    ]
    return pa.record_batch(columns, schema=PACKED_BUCKET_SCHEMA)


def deal(
    buckets: int,
    grids: Sequence[SaltGrid],
    is_left: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition rows into buckets, yielding batches with `PACKED_BUCKET_SCHEMA`.

    Each input row has a `text`, its signatures in `hashes`, and the text's own hash in `salt`.
    """
    for batch in batches:
        counts = (
            batch["hashes"].value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _BYTES_PER_SIGNATURE
        )
        for start, end in pairwise(
            _find_run_boundaries(np.cumsum(counts * sizes) // _BYTES_AT_ONCE)
        ):
            chunk = batch.slice(start, end - start)
            signatures, row_idx = _salt_skewed_signatures(chunk, grids, is_left)
            if len(signatures):
                yield _pack_buckets(
                    chunk["text"], signatures, row_idx, buckets, is_left
                )


def _unpack_buckets(parcels: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the texts (each ending in `_TERMINATOR`), the sorted keys and each key's text index."""
    codec = pa.Codec("zstd")
    packed = zip(parcels["texts"].to_pylist(), parcels["text_bytes"].to_pylist())
    content = b"".join(codec.decompress(texts, size) for texts, size in packed)
    offsets = np.append(
        0, np.flatnonzero(np.frombuffer(content, np.uint8) == ord(_TERMINATOR)) + 1
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    texts = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    counts, keys = (
        pc.list_flatten(parcels[name]).to_numpy() for name in ("counts", "keys")
    )
    entries = np.sort(
        keys.astype(np.int64) << 32 | np.repeat(np.arange(len(texts)), counts)
    )
    return texts, (entries >> 32).astype(np.int32), entries.astype(np.int32)


def _compute_sketches(texts: pa.Array) -> np.ndarray:
    """Return each text's length, 64-bit letter sketch and 256-bit bigram sketch.

    Texts must end in `_TERMINATOR`. Each letter has one bit for presence and one for a nonzero even
    count, so inserting or deleting a character flips one letter bit and at most three bigram bits.
    """
    content = np.frombuffer(texts.buffers()[2], np.uint8, texts.total_values_length)
    # Represent each multi-byte UTF-8 character by its leading byte.
    codes = content[content >> 6 != 2] if (content >> 6 == 2).any() else content
    ends = np.flatnonzero(codes == ord(_TERMINATOR))
    starts = np.append(0, ends[:-1] + 1)
    bits = np.uint32(1) << (codes & 31)
    presence = np.bitwise_or.reduceat(bits, starts)
    parity = np.bitwise_xor.reduceat(bits, starts)

    bigram_hashes = (np.roll(codes, 1).astype(np.uint32) << 8 | codes) * np.uint32(
        _HASH_FACTOR >> 32
    )
    bigrams = np.zeros(len(texts) * 256, bool)
    bigrams[
        np.repeat(np.arange(len(texts)) * 256, ends + 1 - starts)
        + (bigram_hashes >> 24)
    ] = True
    packed_bigrams = np.packbits(bigrams).view(np.int64).reshape(len(texts), -1)
    return np.column_stack(
        [
            ends - starts,
            presence.astype(np.int64) << 32 | presence ^ parity,
            packed_bigrams,
        ]
    )


class _SignatureEntries:
    """Text indices (`places`) and sketches for one side's signatures that also occur on the other."""

    def __init__(self, texts: pa.Array, places: np.ndarray):
        is_referenced = np.zeros(len(texts), bool)
        is_referenced[places] = True
        referenced_idx = np.flatnonzero(is_referenced)
        chunks = np.array_split(
            referenced_idx, 1 + len(referenced_idx) // _TEXT_BATCH_SIZE
        )
        sketches = np.concatenate(
            [_compute_sketches(texts.take(chunk)) for chunk in chunks]
        )
        sketches = sketches.take((np.cumsum(is_referenced) - 1)[places], axis=0)
        self.texts = texts
        self.places = places
        self.sizes = sketches[:, 0].astype(np.int32)
        self.letters = sketches[:, 1].astype(np.uint64)
        self.bigrams = sketches[:, 2:].astype(np.uint64)

    def at(self, places: np.ndarray) -> pa.Array:
        return pc.replace_substring(self.texts.take(places), _TERMINATOR, b"").cast(
            pa.string()
        )


def _filter_by_letter_sketch(
    left: _SignatureEntries,
    right: _SignatureEntries,
    offsets: np.ndarray,
    counts: np.ndarray,
    max_edit_ratio: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (left, right) indices of pairs whose letter sketches are close in Hamming distance.

    Left entry `i` is compared with `counts[i]` right entries starting at `offsets[i]`. Entries with
    similar candidate counts are batched as the rows of one matrix.
    """
    max_distances = np.minimum(
        left.sizes * (2 * max_edit_ratio / (1 - max_edit_ratio)), 64
    ).astype(np.uint8)
    granularity = 1 << np.maximum(np.frexp(counts)[1] - 3, 0)
    widths = -(-counts // granularity) * granularity
    order = np.argsort(widths, kind="stable")
    padded_letters = np.pad(right.letters, (0, widths.max()))
    for group in np.split(order, _find_run_boundaries(widths[order])[1:-1]):
        width = widths[group[0]]
        windows = sliding_window_view(padded_letters, width)
        step = 1 + _PAIR_BATCH_SIZE // width
        for start in range(0, len(group), step):
            left_idx = group[start : start + step]
            diff_bits = windows[offsets[left_idx]]
            diff_bits ^= left.letters[left_idx, None]
            flat_idx = np.flatnonzero(
                np.bitwise_count(diff_bits) <= max_distances[left_idx, None]
            )
            row_idx = flat_idx // width
            left_idx = left_idx[row_idx]
            col_idx = flat_idx - row_idx * width
            in_range = col_idx < counts[left_idx]
            yield left_idx[in_range], (offsets[left_idx] + col_idx)[in_range]


def _filter_candidate_pairs(
    left: _SignatureEntries,
    right: _SignatureEntries,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    max_edit_ratio: float,
) -> pa.RecordBatch:
    """Return the pairs of unequal texts whose lengths and sketches are within the edit limit."""
    left_lens = left.sizes[left_idx]
    right_lens = right.sizes[right_idx]
    max_edits = (max_edit_ratio * (left_lens + right_lens)).astype(np.int32)
    # Characters align in pairs, so the edit count has the same parity as the combined length.
    max_edits -= (max_edits + left_lens + right_lens) & 1
    distances = np.bitwise_count(left.letters[left_idx] ^ right.letters[right_idx])
    selected = np.flatnonzero(
        np.maximum(distances, abs(left_lens - right_lens)) <= max_edits
    )
    left_idx = left_idx[selected]
    right_idx = right_idx[selected]
    distances = np.bitwise_count(
        left.bigrams.take(left_idx, axis=0) ^ right.bigrams.take(right_idx, axis=0)
    )
    selected = distances.sum(axis=1) <= 3 * max_edits[selected]
    pairs = np.unique(
        left.places[left_idx[selected]].astype(np.int64) << 32
        | right.places[right_idx[selected]]
    )
    texts = [left.at(pairs >> 32), right.at(pairs.astype(np.int32))]
    return pa.record_batch(texts, schema=PAIR_SCHEMA).filter(pc.not_equal(*texts))


def generate_candidate_pairs(
    parcels: pa.Table, max_edit_ratio: float
) -> Iterator[pa.RecordBatch]:
    """Yield `PAIR_SCHEMA` batches of unequal texts that share a key and may be similar.

    The output can contain duplicate pairs.
    """
    sides = parcels.filter(parcels["is_left"]), parcels.filter(
        pc.invert(parcels["is_left"])
    )
    if not all(map(len, sides)):
        return
    (left_texts, left_keys, left_text_idx), (
        right_texts,
        right_keys,
        right_text_idx,
    ) = map(_unpack_buckets, sides)
    right_has_match = (
        left_keys.take(np.searchsorted(left_keys, right_keys), mode="clip")
        == right_keys
    )
    if not right_has_match.any():
        return
    starts, ends = (
        np.searchsorted(right_keys[right_has_match], left_keys, side)
        for side in ("left", "right")
    )
    left_has_match = ends > starts
    left = _SignatureEntries(left_texts, left_text_idx[left_has_match])
    right = _SignatureEntries(right_texts, right_text_idx[right_has_match])
    for left_idx, right_idx in _filter_by_letter_sketch(
        left,
        right,
        starts[left_has_match],
        (ends - starts)[left_has_match],
        max_edit_ratio,
    ):
        if len(
            pairs := _filter_candidate_pairs(
                left, right, left_idx, right_idx, max_edit_ratio
            )
        ):
            yield pairs
