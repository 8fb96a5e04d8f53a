"""Vectorized NumPy kernels for string metrics that Spark does not provide.

Each takes and returns Arrow arrays and processes a whole batch at once, for texts of any length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BIGRAM_WORDS = 4
# Covering this many edits takes 255 hashes.
MAX_MASKED_EDITS = 7
BIGRAMS_PER_SAMPLE = 4

# Texts up to this length share one padding bucket; each doubling beyond it gets its own.
_COMMON_LENGTH = 24
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Match key characters, in roughly descending order of frequency in names.
_CHARS_BY_FREQUENCY = b"aeinrol stmdcuvhbkgzpyfjwqx"
_NUM_CODING_TRIALS = 32
_HASH_BATCH_SIZE = 1_000_000


class _Texts:
    """A batch of strings as one array of code points; null and blank strings count as empty."""

    def __init__(self, *arrays: pa.Array):
        texts = pa.concat_arrays([array.cast(pa.string()) for array in arrays])
        texts = pc.if_else(pc.utf8_is_space(texts), "", texts).fill_null("")
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
            0
        ].as_py()
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self.unused_code = int(codes.max(initial=0)) + 1
        self.codes = codes.astype(np.min_scalar_type(self.unused_code + 1))
        self.sizes = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def padded(self, indices: np.ndarray, fill_value: int) -> np.ndarray:
        """Return the selected texts as a padded matrix: a row per position, a column per text."""
        sizes = self.sizes[indices]
        positions = np.arange(sizes.max())[:, None]
        codes = self.codes.take(self.starts[indices] + positions, mode="clip")
        return np.where(positions < sizes, codes, self.codes.dtype.type(fill_value))


def _compute_semi_local_lcs(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Align each short text with all substrings of its long text in one pass.

    The longest common subsequence (LCS) length of `short` and `long[start:end]` is the number of
    positions in that range whose returned threshold is at most `start` (Alves, Cáceres and Song,
    "An all-substrings common subsequence algorithm", 2008). The cells of an anti-diagonal are
    independent, so each step processes one anti-diagonal for all pairs.
    """
    height, width = len(short), len(long)
    short_reversed = short[::-1]
    thresholds = np.empty(long.shape, np.min_scalar_type(width))
    thresholds[:] = np.arange(1, width + 1)[:, None]
    carry = np.zeros(short.shape, thresholds.dtype)
    for diagonal in range(1, height + width):
        columns = slice(max(0, diagonal - height), min(width, diagonal))
        rows = slice(
            height - diagonal + columns.start, height - diagonal + columns.stop
        )
        horizontal = carry[rows]
        vertical = thresholds[columns]
        swap_bits = (horizontal ^ vertical) * (
            (short_reversed[rows] == long[columns]) | (horizontal > vertical)
        )
        horizontal ^= swap_bits
        vertical ^= swap_bits
    return thresholds


def _align_pairs(
    texts: _Texts, short: np.ndarray, long: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Align non-empty pairs in length buckets, yielding their indices and LCS thresholds."""

    def get_length_buckets(indices: np.ndarray) -> np.ndarray:
        return np.ceil(np.log2(np.maximum(texts.sizes[indices] / _COMMON_LENGTH, 1)))

    buckets = get_length_buckets(short) * 64 + get_length_buckets(long)
    non_empty = texts.sizes[short] > 0
    for bucket in np.unique(buckets[non_empty]):
        pairs = np.flatnonzero(non_empty & (buckets == bucket))
        yield pairs, _compute_semi_local_lcs(
            texts.padded(short[pairs], texts.unused_code),
            texts.padded(long[pairs], texts.unused_code + 1),
        )


def _order_by_length(
    left: pa.Array, right: pa.Array
) -> tuple[_Texts, np.ndarray, np.ndarray]:
    texts = _Texts(left, right)
    left_idx, right_idx = np.arange(2 * len(left)).reshape(2, -1)
    swapped = texts.sizes[left_idx] > texts.sizes[right_idx]
    return (
        texts,
        np.where(swapped, right_idx, left_idx),
        np.where(swapped, left_idx, right_idx),
    )


def _compute_lcs_lengths(
    left: pa.Array, right: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lengths of each pair's LCS, shorter text and longer text."""
    texts, short, long = _order_by_length(left, right)
    lcs_lengths = np.zeros(len(left), np.int64)
    for pairs, thresholds in _align_pairs(texts, short, long):
        lcs_lengths[pairs] = (thresholds == 0).sum(axis=0)
    return lcs_lengths, texts.sizes[short], texts.sizes[long]


def _similarity_ratio(lcs_lengths: np.ndarray, total_lengths: np.ndarray) -> np.ndarray:
    # Use a single division of whole numbers so that equal fractions give equal scores.
    return 200.0 * lcs_lengths / np.maximum(total_lengths, 1)


def _to_score_array(scores: np.ndarray, left: pa.Array, right: pa.Array) -> pa.Array:
    null_mask = pc.or_(left.is_null(), right.is_null()).to_numpy(zero_copy_only=False)
    return pa.array(scores, pa.float64(), mask=null_mask)


def ratios(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return 200 * LCS length / combined length for each pair, or 0 for empty texts."""
    lcs_lengths, short_lengths, long_lengths = _compute_lcs_lengths(left, right)
    return _to_score_array(
        _similarity_ratio(lcs_lengths, short_lengths + long_lengths), left, right
    )


def stem_ratios(stem_sizes: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the highest ratio between any two of "stem", "stem left" and "stem right"."""
    stem_lengths = stem_sizes.fill_null(0).to_numpy().astype(np.int64)
    prefix_lengths = stem_lengths + (stem_lengths > 0)
    lcs_lengths, short_lengths, long_lengths = _compute_lcs_lengths(left, right)
    full_scores = _similarity_ratio(
        prefix_lengths + lcs_lengths, 2 * prefix_lengths + short_lengths + long_lengths
    )
    stem_scores = _similarity_ratio(
        stem_lengths,
        stem_lengths
        + np.where(short_lengths > 0, prefix_lengths + short_lengths, stem_lengths),
    )
    return _to_score_array(np.maximum(full_scores, stem_scores), left, right)


def window_ratios(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the highest ratio between the shorter text and any same-length window of the longer.

    Windows may extend past either end. Texts of equal length are compared in both directions.
    """
    texts, short, long = _order_by_length(left, right)
    same_length = np.flatnonzero(texts.sizes[short] == texts.sizes[long])
    short, long = np.append(short, long[same_length]), np.append(
        long, short[same_length]
    )
    best_scores = np.zeros(len(short))
    for pairs, thresholds in _align_pairs(texts, short, long):
        short_lengths = texts.sizes[short[pairs]]
        long_lengths = texts.sizes[long[pairs]]
        width, num_pairs = thresholds.shape
        positions = np.arange(width)[:, None]

        # A position counts for every window that starts between `min_start` and the position.
        min_start = np.maximum(thresholds, positions + 1 - short_lengths)
        bins = (min_start * num_pairs + np.arange(num_pairs)).ravel()
        start_counts = np.bincount(bins, minlength=(width + 1) * num_pairs).reshape(
            -1, num_pairs
        )[:width]
        window_lcs = start_counts.cumsum(axis=0) - positions
        window_scores = _similarity_ratio(
            window_lcs,
            short_lengths + np.clip(long_lengths - positions, 0, short_lengths),
        )

        prefix_lcs = (thresholds == 0).cumsum(axis=0) * (positions < short_lengths)
        prefix_scores = _similarity_ratio(prefix_lcs, short_lengths + positions + 1)
        best_scores[pairs] = np.maximum(window_scores, prefix_scores).max(axis=0)
    scores = best_scores[: len(left)]
    reverse_scores = best_scores[len(left) :]
    scores[same_length] = np.maximum(scores[same_length], reverse_scores)
    return _to_score_array(scores, left, right)


def fingerprints(keys: pa.Array) -> pa.Array:
    """Compute a bitset fingerprint of each key as a list of 64-bit words.

    The first word has a bit for the first and the second occurrence of each letter. The other
    `BIGRAM_WORDS` have a bit for each bigram. Distinct letters or bigrams may collide on a bit,
    which can only overestimate the similarity of two keys.
    """
    texts = _Texts(keys)
    codes = texts.codes.astype(np.int64)
    rows = np.repeat(np.arange(len(keys)), texts.sizes)

    is_visible = (codes > ord(" ")) & (codes <= ord("z"))
    bins = rows[is_visible] * 32 + codes[is_visible] % 32
    counts = np.bincount(bins, minlength=len(keys) * 32).reshape(-1, 32)

    starts = np.flatnonzero(rows[:-1] == rows[1:])
    hashes = (codes[starts] * 131 + codes[starts + 1]).astype(np.uint64) * _HASH_FACTOR
    bigrams = np.zeros((len(keys), 64 * BIGRAM_WORDS), bool)
    bigrams[rows[starts], (hashes >> np.uint64(56)) % np.uint64(64 * BIGRAM_WORDS)] = (
        True
    )

    words = np.packbits(np.hstack([counts > 0, counts > 1, bigrams])).view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(len(keys) + 1) * (1 + BIGRAM_WORDS), words
    )


def _build_character_masks() -> np.ndarray:
    """Build ASCII masks that keep a character if its code shares an odd number of bits with theirs.

    Any code assignment is exact. The one selected here ensures that even the sparsest masks keep
    enough characters to distinguish names.
    """
    weights = np.zeros(128)
    code_limit = 2 << MAX_MASKED_EDITS
    weights[list(_CHARS_BY_FREQUENCY)] = 0.88 ** np.arange(len(_CHARS_BY_FREQUENCY))
    codings = np.random.RandomState(0).randint(
        1, code_limit, (_NUM_CODING_TRIALS, 128, 1)
    )
    codings[:, 0] = 0  # Exclude the padding character from every mask.
    masks = np.bitwise_count(codings & np.arange(1, code_limit)) % 2 == 1
    coverage = weights @ masks / weights.sum()
    return masks[np.exp(-20 * coverage).sum(axis=1).argmin()]


def masked_hashes(keys: pa.Array, edits: pa.Array) -> pa.Array:
    """Hash each key under `2 ** (edits + 1) - 1` masks, each excluding about half of the alphabet.

    For any `edits` characters, one of these masks excludes them all, so keys within that many
    insertions and deletions share a hash (Pagh, "Locality-sensitive hashing without false
    negatives", 2016). The masks for fewer edits are a prefix of those for more.
    """
    texts = _Texts(keys)
    masks = _build_character_masks()
    counts = 2 ** (edits.fill_null(-1).to_numpy().astype(np.int64) + 1) - 1
    counts[texts.sizes == 0] = 0
    offsets = np.append(0, np.cumsum(counts))
    hashes = np.empty(offsets[-1], np.uint64)
    for num_masks in np.unique(counts[counts > 0]):
        rows = np.flatnonzero(counts == num_masks)
        state = np.tile(
            np.arange(1, num_masks + 1, dtype=np.uint64) << np.uint64(8), (len(rows), 1)
        )
        for codes in texts.padded(rows, 0) % 128:
            state = np.where(
                masks[codes, :num_masks], (state + codes[:, None]) * _HASH_FACTOR, state
            )
        hashes[offsets[rows, None] + np.arange(num_masks)] = state
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))


def sampled_bigrams(keys: pa.Array, samples: pa.Array) -> pa.Array:
    """Compute `samples` bottom-k MinHash values of each key's bigrams, including both boundaries.

    A sample is the first `BIGRAMS_PER_SAMPLE` bigrams in a random order shared by all keys. Two
    keys agree on it if both contain the first `BIGRAMS_PER_SAMPLE` of the union of their bigrams.
    """
    texts = _Texts(keys)
    counts = np.where(
        texts.sizes >= BIGRAMS_PER_SAMPLE, samples.fill_null(0).to_numpy(), 0
    )
    offsets = np.append(0, np.cumsum(counts))
    hashes = np.empty(offsets[-1], np.uint64)
    for size, count in set(zip(texts.sizes[counts > 0], counts[counts > 0])):
        group_rows = np.flatnonzero((texts.sizes == size) & (counts == count))
        multipliers = (
            np.random.RandomState(0).randint(2**64, size=(count, 1), dtype=np.uint64)
            | 1
        )
        num_batches = min(
            len(group_rows), 1 + len(group_rows) * size * count // _HASH_BATCH_SIZE
        )
        for rows in np.array_split(group_rows, num_batches):
            codes = np.pad(texts.padded(rows, 0).T.astype(np.uint64), ((0, 0), (1, 1)))
            bigrams = np.sort(codes[:, :-1] << 21 | codes[:, 1:])
            positions = np.arange(size + 1, dtype=np.uint64)
            is_first = bigrams != np.roll(bigrams, 1, axis=1)
            occurrence_idx = positions - np.maximum.accumulate(
                positions * is_first, axis=1
            )
            mixed = (occurrence_idx << 42 | bigrams) * _HASH_FACTOR
            ranked = np.partition(
                (mixed ^ mixed >> 29)[:, None] * multipliers, BIGRAMS_PER_SAMPLE
            )
            sample_hashes = ranked[..., :BIGRAMS_PER_SAMPLE].sum(axis=2)
            hashes[offsets[rows, None] + np.arange(count)] = sample_hashes
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
