"""Prune the candidates for each name in a large block using score bounds, before exact scoring.

A name fits in a machine word, so its longest common subsequence (LCS) with a candidate takes a few
bit operations per character (Hyyrö, 2004). This gives both token-based scores and the prefix and
suffix window scores, and hence a lower bound. No inner window can have a longer LCS than the full
strings, which gives an upper bound. A candidate is pruned once its upper bound is below the lower
bounds of enough other candidates.

Bounds are scores divided by 200. Each uses a single division so that equal fractions tie exactly.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np

from rosterlink.functions.text import WHITESPACE

# Keys are ASCII except for whitespace, which is mapped to byte values above the ASCII range.
_WHITESPACE_TO_BYTE = {ord(char): 128 + i for i, char in enumerate(WHITESPACE)}
# Batch sizes chosen so that each step's matrices fit in the CPU cache.
_NAMES_AT_ONCE, _ENTRIES_AT_ONCE = 128, 256
# An additional word shared by more than this many pairs gets its own partition of the block.
_MAX_PAIRS_OF_A_WORD = 2_000
# A rank packs a score bound into the high bits and the candidate's tiebreaker into the low bits.
_BOUND_BITS, _PREFERENCE_BITS = 38, 25


class _Key(NamedTuple):
    place: int
    text: str
    words: frozenset[str]


class _Texts:
    def __init__(self, texts: Sequence[str]):
        padded = np.array(
            [text.translate(_WHITESPACE_TO_BYTE).encode("latin-1") for text in texts]
        )
        self.codes = padded.view(np.uint8).reshape(len(texts), -1).T
        self.sizes = np.array([len(text) for text in texts])

    @cached_property
    def masks(self) -> np.ndarray:
        """Bitmasks of each character's positions in each text, indexed by (character, text)."""
        masks = np.zeros(
            (256, len(self.sizes)), np.min_scalar_type(2 ** len(self.codes) - 1)
        )
        for position, codes in enumerate(self.codes):
            masks[codes, np.arange(len(codes))] |= 1 << position
        masks[0] = 0
        return masks

    def aligned(self, others: "_Texts") -> Iterator[np.ndarray]:
        """Yield the LCS bit vectors, indexed by (other, text), after each character of `others`."""
        unmatched = ~np.zeros((len(others.sizes), len(self.sizes)), self.masks.dtype)
        for codes in others.codes:
            matched = unmatched & self.masks[codes]
            unmatched = (unmatched + matched) | (unmatched ^ matched)
            yield ~unmatched

    def common(self, others: "_Texts") -> np.ndarray:
        *_, lcs_bits = self.aligned(others)
        return _popcount(lcs_bits)


class _KeyBatch:
    """A batch of keys in four comparison forms; `shared` holds the words in every key on both sides."""

    def __init__(self, keys: Sequence[_Key], shared: frozenset[str]):
        self.places = np.array([key.place for key in keys])
        self.forward = _Texts([key.text for key in keys])
        self.backward = _Texts([key.text[::-1] for key in keys])
        self.sorted = _Texts([" ".join(sorted(key.text.split())) for key in keys])
        self.rest = _Texts([" ".join(sorted(key.words - shared)) for key in keys])
        self.holders = defaultdict(list)
        for row, key in enumerate(keys):
            for word in key.words - shared:
                self.holders[word].append(row)


def _popcount(bits: np.ndarray) -> np.ndarray:
    counts = np.bitwise_count(bits)
    return counts.astype(np.int64) if counts.dtype == object else counts


def _score_prefixes(names: _Texts, candidates: _Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the shorter text's best ratio against any prefix of the longer, and the full LCS length."""
    name_lens = names.sizes
    candidate_lens = candidates.sizes[:, None]
    candidate_ratio, name_ratio = np.zeros((2, len(candidate_lens), len(name_lens)))
    for prefix_len, lcs_bits in enumerate(names.aligned(candidates), start=1):
        total_lens = np.where(prefix_len <= name_lens, name_lens + prefix_len, np.inf)
        np.maximum(
            candidate_ratio, _popcount(lcs_bits) / total_lens, out=candidate_ratio
        )
    for prefix_len in range(1, min(len(names.codes), len(candidates.codes)) + 1):
        total_lens = np.where(
            prefix_len <= candidate_lens, candidate_lens + prefix_len, np.inf
        )
        np.maximum(
            name_ratio,
            _popcount(lcs_bits & 2**prefix_len - 1) / total_lens,
            out=name_ratio,
        )
    return np.maximum(
        candidate_ratio * (name_lens <= candidate_lens),
        name_ratio * (candidate_lens <= name_lens),
    ), _popcount(lcs_bits)


def _compute_score_bounds(
    names: _KeyBatch, candidates: _KeyBatch, shared_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds by (candidate, name), given the length of the shared words."""
    name_lens = names.rest.sizes
    candidate_lens = candidates.rest.sizes[:, None]
    prefix_len = shared_len + 1
    min_lens = np.minimum(name_lens, candidate_lens)
    token_set_ratio = np.maximum(
        (names.rest.common(candidates.rest) + np.int64(prefix_len))
        / (2 * prefix_len + name_lens + candidate_lens),
        shared_len / (2 * shared_len + min_lens + (min_lens > 0)),
    )
    shares_extra_word = np.zeros(token_set_ratio.shape, bool)
    for word in names.holders.keys() & candidates.holders.keys():
        shares_extra_word[np.ix_(candidates.holders[word], names.holders[word])] = True

    total_lens = names.sorted.sizes + candidates.sorted.sizes[:, None]
    token_sort_ratio = names.sorted.common(candidates.sorted) / total_lens
    prefix_ratio, lcs_lens = _score_prefixes(names.forward, candidates.forward)
    suffix_ratio, _ = _score_prefixes(names.backward, candidates.backward)
    lower = np.maximum.reduce(
        [
            token_set_ratio * ~shares_extra_word,
            token_sort_ratio,
            prefix_ratio,
            suffix_ratio,
        ]
    )

    name_lens = names.forward.sizes
    candidate_lens = candidates.forward.sizes[:, None]
    inner_window_bound = (
        lcs_lens
        / (2 * np.minimum(name_lens, candidate_lens))
        * (abs(name_lens - candidate_lens) > 1)
    )
    return lower, np.where(
        shares_extra_word, 0.5, np.maximum(lower, inner_window_bound)
    )


def _partition_by_shared_words(
    names: list[_Key], candidates: list[_Key], token: str
) -> Iterator[tuple]:
    """Yield (names, candidates, shared words) partitions that cover each pair exactly once.

    Few pairs within a partition share any additional word.
    """

    def filter_by_word(keys: list[_Key], word: str, present: bool) -> list[_Key]:
        return [key for key in keys if (word in key.words) == present]

    stack = [(names, candidates, frozenset([token]))]
    while stack:
        names, candidates, shared = stack.pop()
        name_freqs, candidate_freqs = (
            Counter(w for key in side for w in key.words)
            for side in (names, candidates)
        )
        pair_counts = (
            (name_freqs[word] * candidate_freqs[word], word)
            for word in name_freqs.keys() - shared
        )
        pair_count, word = max(pair_counts, default=(0, ""))
        if pair_count <= max(_MAX_PAIRS_OF_A_WORD, len(names) + len(candidates)):
            yield names, candidates, shared
            continue
        stack.append((filter_by_word(names, word, False), candidates, shared))
        stack.append(
            (
                filter_by_word(names, word, True),
                filter_by_word(candidates, word, False),
                shared,
            )
        )
        stack.append(
            (
                filter_by_word(names, word, True),
                filter_by_word(candidates, word, True),
                shared | {word},
            )
        )


def _batch_by_length(
    keys: list[_Key], shared: frozenset[str], size: int
) -> list[_KeyBatch]:
    """Batch keys of similar length so that one long key does not force padding on many others."""
    sorted_keys = sorted(keys, key=lambda key: len(key.text))
    length_groups = groupby(
        sorted_keys, lambda key: max(len(key.text) - 1, 31).bit_length()
    )
    groups = [list(group) for _, group in length_groups]
    return [
        _KeyBatch(group[i : i + size], shared)
        for group in groups
        for i in range(0, len(group), size)
    ]


def _encode_rank(bounds: np.ndarray, tiebreaker: np.ndarray) -> np.ndarray:
    return (bounds * 2**_BOUND_BITS).astype(np.int64) << _PREFERENCE_BITS | tiebreaker


def find_top_candidates(
    names: Sequence[str], candidates: Sequence[str], token: str, count: int
) -> list[np.ndarray]:
    """Return a superset of each name's top `count` candidates.

    The result is four arrays: name index, candidate index, lower bound and upper bound. All keys
    must contain `token`, and neither side may be empty. Ties go to the later candidate.
    """
    keys_by_side = (
        [_Key(i, text, frozenset(text.split())) for i, text in enumerate(side)]
        for side in (names, candidates)
    )
    top_ranks = np.full((count, len(names)), -1)
    results = []
    for name_keys, candidate_keys, shared in _partition_by_shared_words(
        *keys_by_side, token
    ):
        candidate_batches = _batch_by_length(candidate_keys, shared, _ENTRIES_AT_ONCE)
        for name_batch in _batch_by_length(name_keys, shared, _NAMES_AT_ONCE):
            for candidate_batch in candidate_batches:
                lower, upper = _compute_score_bounds(
                    name_batch, candidate_batch, len(" ".join(shared))
                )
                ranks = np.vstack(
                    [
                        top_ranks[:, name_batch.places],
                        _encode_rank(lower, candidate_batch.places[:, None]),
                    ]
                )
                top_ranks[:, name_batch.places] = np.partition(ranks, -count, axis=0)[
                    -count:
                ]
                selected = np.nonzero(
                    _encode_rank(upper, candidate_batch.places[:, None])
                    >= top_ranks[0, name_batch.places]
                )
                pairs = (
                    name_batch.places[selected[1]],
                    candidate_batch.places[selected[0]],
                )
                results.append((*pairs, lower[selected], upper[selected]))
    name_idx, candidate_idx, lower, upper = map(np.concatenate, zip(*results))
    return [
        column[_encode_rank(upper, candidate_idx) >= top_ranks[0, name_idx]]
        for column in (name_idx, candidate_idx, lower, upper)
    ]
