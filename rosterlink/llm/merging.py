"""Byte-pair encoding (BPE) of words, split at boundaries that no merge can cross.

If no vocabulary token contains byte `a` followed by byte `b`, no merge can span that pair. Words
are split at all such pairs, each distinct fragment is encoded once, and the resulting tokens are
concatenated. Fragments are shorter than words and repeat more often.
"""

import heapq
from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from rosterlink.llm.texts import binary_array, sizes_to_offsets, get_utf8_buffers

# Fragments up to this length use the vectorized merge; longer ones use a heap, one at a time.
_SHORT_BYTES = 48
_TOMBSTONE = -1
_SLOTS_PER_MERGE = 4
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def concat_list_groups(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive group offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


class _RankTable:
    """Open-addressing hash table mapping distinct keys to their ranks (input positions).

    Looking up a missing key returns the number of keys in the table.
    """

    def __init__(self, keys: np.ndarray):
        self._bits = (_SLOTS_PER_MERGE * len(keys) + 1).bit_length()
        self._keys = np.append(keys, -1)
        slot_ranks = [len(keys)] * (2**self._bits + len(keys))
        for rank, slot in enumerate(self._slots(keys).tolist()):
            while slot_ranks[slot] < len(keys):
                slot += 1
            slot_ranks[slot] = rank
        self._places = np.array(slot_ranks, np.min_scalar_type(len(keys)))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _HASH_FACTOR >> 64 - self._bits).view(np.int64)

    def find(self, keys: np.ndarray, probe_offset: int = 0) -> np.ndarray:
        ranks = self._places.take(self._slots(keys) + probe_offset)
        is_collision = (self._keys.take(ranks) != keys) & (ranks < len(self._keys) - 1)
        if len(collisions := np.flatnonzero(is_collision)):
            ranks[collisions] = self.find(keys[collisions], probe_offset + 1)
        return ranks


class BytePairMerger:
    """Encode words as token ids by applying BPE merges.

    `alphabet` maps bytes to tokens, with one row for non-final bytes and one for word-final bytes.
    `merges` lists (left, right, merged) tokens, highest priority first. `spellings` holds the bytes
    of each token.
    """

    def __init__(
        self,
        alphabet: Sequence[Sequence[int]],
        merges: Sequence[tuple[int, int, int]],
        spellings: Iterable[bytes],
    ):
        self._inner, self._final = np.array(alphabet, np.int32)
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = left << 32 | right
        self._no_merge = len(merges)
        self._table = _RankTable(self._pairs)

        data, offsets = get_utf8_buffers(pa.array(spellings, pa.binary()))
        non_initial_idx = np.setdiff1d(
            np.arange(len(data)), offsets, assume_unique=True
        )
        self.may_join = np.zeros((256, 256), bool)
        self.may_join[data[non_initial_idx - 1], data[non_initial_idx]] = True

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets at which the given words split into fragments."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.may_join[data[:-1], data[1:]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        data, offsets = get_utf8_buffers(words)
        symbols = self._inner[data]
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self._final[data[last_idx]]
        splits = self.cuts(data, offsets)
        fragments = binary_array(symbols, splits * symbols.itemsize).dictionary_encode()
        distinct_data, distinct_offsets = get_utf8_buffers(fragments.dictionary)
        tokens = self._merge(
            distinct_data.view(np.int32), distinct_offsets // symbols.itemsize
        )
        return concat_list_groups(
            tokens.take(fragments.indices), np.searchsorted(splits, offsets)
        )

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        merged = self._merge_short(symbols, offsets)
        for fragment_idx in np.flatnonzero(np.diff(offsets) > _SHORT_BYTES):
            span = slice(*offsets[fragment_idx : fragment_idx + 2])
            merged[span] = self._merge_long(symbols[span].tolist())
        is_token = merged != _TOMBSTONE
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_token)[offsets], merged[is_token]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._table.find(left.astype(np.int64) << 32 | right)

    def _merge_short(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each short fragment's tokens left-aligned in its span, and `_TOMBSTONE` elsewhere.

        Fragments of equal length form the rows of a matrix. Each row applies its highest-priority
        merge (leftmost on ties) and moves to the batch that is one token shorter. Rows with no
        remaining merge are written to the output.
        """
        merged = np.full_like(symbols, _TOMBSTONE)
        sizes = np.diff(offsets)
        initial_ranks = self._ranks(symbols, np.roll(symbols, -1))
        max_size = min(_SHORT_BYTES, sizes.max(initial=0))
        starts, (tokens, ranks) = offsets[:0], np.empty((2, 0, max_size), np.int32)
        for size in range(max_size, 0, -1):
            new_starts = offsets[:-1][sizes == size]
            columns = np.arange(size)
            starts = np.append(starts, new_starts)
            tokens = np.vstack([tokens, symbols[new_starts[:, None] + columns]])
            ranks = np.vstack([ranks, initial_ranks[new_starts[:, None] + columns]])
            ranks[:, -1] = self._no_merge

            best_cols = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(best_cols)), best_cols]
            has_merge = best_ranks < self._no_merge
            merged[starts[~has_merge, None] + columns] = tokens[~has_merge]
            keep_mask = has_merge[:, None] & (columns != best_cols[:, None] + 1)
            starts, tokens, ranks = (
                starts[has_merge],
                tokens[keep_mask],
                ranks[keep_mask],
            )

            # Pairs that span two rows only corrupt the last column's rank, which is reset above.
            merge_idx = np.arange(len(starts)) * (size - 1) + best_cols[has_merge]
            tokens[merge_idx] = self._merged[best_ranks[has_merge]]
            if len(changed := np.append(merge_idx - 1, merge_idx)):
                ranks[changed] = self._ranks(
                    tokens[changed], tokens.take(changed + 1, mode="wrap")
                )
            tokens, ranks = (
                flat.reshape(len(starts), size - 1) for flat in (tokens, ranks)
            )
        return merged

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Merge one fragment of any length in place, leaving `_TOMBSTONE` in vacated positions."""
        size = len(tokens)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def rank_at(pos: int) -> int:
            if pos < 0 or next_pos[pos] == size:
                return self._no_merge
            return self._rank_of.get(
                tokens[pos] << 32 | tokens[next_pos[pos]], self._no_merge
            )

        heap = sorted(rank_at(pos) * size + pos for pos in range(size))
        while heap[0] < self._no_merge * size:
            rank, pos = divmod(heapq.heappop(heap), size)
            if rank == rank_at(pos):
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), _TOMBSTONE
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed in (max(prev_pos[pos], 0), pos):
                    heapq.heappush(heap, rank_at(changed) * size + changed)
        return tokens
