"""Shingle sets, bottom-k sketches and near-duplicate matching of a bounded batch in one task.

A bottom-k sketch holds the k smallest values of one hash function over a set. The k smallest values
of two merged sketches are a uniform sample of the sets' union, and the fraction of that sample
present in both estimates their Jaccard similarity (Broder, 1997; Cohen and Kaplan, 2007).
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate, starmap
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterlink.llm.texts import (
    SLICE_BYTES,
    PhraseHasher,
    Words,
    is_oversized,
    sizes_to_offsets,
    iter_slices,
    sorted_distinct,
    hash_windows,
    iter_window_chunks,
)

SKETCH_SCHEMA = "digest binary, n_shingles long, least_overlap int, sketch array<long>"

_NO_VALUE = np.iinfo(np.int64).max
# Shingles of large texts are materialized and compared in this many hash buckets, one pass each.
_SHARES = 8


def _count_overlap(one: set, other: set) -> tuple[int, int]:
    return len(one & other), len(one) + len(other)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    `miss_rate` is the sketch filter's false negative rate for a pair exactly at the threshold. It
    drops steeply above the threshold and is zero for sets that fit in their sketches.

    Texts larger than `part_bytes` are chunked to save memory, which never affects the result.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_rate: float = 1e-6
    part_bytes: int = 2 * 1024 * 1024

    @cached_property
    def least_overlap(self) -> int:
        """Minimum overlap required in a full union sketch, given the allowed `miss_rate`."""
        k = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            comb(k, n) * threshold**n * (1 - threshold) ** (k - n) for n in range(k + 1)
        )
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))

    def _long_set(self, text: pa.Array) -> np.ndarray:
        chunks = iter_window_chunks(text, self.shingle_words, self.part_bytes)
        hashes = (
            hash_windows(words, self.shingle_words).view(np.int64) for words in chunks
        )
        return sorted_distinct(np.concatenate(list(map(sorted_distinct, hashes))))

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        hash_sets = []
        for batch_slice in iter_slices(texts):
            if is_oversized(texts[batch_slice], self.part_bytes):
                hash_sets.append(self._long_set(texts[batch_slice]))
                continue
            words = Words.split(texts[batch_slice])
            _, starts, ends = words.windows(self.shingle_words)
            hashes = PhraseHasher(words.hashes())(starts, ends).view(np.int64)
            hash_sets += map(
                sorted_distinct,
                np.split(hashes, starts.searchsorted(words.bounds[1:-1])),
            )
        return hash_sets

    def _digests(self, texts: pa.Array) -> list[bytes]:
        """Return a digest of each text after normalising ASCII case and whitespace."""
        if not is_oversized(texts, self.part_bytes):
            word_lists = (
                text.lower().split() for text in texts.cast(pa.binary()).to_pylist()
            )
            return [
                hashlib.sha256(b" ".join(words)).digest()[:16] for words in word_lists
            ]
        digest = hashlib.sha256()
        for word_offset, words in Words.in_parts(texts, self.part_bytes):
            if normalised := b" ".join(words.data.tobytes().split()):
                digest.update(b" " + normalised if word_offset else normalised)
        return [digest.digest()[:16]]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a `SKETCH_SCHEMA` struct per text. Identical word sequences share a digest."""
        hash_sets = self._hashed_sets(texts)
        sizes = np.array(list(map(len, hash_sets)))
        union_fits = 100 * sizes <= self.percent * self.sketch_size
        min_overlap = np.where(
            union_fits, -(-self.percent * sizes // 100), self.least_overlap
        )
        fields = {
            "digest": pa.array(self._digests(texts)),
            "n_shingles": sizes,
            "least_overlap": min_overlap.astype(np.int32),
            "sketch": pa.ListArray.from_arrays(
                sizes_to_offsets(np.minimum(sizes, self.sketch_size)),
                np.concatenate([hashes[: self.sketch_size] for hashes in hash_sets]),
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def full_sets(self, texts: pa.Array) -> pa.Array:
        """Return all distinct shingle hashes for each text."""
        hash_sets = self._hashed_sets(texts)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, hash_sets))), np.concatenate(hash_sets)
        )

    def _estimated_alike(
        self, sketch: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return a mask of padded candidates with enough union-sketch overlap with `sketch`."""
        insert_idx = sketch.searchsorted(candidates)
        is_shared = sketch.take(insert_idx, mode="clip") == candidates
        rank_in_union = (
            np.arange(1, self.sketch_size + 1) + insert_idx - is_shared.cumsum(axis=1)
        )
        overlap = (is_shared & (rank_in_union < self.sketch_size)).sum(axis=1)
        union_size = len(sketch) + (~is_shared & (candidates != _NO_VALUE)).sum(axis=1)
        union_fits = union_size < self.sketch_size
        return overlap >= np.where(
            union_fits, -(-self.percent * union_size // 100), self.least_overlap
        )

    def _reaches(
        self, overlap: np.ndarray | int, summed_sizes: np.ndarray | int
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (summed_sizes - overlap)

    def _alike(
        self, probe_hashes: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of full hash sets that meet the Jaccard threshold with `probe_hashes`."""
        hashes = np.concatenate(candidates)
        sizes = np.array(list(map(len, candidates)))
        is_shared = (
            probe_hashes.take(probe_hashes.searchsorted(hashes), mode="clip") == hashes
        )
        return self._reaches(
            np.add.reduceat(is_shared, sizes_to_offsets(sizes)[:-1]),
            len(probe_hashes) + sizes,
        )

    def _shingles(self, text: pa.Scalar) -> set[tuple[bytes, ...]]:
        words = text.as_py().encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _share(self, text: pa.Array, bucket: int) -> set[bytes]:
        """Return the shingles of one text whose hash modulo `_SHARES` equals `bucket`."""
        shingles, size = set(), self.shingle_words
        for words in iter_window_chunks(text, size, min(self.part_bytes, SLICE_BYTES)):
            tokens = words.data.tobytes().split()
            starts = np.flatnonzero(hash_windows(words, size) % _SHARES == bucket)
            shingles.update(
                b" ".join(tokens[start : start + size]) for start in starts.tolist()
            )
        return shingles

    def _exact_test(self, texts: pa.Array) -> Callable[[int, int], bool]:
        """Build a predicate that checks two rows, by index, for a match on unhashed shingles."""
        get_shingles = lru_cache(2)(lambda idx: self._shingles(texts[idx]))
        is_short = pc.binary_length(texts).to_numpy() <= self.part_bytes

        def is_match(*indices: int) -> bool:
            if all(is_short[idx] for idx in indices):
                shingle_pairs = [map(get_shingles, indices)]
            else:
                text_pair = [texts.slice(idx, 1) for idx in indices]
                shingle_pairs = (
                    map(self._share, text_pair, (bucket, bucket))
                    for bucket in range(_SHARES)
                )
            return self._reaches(
                *map(sum, zip(*starmap(_count_overlap, shingle_pairs)))
            )

        return is_match

    def link(self, tile: pa.Table) -> pa.Table:
        """Return edges (a, b) between the connected components of near-duplicates in a tile.

        Each row has a non-blank `text`, a `component` and a `rank`. Each `is_probe` row is compared
        with the `is_target` rows of higher rank, skipping those already connected to it, so a
        near-duplicate cluster costs one comparison per member. Every edge is verified on the
        unhashed shingles.
        """
        texts = tile["text"].combine_chunks()
        hash_sets = self._hashed_sets(texts)
        sizes = np.array(list(map(len, hash_sets)))
        sketches = np.full((len(hash_sets), self.sketch_size), _NO_VALUE)
        for padded_sketch, hashes in zip(sketches, hash_sets):
            padded_sketch[: len(hashes)] = hashes[: self.sketch_size]

        component, rank, is_probe, is_target = (
            tile[name].to_numpy().copy()
            for name in ("component", "rank", "is_probe", "is_target")
        )
        edges, is_match = [], self._exact_test(texts)
        for probe in sorted(np.flatnonzero(is_probe), key=rank.__getitem__):
            passes_size_filter = self._reaches(
                np.minimum(sizes, sizes[probe]), sizes + sizes[probe]
            )
            is_eligible = (
                is_target & (rank > rank[probe]) & (component != component[probe])
            )
            candidates = np.flatnonzero(is_eligible & passes_size_filter)
            if len(candidates):
                candidates = candidates[
                    self._estimated_alike(
                        hash_sets[probe][: self.sketch_size], sketches[candidates]
                    )
                ]
            if len(candidates):
                candidates = candidates[
                    self._alike(
                        hash_sets[probe], [hash_sets[target] for target in candidates]
                    )
                ]
            for target in (
                target for target in candidates if component[target] != component[probe]
            ):
                if is_match(probe, target):
                    edges.append((component[probe], component[target]))
                    component[component == component[target]] = component[probe]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
