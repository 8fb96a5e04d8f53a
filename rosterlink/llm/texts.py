"""Batches of texts as NumPy arrays, for the vectorised steps that run inside tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels hold some tens of bytes per byte of text, so they take a batch in slices of this size.
SLICE_BYTES = 256 * 1024

ASCII_SPACE = b" \t\n\v\f\r"

_RETAINED_BLOCK_BYTES = 24 * 1024 * 1024
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def byte_lookup_table(members: bytes) -> np.ndarray:
    """A table that tells for each byte value whether it is among the members."""
    return np.isin(np.arange(256), list(members))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive parts of these sizes: its part, and its place in it."""
    part = np.repeat(np.arange(len(sizes)), sizes)
    return part, np.arange(len(part)) - sizes_to_offsets(sizes)[part]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """`np.unique` by sorting, which is far quicker than its hashing when most values differ."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def _reuse_freed_memory() -> None:
    """Keep the C allocator from handing each slice's memory back, only to fault it in again.

    glibc holds on to twice the largest block that it has seen freed. This one is never touched.
    """
    np.empty(_RETAINED_BLOCK_BYTES, np.uint8)


def release_freed_memory() -> None:
    """End a task that needed much memory. Its worker lives on, and would keep that while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of non-null texts within `limit` bytes. A longer text comes alone."""
    _reuse_freed_memory()
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def is_oversized(texts: pa.Array, limit: int = SLICE_BYTES) -> bool:
    """Whether one of the `slices` is a single text over the limit, to be taken in parts."""
    return len(texts) == 1 and pc.binary_length(texts)[0].as_py() > limit


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, without a copy, and the texts' offsets in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The parts of an array between consecutive byte offsets, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_bounded_chunks(
    texts: pa.Array,
    may_cut: Callable[[np.ndarray], np.ndarray],
    limit: int = SLICE_BYTES,
) -> Iterator[tuple[int, pa.Array]]:
    """Like `slices`, as (the first text's place, texts), but a longer text comes in several parts.

    `may_cut` tells of some consecutive bytes before which of them a text may be cut. A part ends at
    the first such place from `limit` bytes on.
    """
    for some in iter_slices(texts, limit):
        data, _ = get_utf8_buffers(texts[some])
        if len(data) <= limit:
            yield some.start, texts[some]
            continue
        start, ahead = 0, limit
        while start < len(data):
            cuts = np.flatnonzero(may_cut(data[ahead : ahead + limit + 1]))
            if len(cuts) or ahead >= len(data):
                ahead = ahead + cuts[0] if len(cuts) else len(data)
                yield some.start, binary_array(data, np.array([start, ahead])).cast(
                    pa.string()
                )
                start = ahead
            ahead += limit


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of the bytes, read eight at a time."""
    chunks = (ends - starts + 7) // 8
    span, rank = expand_segments(chunks)
    at = starts[span] + 8 * rank
    left = (ends[span] - at).view(np.uint64)
    eights = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    own_bytes = eights[at] << (64 - 8 * np.minimum(left, 8))
    return np.add.reduceat(
        mix64(mix64(own_bytes) + left), sizes_to_offsets(chunks)[:-1]
    )


class Words(NamedTuple):
    """The words of some texts, with A to Z in lower case.

    Text `i` begins at byte `offsets[i]` of `data` and has words `bounds[i]` to `bounds[i + 1]`.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = ASCII_SPACE) -> "Words":
        """Cut non-null texts at runs of separators, which are ASCII characters."""
        closed = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", chr(separators[0])
        )
        data, offsets = get_utf8_buffers(pc.ascii_lower(closed))
        edges = np.flatnonzero(
            np.diff(byte_lookup_table(separators).take(data), prepend=True)
        )
        starts, ends = edges.reshape(-1, 2).T.copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @classmethod
    def in_parts(
        cls,
        text: pa.Array,
        limit: int,
        overlap: int = 0,
        separators: bytes = ASCII_SPACE,
    ) -> Iterator[tuple[int, "Words"]]:
        """One text in parts of about `limit` bytes, each with the number of its first word.

        A part begins with the last `overlap` words of the one before it. No word is ever cut.
        """
        carried, first = b"", 0
        for _, part in iter_bounded_chunks(
            text, byte_lookup_table(separators).take, limit
        ):
            words = cls.split(
                pa.array([carried + get_utf8_buffers(part)[0].tobytes()]), separators
            )
            yield first, words
            done = max(len(words.starts) - overlap, 0)
            last = zip(words.starts[done:], words.ends[done:])
            carried = separators[:1].join(
                words.data[start:end].tobytes() for start, end in last
            )
            first += done

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def spelled(self) -> pa.Array:
        """The bytes of each word."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return binary_array(self.data, edges).take(np.arange(0, len(edges) - 1, 2))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word and end of every `size` consecutive words of a text.

        A text of fewer words, but not none, has one window of them all.
        """
        counts = self.counts
        text, rank = expand_segments(np.maximum(counts - size + 1, counts > 0))
        first = self.bounds[text] + rank
        return text, first, first + np.minimum(counts, size)[text]


class PhraseHasher:
    """Hashes any run of consecutive words in constant time, wherever it stands."""

    def __init__(self, word_hashes: np.ndarray):
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(word_hashes), base, np.uint64))

        self._sums = np.append(
            np.uint64(0), np.cumsum(word_hashes * powers(_ODD_MULTIPLIER))
        )
        self._shifts_back = powers(pow(_ODD_MULTIPLIER, -1, 2**64))

    def __call__(
        self, first: np.ndarray | slice, end: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[end] - self._sums[first]) * self._shifts_back[first])


def iter_window_chunks(text: pa.Array, size: int, limit: int) -> Iterator[Words]:
    """Parts of one text whose `windows` of this size are those of the whole text, each once."""
    for first, words in Words.in_parts(text, limit, size - 1):
        if len(words.starts) >= size:
            yield words
    if first + len(words.starts) < size:
        yield words


def hash_windows(words: Words, size: int) -> np.ndarray:
    """The hash of each of the `windows` of this size."""
    return PhraseHasher(words.hashes())(*words.windows(size)[1:])
