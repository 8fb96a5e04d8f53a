"""Blocking fragments of names, chosen so that any two matching names share at least one.

Whichever score reaches the threshold, it aligns a text containing every word of one name with a
text of at most that length, taken from the other name's words. Few characters of either stay
unaligned, so a segment of the first name, after some *deletions*, appears in the second with some
*gaps*. The probe side ("asked") enumerates every way to delete characters from the segment, and the
index side ("offered") every way to leave gaps. A fragment hashes its characters and gap count.

`slack` is the fraction of two texts' combined length that may stay unaligned.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa

MIN_LENGTH, MAX_LENGTH = 2, 6
MAX_GAPS = 3
# A 25-word name has about this many junctions between a word and a later one.
MAX_JUNCTIONS = 300
FRAGMENTS_TYPE = pa.struct(
    {"asked": pa.list_(pa.int64()), "offered": pa.list_(pa.int64())}
)

_SEGMENT_LENGTH = 8
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Keys are processed in batches of 2**_ROW_BITS, so a row index and a hash pack into 64 bits.
_ROW_BITS = 8
_HASH_BITS = 64 - _ROW_BITS

# Parallel arrays with one entry per fragment: key row indices, gap counts and character hashes.
_FragmentBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def _split_segments(words: Iterable[str]) -> list[str]:
    """Return the distinct words as segments, longest first, splitting very long words."""
    segments = []
    for word in sorted(set(words)):
        count = max(1, len(word) // _SEGMENT_LENGTH)
        segments += [
            word[len(word) * n // count : len(word) * (n + 1) // count]
            for n in range(count)
        ]
    return sorted(segments, key=len, reverse=True)


def _max_deletions_by_gaps(
    key_length: int, num_segments: int, slack: float
) -> list[int]:
    """Return the maximum deletions in the least edited of `num_segments`, indexed by gap count."""
    budget = 2 * slack * key_length
    max_edits = int(budget) // num_segments
    return [
        min(max_edits - gaps, int((budget - (1 - slack) * gaps) / (1 + slack)))
        for gaps in range(min(max_edits, int(slack * key_length)) + 1)
    ]


def _plan_probe_segments(
    key: str, distinctive_words: Iterable[str], slack: float
) -> list[tuple[str, int, int]]:
    """Return (text, fragment length, gaps) for each probe; empty if the words are too short."""
    segments = _split_segments(distinctive_words)
    plans = [
        (
            min(len(segments[count - 1]) - max_deletions[0], MAX_LENGTH),
            count,
            max_deletions,
        )
        for count in range(1, len(segments) + 1)
        if len(max_deletions := _max_deletions_by_gaps(len(key), count, slack))
        <= MAX_GAPS + 1
    ]
    shortest, count, max_deletions = max(plans, default=(0, 0, []))
    return [
        (
            segment[: MAX_LENGTH + deletions],
            min(len(segment) - deletions, MAX_LENGTH),
            gaps,
        )
        for segment in (segments[:count] if shortest >= MIN_LENGTH else ())
        for gaps, deletions in enumerate(max_deletions)
    ]


def _build_source_texts(key: str) -> list[str]:
    """Return the key and the junctions of its sorted words, allowing any words to be skipped.

    The result is empty if there are more than `MAX_JUNCTIONS` junctions.
    """
    context_length = MAX_LENGTH + MAX_GAPS - 1
    junctions, continuations = set(), set()
    for word in sorted(key.split(), reverse=True):
        junctions.update(word[-context_length:] + tail for tail in continuations)
        if len(junctions) > MAX_JUNCTIONS:
            return []
        continuations |= {
            f" {word}{tail}"[:context_length] for tail in ("", *continuations)
        }
    return [key, *junctions]


def _to_code_points(texts: Iterable[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")


def _generate_probe_fragments(
    segments_by_key: Sequence[list[tuple[str, int, int]]],
) -> Iterator[_FragmentBatch]:
    """Hash each segment's subsequences of the planned length, batching segments by shape."""
    by_shape = defaultdict(list)
    for row, segments in enumerate(segments_by_key):
        for text, length, gaps in segments:
            by_shape[len(text), length].append((row, gaps, text))
    for (text_length, length), group in by_shape.items():
        rows, gaps, texts = zip(*group)
        codes = _to_code_points(texts).reshape(-1, text_length)
        subsequences = np.array(list(combinations(range(text_length), length)))
        hashes = np.uint64(0)
        for positions in subsequences.T:
            hashes = (hashes + codes[:, positions]) * _HASH_FACTOR
        yield np.repeat(rows, len(subsequences)), np.repeat(
            gaps, len(subsequences)
        ), hashes.ravel()


def _generate_index_fragments(
    keys: Sequence[str], sources: Sequence[list[str]], slack: float
) -> Iterator[_FragmentBatch]:
    """Hash all character skip-grams of the source texts, extending them one character per step."""
    separator = " " * (MAX_GAPS + 1)
    texts = [
        "".join(source + separator for source in key_sources) for key_sources in sources
    ]
    codes = _to_code_points(texts)
    in_word = ~np.strings.isspace(codes.view("<U1"))
    rows = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    max_gaps = np.array(
        [min(MAX_GAPS, int(slack * len(key))) for key in keys], np.int8
    )[rows]

    ends = np.flatnonzero(in_word)
    gaps = np.zeros(len(ends), np.int8)
    hashes = codes[ends] * _HASH_FACTOR
    for length in range(2, MAX_LENGTH + 1):
        remaining_gaps = max_gaps[ends] - gaps
        extended = []
        for skipped in range(MAX_GAPS + 1):
            valid = np.flatnonzero(
                (remaining_gaps >= skipped) & in_word[ends + skipped + 1]
            )
            extended.append(
                (ends[valid] + skipped + 1, gaps[valid] + skipped, hashes[valid])
            )
        ends, gaps, hashes = map(np.concatenate, zip(*extended))
        hashes = (hashes + codes[ends]) * _HASH_FACTOR
        if length >= MIN_LENGTH:
            yield rows[ends], gaps, hashes


def _group_by_key(batches: Iterable[_FragmentBatch], num_keys: int) -> pa.ListArray:
    """Deduplicate the fragments and group them into one list per key."""
    packed = [
        rows.astype(np.uint64) << _HASH_BITS
        | (hashes + gaps.astype(np.uint64)) * _HASH_FACTOR >> _ROW_BITS
        for rows, gaps, hashes in batches
    ]
    values = np.sort(np.concatenate([np.empty(0, np.uint64), *packed]))
    values = values[np.diff(values, prepend=~values[:1]) != 0]
    offsets = np.searchsorted(
        values >> _HASH_BITS, np.arange(num_keys + 1, dtype=np.uint64)
    )
    return pa.ListArray.from_arrays(offsets, (values << _ROW_BITS).view(np.int64))


def compute_key_fragments(
    keys: pa.Array, word_choices: pa.Array, slack: float
) -> pa.Array:
    """Compute a `FRAGMENTS_TYPE` struct per key, using the first word choice that yields probes.

    The result is null if all chosen words are too short or the key exceeds `MAX_JUNCTIONS`.
    """

    def plan_key(key: str, choices: list[list[str]]) -> tuple[list, list[str]]:
        segments = next(
            filter(
                None, (_plan_probe_segments(key, choice, slack) for choice in choices)
            ),
            [],
        )
        sources = _build_source_texts(key) if segments else []
        return segments if sources else [], sources

    chunks = [pa.array([], FRAGMENTS_TYPE)]
    for start in range(0, len(keys), 1 << _ROW_BITS):
        batch_keys, choices = (
            c.slice(start, 1 << _ROW_BITS).to_pylist() for c in (keys, word_choices)
        )
        segments, sources = zip(*map(plan_key, batch_keys, choices))
        field_arrays = [
            _group_by_key(side, len(batch_keys))
            for side in (
                _generate_probe_fragments(segments),
                _generate_index_fragments(batch_keys, sources, slack),
            )
        ]
        null_mask = pa.array([not key_segments for key_segments in segments])
        chunks.append(
            pa.StructArray.from_arrays(
                field_arrays, fields=list(FRAGMENTS_TYPE), mask=null_mask
            )
        )
    return pa.concat_arrays(chunks)
