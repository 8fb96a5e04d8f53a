"""Detect and remove benchmark contamination in training documents.

Every window of consecutive words (n-gram) in the benchmark is added to a broadcast hash set.
Documents are scanned map-side: each window is looked up by hash, and every hit is verified against
the actual words. A benchmark too large for one broadcast is split into blocks, with one pass per
block. Only the findings for matching texts are retained between passes. Long texts are scanned in
overlapping chunks, using one byte of memory per word.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    expr,
    octet_length,
    sha2,
    struct,
    substring,
    when,
    zip_with,
)

from rosterlink.llm.corpus import doc_id, temp_column_name, make_text_udf, sanitize_text
from rosterlink.llm.texts import (
    SLICE_BYTES,
    PhraseHasher,
    Words,
    expand_segments,
    is_oversized,
    sizes_to_offsets,
)
from rosterlink.operators.frames import aggregate
from rosterlink.operators.joins import lookup_join
from rosterlink.sources.scratch import materialize

WINDOW_WORDS = 10
# Benchmark text per block. Its window set uses about ten times as much memory per executor core.
MAX_BLOCK_BYTES = 8 * 1024 * 1024
# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_SLOTS_PER_WINDOW = 16
_BYTES_PER_ITEM = 32
_VERIFY_BATCH_SIZE = 20_000
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_FINDINGS_TYPE = (
    "struct<n_words: long, item_ids: array<string>, "
    f"spans: array<struct<{', '.join(f'{field}: long' for field in _SPAN_FIELDS)}>>>"
)


def _gather_word_bytes(words: Words, indices: np.ndarray) -> np.ndarray:
    word_idx, byte_offset = expand_segments(words.ends[indices] - words.starts[indices])
    return words.data[words.starts[indices][word_idx] + byte_offset]


def _words_equal(
    left: Words, left_idx: np.ndarray, right: Words, right_idx: np.ndarray
) -> np.ndarray:
    lengths = left.ends[left_idx] - left.starts[left_idx]
    is_equal = lengths == right.ends[right_idx] - right.starts[right_idx]
    mismatches = _gather_word_bytes(left, left_idx[is_equal]) != _gather_word_bytes(
        right, right_idx[is_equal]
    )
    is_equal[is_equal] = ~np.logical_or.reduceat(
        mismatches, sizes_to_offsets(lengths[is_equal])[:-1]
    )
    return is_equal


def _repeats_previous(
    words: Words, hashes: np.ndarray, first: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose words exactly match those of the preceding window."""
    is_duplicate = np.zeros(len(hashes), bool)
    candidates = 1 + np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (length[1:] == length[:-1])
    )
    for batch in np.split(
        candidates, range(_VERIFY_BATCH_SIZE, len(candidates), _VERIFY_BATCH_SIZE)
    ):
        window_idx, offset = expand_segments(length[batch])
        is_equal = _words_equal(
            words,
            first[batch][window_idx] + offset,
            words,
            first[batch - 1][window_idx] + offset,
        )
        is_duplicate[batch] = (
            np.bincount(window_idx[~is_equal], minlength=len(batch)) == 0
        )
    return is_duplicate


class _WindowSet(NamedTuple):
    """The distinct windows in a block of benchmark items, sorted by hash.

    `holders[bounds[i] : bounds[i + 1]]` lists the indices of the items that contain window `i`.
    """

    words: tuple
    item_ids: list[str | None]
    lengths: list[int]
    occupied: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    length: np.ndarray
    holders: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_WindowSet":
        words = Words.split(items["text"].combine_chunks(), SEPARATORS)
        item_idx, first, end = words.windows(window_words)
        hashes = PhraseHasher(words.hashes())(first, end)
        occupied = np.zeros(
            1 << max(16, (_SLOTS_PER_WINDOW * len(hashes)).bit_length()), bool
        )
        occupied[hashes % len(occupied)] = True
        order = np.argsort(hashes)
        item_idx, *spans = (
            column[order].astype(np.int32) for column in (item_idx, first, end - first)
        )
        distinct_idx = np.flatnonzero(~_repeats_previous(words, hashes[order], *spans))
        windows = (column[distinct_idx] for column in (hashes[order], *spans))
        item_ids = items["item_id"].to_pylist()
        lengths = np.unique(end - first).tolist()
        bounds = np.append(distinct_idx, len(item_idx))
        return cls(
            tuple(words), item_ids, lengths, occupied, *windows, item_idx, bounds
        )

    def _candidates(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (indices into `hashes`, indices of windows with the same hash)."""
        indices = np.flatnonzero(
            self.occupied.take((hashes & len(self.occupied) - 1).view(np.int64))
        )
        low, high = (
            np.searchsorted(self.hashes, hashes[indices], side)
            for side in ("left", "right")
        )
        offsets = sizes_to_offsets(high - low)
        for batch_start in range(0, offsets[-1], _VERIFY_BATCH_SIZE):
            pair_idx = np.arange(
                batch_start, min(batch_start + _VERIFY_BATCH_SIZE, offsets[-1])
            )
            hit_idx = np.searchsorted(offsets, pair_idx, "right") - 1
            yield indices[hit_idx], low[hit_idx] + pair_idx - offsets[hit_idx]

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of verified matches as (text indices, window indices, word indices)."""
        hasher = PhraseHasher(words.hashes())
        n_words = len(words.starts)
        benchmark_words = Words(*self.words)
        for length in (length for length in self.lengths if length <= n_words):
            hashes = hasher(slice(n_words - length + 1), slice(length, None))
            for starts, window_idx in self._candidates(hashes):
                text_idx = np.searchsorted(words.bounds, starts, "right") - 1
                is_valid = (self.length[window_idx] == length) & (
                    starts + length <= words.bounds[text_idx + 1]
                )
                text_idx = text_idx[is_valid]
                window_idx = window_idx[is_valid]
                word_idx = np.add.outer(starts[is_valid], np.arange(length))
                benchmark_word_idx = np.add.outer(
                    self.first[window_idx], np.arange(length)
                )
                is_match = _words_equal(
                    words, word_idx, benchmark_words, benchmark_word_idx
                ).all(axis=1)
                yield text_idx[is_match], window_idx[is_match], word_idx[is_match]

    def _items_of(self, windows: set[int]) -> list[str | None]:
        item_mask = np.zeros(len(self.item_ids), bool)
        for window_idx in windows:
            item_mask[
                self.holders[self.bounds[window_idx] : self.bounds[window_idx + 1]]
            ] = True
        return [self.item_ids[item_idx] for item_idx in np.flatnonzero(item_mask)]

    def _scan_in_parts(
        self, text: pa.Array, prior_findings: dict, part_bytes: int
    ) -> pa.Array:
        overlap = max(self.lengths, default=1) - 1
        hit_flags = bytearray()
        windows = set()
        for word_offset, words in Words.in_parts(text, part_bytes, overlap, SEPARATORS):
            is_hit = np.frombuffer(
                hit_flags[word_offset:].ljust(len(words.starts), b"\0"), bool
            )
            for _, hit_windows, hit_words in self.occurrences(words):
                is_hit[hit_words] = True
                windows.update(hit_windows.tolist())
            hit_flags[word_offset:] = is_hit.tobytes()
        is_hit = np.frombuffer(hit_flags, bool)
        for span in prior_findings["spans"]:
            is_hit[span["first_word"] : span["end_word"]] = True
        item_ids = {*prior_findings["item_ids"], *self._items_of(windows)}
        spans = _find_hit_spans_chunked(text, is_hit, part_bytes) if item_ids else []
        return _build_findings([len(is_hit)], [item_ids], [spans])

    def scan(
        self, texts: pa.Array, prior_findings: pa.Array, part_bytes: int = SLICE_BYTES
    ) -> pa.Array:
        """Return the findings for each text, merged with those from previous blocks."""
        if is_oversized(texts, part_bytes):
            return self._scan_in_parts(texts, prior_findings[0].as_py(), part_bytes)
        words = Words.split(texts, SEPARATORS)
        is_hit = np.zeros(len(words.starts), bool)
        item_ids: list[set] = [set() for _ in texts]
        for text_idx, findings in enumerate(prior_findings.to_pylist()):
            item_ids[text_idx].update(findings["item_ids"])
            for span in findings["spans"]:
                is_hit[words.bounds[text_idx] :][
                    span["first_word"] : span["end_word"]
                ] = True
        windows_by_text = defaultdict(set)
        for hit_texts, hit_windows, hit_words in self.occurrences(words):
            is_hit[hit_words] = True
            for text_idx, window_idx in zip(hit_texts.tolist(), hit_windows.tolist()):
                windows_by_text[text_idx].add(window_idx)
        for text_idx, windows in windows_by_text.items():
            item_ids[text_idx].update(self._items_of(windows))

        spans = [
            _find_hit_spans(words, is_hit, text_idx) if ids else []
            for text_idx, ids in enumerate(item_ids)
        ]
        return _build_findings(words.counts, item_ids, spans)


def _build_findings(
    n_words: Sequence[int], item_ids: list[set], spans: list[list[tuple]]
) -> pa.Array:
    fields = {
        "n_words": pa.array(n_words, pa.int64()),
        "item_ids": pa.array(map(list, item_ids), pa.list_(pa.string())),
        "spans": pa.array(
            spans, pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64())))
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _runs(is_hit: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end indices of each run of matched words."""
    return np.flatnonzero(np.diff(is_hit, prepend=False, append=False)).reshape(-1, 2).T


def _find_hit_spans(words: Words, is_hit: np.ndarray, text: int) -> list[tuple]:
    """Return the matched spans in one text as word offsets and code point offsets."""
    word_slice = slice(*words.bounds[text : text + 2])
    first, end = _runs(is_hit[word_slice])
    text_start, text_end = words.offsets[text : text + 2]
    char_offsets = sizes_to_offsets(words.data[text_start:text_end] & 0xC0 != 0x80)
    start = words.starts[word_slice][first] - text_start
    stop = words.ends[word_slice][end - 1] - text_start
    return list(zip(first, end, char_offsets[start], char_offsets[stop]))


def _find_hit_spans_chunked(
    text: pa.Array, is_hit: np.ndarray, part_bytes: int
) -> list[tuple]:
    """Like `_find_hit_spans`, but re-split a long text into words one chunk at a time."""
    first, end = _runs(is_hit)
    starts, stops, base_offset = [], [], 0
    for word_offset, words in Words.in_parts(text, part_bytes, separators=SEPARATORS):
        char_offsets = base_offset + sizes_to_offsets(words.data[:-1] & 0xC0 != 0x80)
        for output, word_idx, byte_offsets in (
            (starts, first, words.starts),
            (stops, end - 1, words.ends),
        ):
            chunk_word_idx = word_idx[
                slice(
                    *word_idx.searchsorted(
                        [word_offset, word_offset + len(byte_offsets)]
                    )
                )
            ]
            output += char_offsets[byte_offsets[chunk_word_idx - word_offset]].tolist()
        base_offset = char_offsets[-1]
    return list(zip(first, end, starts, stops))


def _build_window_sets(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> Iterator[_WindowSet]:
    """Hash-partition the benchmark into blocks of about `block_bytes` and yield their window sets."""
    items = benchmark.select(col("item_id").cast("string"), sanitize_text()).distinct()
    total_bytes = (
        items.select(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    num_blocks = -(-total_bytes // block_bytes)
    for block in range(num_blocks):
        block_items = items.where(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
        )
        yield _WindowSet.of(block_items.toArrow(), window_words)


def _with_findings(
    docs: DataFrame, window_sets: Iterator[_WindowSet], name: str
) -> DataFrame:
    """Add a column called `name` with each document's contamination findings."""

    def scan_block(window_set: _WindowSet, prior_findings: Column) -> Column:
        broadcast = docs.sparkSession.sparkContext.broadcast(tuple(window_set))
        scan_udf = make_text_udf(
            lambda *columns: _WindowSet(*broadcast.value).scan(*columns), _FINDINGS_TYPE
        )
        return scan_udf(sanitize_text(), prior_findings)

    empty_findings = expr("struct(0, array(), array())").cast(_FINDINGS_TYPE)
    digest_col = temp_column_name()
    keyed = docs.withColumn(digest_col, sha2(sanitize_text(), 256))
    final_window_set = next(window_sets)
    block_hits = []
    for window_set in window_sets:
        scanned = keyed.select(
            digest_col, scan_block(window_set, empty_findings).alias("found")
        )
        block_hits.append(
            materialize(
                scanned.where("size(found.spans) > 0").dropDuplicates([digest_col])
            )
        )
    if not block_hits:
        return docs.withColumn(name, scan_block(final_window_set, empty_findings))

    list_exprs = ", ".join(
        f"flatten(collect_list(found.{field}))" for field in ("item_ids", "spans")
    )
    aggregations = {name: f"cast(struct(0, {list_exprs}) AS {_FINDINGS_TYPE})"}
    prior_findings = aggregate(
        reduce(DataFrame.union, block_hits), [digest_col], **aggregations
    )
    packed = keyed.select(digest_col, struct(docs["*"]).alias("row"))
    joined = lookup_join(packed, prior_findings, [digest_col], ["row.doc_id"]).select(
        "row.*", name
    )
    return joined.withColumn(
        name, scan_block(final_window_set, coalesce(name, empty_findings))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return (doc_id, n_words, item_ids, spans) per row, matched against an (item_id, text) benchmark.

    Text is split into words on `SEPARATORS`, and only A-Z is lowercased. An item with fewer than
    `window_words` words forms a single window. `spans` are the runs of words covered by any
    matching window, given as word offsets (`first_word`, `end_word`) and code point offsets
    (`start`, `end`), with exclusive ends. `item_ids` are sorted as strings.

    Null and empty texts have no words and never match. Duplicate items count once; an item with a
    null ID produces spans but is omitted from `item_ids`. Documents with null IDs and duplicate
    documents are scanned normally. An empty benchmark yields no matches, and empty `docs` returns
    no rows.
    """
    window_sets = _build_window_sets(benchmark, window_words, block_bytes)
    scanned = _with_findings(docs.select(doc_id(), "text"), window_sets, "found")
    item_ids = array_sort(array_compact("found.item_ids")).alias("item_ids")
    return scanned.select("doc_id", "found.n_words", item_ids, "found.spans")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a span, preserving all columns."""
    findings_col = temp_column_name()
    scanned = _with_findings(
        docs, _build_window_sets(benchmark, window_words, block_bytes), findings_col
    )
    return scanned.where(f"size({findings_col}.spans) = 0").drop(findings_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans found by `find_contamination` from `text`, preserving all rows and columns."""
    findings_col = temp_column_name()
    scanned = _with_findings(
        docs, _build_window_sets(benchmark, window_words, block_bytes), findings_col
    )
    clean_segments = zip_with(
        array_prepend(f"{findings_col}.spans.end", 0),
        array_append(f"{findings_col}.spans.start", F.length("text").cast("long")),
        lambda start, end: substring("text", start + 1, end - start),
    )
    clean_text = when(col("text").isNotNull(), array_join(clean_segments, ""))
    return scanned.withColumn("text", clean_text).drop(findings_col)
