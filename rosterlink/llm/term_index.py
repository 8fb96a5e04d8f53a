"""Inverted index of documents, sharded so that posting lists stay bounded as the corpus grows.

A shard is a group of documents read together, numbered from 0 in `doc_id` order. It has one row
per term, plus a metadata row with a null term that lists its documents.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.llm.corpus import doc_id, make_text_udf, sanitize_text
from rosterlink.llm.texts import (
    Words,
    binary_array,
    iter_bounded_chunks,
    byte_lookup_table,
    sizes_to_offsets,
    iter_slices,
)
from rosterlink.sources.scratch import materialize_with_metrics

# Terms are runs of non-separators: ASCII letters and digits, and all non-ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
SHARD_BYTES = 16 * 1024 * 1024
# Data type of shard-local document numbers.
DOC_NUMBER_DTYPE = np.dtype("<u2")

_MAX_SHARD_DOCUMENTS = np.iinfo(DOC_NUMBER_DTYPE).max + 1
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "holders": pa.int64(),
        "numbers": pa.binary(),
        "occurrences": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)


class TermIndex(NamedTuple):
    """Index rows of all shards, the number of documents with any terms, and total term count."""

    rows: DataFrame
    n_documents: int
    n_terms: int

    @property
    def postings(self) -> DataFrame:
        """One posting list per shard and term.

        `holders` is the document frequency, `numbers` the packed document numbers, and
        `occurrences` the packed term frequencies.
        """
        return self.rows.where("term IS NOT NULL").drop("doc_ids", "lengths")

    @property
    def shards(self) -> DataFrame:
        """One row per shard, with each document's id and length in terms."""
        return self.rows.where("term IS NULL").select("shard", "doc_ids", "lengths")


def extract_terms(text: Column) -> Column:
    """Split non-null text into an ordered array of terms, lowercasing ASCII letters."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, SEPARATORS)
        return pa.ListArray.from_arrays(words.bounds, words.spelled().cast(pa.string()))

    return make_text_udf(tokenize, "array<string>")(text)


def unpack_posting(
    packed_numbers: bytes, packed_freqs: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a posting list into shard-local document numbers and term frequencies."""
    doc_numbers = np.frombuffer(packed_numbers, DOC_NUMBER_DTYPE)
    term_freqs = np.frombuffer(
        packed_freqs, f"<u{len(packed_freqs) // len(doc_numbers)}"
    )
    return doc_numbers.astype(np.intp), term_freqs.astype(np.int64)


def _build_shard_postings(
    docs: pa.RecordBatch, vocabulary: pa.Array | None
) -> Iterator[dict]:
    """Yield the columns of a shard's metadata row, then the columns of its postings."""
    docs = docs.sort_by("doc_id")
    term_chunks, number_chunks = [], []
    for first_idx, texts in iter_bounded_chunks(
        docs["text"], byte_lookup_table(SEPARATORS).take
    ):
        words = Words.split(texts, SEPARATORS)
        term_chunks.append(words.spelled())
        number_chunks.append(
            np.arange(first_idx, first_idx + len(texts))
            .astype(DOC_NUMBER_DTYPE)
            .repeat(words.counts)
        )
    doc_numbers = np.concatenate(number_chunks)
    if not len(doc_numbers):
        return
    yield {
        "doc_ids": [docs["doc_id"]],
        "lengths": [np.bincount(doc_numbers, minlength=len(docs))],
    }

    encoded = pa.concat_arrays(term_chunks).dictionary_encode()
    distinct_terms = encoded.dictionary.cast(pa.string())
    term_ids = encoded.indices.to_numpy()
    if vocabulary is not None:
        in_vocab = pc.is_in(distinct_terms, vocabulary).to_numpy(zero_copy_only=False)[
            term_ids
        ]
        term_ids = term_ids[in_vocab]
        doc_numbers = doc_numbers[in_vocab]
    pairs, term_freqs = np.unique(
        term_ids.astype(np.int64) << 32 | doc_numbers, return_counts=True
    )
    indexed_term_ids, doc_freqs = np.unique(pairs >> 32, return_counts=True)
    term_freqs = term_freqs.astype(np.min_scalar_type(term_freqs.max(initial=0)))
    offsets = sizes_to_offsets(doc_freqs)
    yield {
        "term": distinct_terms.take(indexed_term_ids),
        "holders": doc_freqs,
        "numbers": binary_array(
            pairs.astype(DOC_NUMBER_DTYPE), offsets * DOC_NUMBER_DTYPE.itemsize
        ),
        "occurrences": binary_array(term_freqs, offsets * term_freqs.itemsize),
    }


def _index_partition(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array | None, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    shards = (
        batch[start : min(start + _MAX_SHARD_DOCUMENTS, text_slice.stop)]
        for batch in batches
        for text_slice in iter_slices(batch["text"], shard_bytes)
        for start in range(text_slice.start, text_slice.stop, _MAX_SHARD_DOCUMENTS)
    )
    for shard_id, docs in enumerate(
        shards, start=TaskContext.get().partitionId() << 32
    ):
        for columns in _build_shard_postings(docs, vocabulary):
            n_rows = max(map(len, columns.values()))
            null_columns = {
                field.name: pa.nulls(n_rows, field.type) for field in _INDEX_SCHEMA
            }
            yield pa.record_batch(
                null_columns | columns | {"shard": np.full(n_rows, shard_id)},
                _INDEX_SCHEMA,
            )


def build_index(
    docs: DataFrame, vocabulary: pa.Array | None = None, shard_bytes: int = SHARD_BYTES
) -> TermIndex:
    """Index the full text of every row in one pass, without a shuffle.

    If `vocabulary` is given, only its terms get postings, but document lengths still count all
    terms. Null or empty text has no terms. Null ids and duplicate rows are indexed as ordinary
    documents, and empty input produces an empty index.
    """
    index_partition = partial(
        _index_partition, vocabulary=vocabulary, shard_bytes=shard_bytes
    )
    index_df, metrics = materialize_with_metrics(
        docs.select(doc_id(), sanitize_text()).mapInArrow(
            index_partition, from_arrow_schema(_INDEX_SCHEMA)
        ),
        n_documents="coalesce(sum(array_size(array_remove(lengths, 0L))), 0)",
        n_terms="coalesce(sum(aggregate(lengths, 0L, (total, length) -> total + length)), 0)",
    )
    return TermIndex(index_df, **metrics)
