"""Exact deduplication against an extendible hash index, in a single run or incrementally.

Texts are duplicates if their bytes match after collapsing each run of ASCII whitespace to one
space. Hashes are used only to group candidates. Duplicates are combined map-side to avoid skew:
even a text that makes up a third of the corpus is sent to its index partition only once per record
batch, and its rows are never collected in a single task.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from rosterlink.llm.corpus import deduplicate_by_marks, row_key, sanitize_text
from rosterlink.llm.hash_index import KEY_BITS, HashIndex
from rosterlink.llm.texts import ASCII_SPACE
from rosterlink.sources.filesystem import own_folder
from rosterlink.sources.scratch import materialize_with_metrics, get_scratch_root

_TO_SPACES = bytes.maketrans(ASCII_SPACE, b" " * len(ASCII_SPACE))
_MULTI_SPACE_PATTERN = re.compile(b"  +")
_MERGED_SCHEMA = (
    "row_key struct<doc_id: long, text_hash: long>, token long, text_sha256 string, "
    "copies long, key long, body binary"
)


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch], hash_bits: int
) -> Iterator[pa.RecordBatch]:
    """Assign each batch's duplicates the token of their lowest-ID row; only that row keeps the text."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts, num_rows = batch["text"].cast(pa.large_binary()), len(batch)
        canonical_by_text: dict[bytes, int] = {}
        canonical_rows = [0] * num_rows
        group_sizes = [0] * num_rows
        digests, keys, bodies = ([None] * num_rows for _ in range(3))
        for row in pc.sort_indices(batch["row_key"].field("doc_id")).to_pylist():
            text = _MULTI_SPACE_PATTERN.sub(
                b" ", texts[row].as_py().translate(_TO_SPACES)
            )
            canonical_rows[row] = canonical_by_text.setdefault(text, row)
            group_sizes[canonical_rows[row]] += 1
            if canonical_rows[row] == row:
                digests[row] = hashlib.sha256(text).hexdigest()
                keys[row] = (
                    int(digests[row], 16) >> 256 - hash_bits << KEY_BITS - hash_bits
                )
                bodies[row] = compressor.compress(text)
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "token": batch["token"].take(canonical_rows),
                "text_sha256": pa.array(digests, pa.string()).take(canonical_rows),
                "copies": group_sizes,
                "key": pa.array(keys, pa.int64()),
                "body": pa.array(bodies, pa.binary()),
            }
        )


def find_exact_duplicates(
    docs: DataFrame,
    index: HashIndex | None = None,
    batch: int = 0,
    hash_bits: int = KEY_BITS,
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256, row_key) for every row.

    Exactly one row per duplicate group is flagged as kept, even if rows are identical: the one with
    the lowest ID, with nulls last. Null text is treated as an empty string, and empty input returns
    no rows.

    If `index` is omitted, a temporary one is created in shared scratch storage. When reusing an
    index, pass increasing `batch` numbers: texts from earlier batches retain their `keep_id`, and
    `group_size` is cumulative. Lowering `hash_bits` lengthens collision chains without changing the
    result; never change it for an existing index.
    """
    if index is None:
        spark = docs.sparkSession
        with own_folder(spark, get_scratch_root(spark), "text-index") as index_dir:
            return find_exact_duplicates(docs, HashIndex(index_dir), batch, hash_bits)
    keyed = docs.select(
        row_key(), sanitize_text(), monotonically_increasing_id().alias("token")
    )
    merged, metrics = materialize_with_metrics(
        keyed.mapInArrow(
            partial(_deduplicate_partition, hash_bits=hash_bits), _MERGED_SCHEMA
        ),
        count="count(body)",
        size="coalesce(sum(octet_length(body)), 0)",
    )
    entries = merged.where("copies > 0").withColumn("first_id", col("row_key.doc_id"))
    return merged.join(
        index.insert(entries, **metrics, batch=batch), "token"
    ).selectExpr(
        "row_key.doc_id",
        "keep_id",
        "group_size",
        "wins AND copies > 0 AS kept",
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, index: HashIndex | None = None, batch: int = 0
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` flags as kept, preserving all columns."""
    return deduplicate_by_marks(
        docs,
        row_key(),
        find_exact_duplicates(docs, index, batch).select("row_key", "kept"),
    )
