"""Pack documents into fixed-length training sequences without truncation.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). The pieces are hash-partitioned into pools of bounded size, each a representative
sample of the length distribution, and every pool is packed by bin completion in its own task.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from rosterlink.llm.bin_completion import complete_bins
from rosterlink.llm.corpus import doc_id, sanitize_text
from rosterlink.llm.texts import (
    binary_array,
    expand_segments,
    sizes_to_offsets,
    iter_slices,
)
from rosterlink.llm.tokens import Encoder, Vocabulary
from rosterlink.sources.scratch import materialize_with_metrics

SEQUENCE_LENGTH = 1024
POOL_SIZE = 50_000
STEPS_PER_PIECE = 10

# Larger slices have a higher share of repeated words, which are only encoded once.
_SLICE_BYTES = 2 * 1024 * 1024
_MIN_SEARCH_STEPS = 20_000
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    max_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each full text, append `eos_id` and return (doc_id, piece, start, length, ids) rows.

    A document longer than `max_length` is split into pieces of that length; the first may be
    shorter. `ids` holds little-endian uint32 token ids. A null or empty text yields one piece
    containing only `eos_id`. Null ids are preserved, and each duplicate row gets its own pieces.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(vocabulary)
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
                num_full_pieces, remainders = np.divmod(np.diff(offsets), max_length)
                doc_idx, piece_idx = expand_segments(num_full_pieces + 1)
                lengths = np.where(piece_idx == 0, remainders[doc_idx] + 1, max_length)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": remainders[doc_idx]
                        + 1
                        + piece_idx * max_length
                        - lengths,
                        "length": lengths,
                        "ids": binary_array(
                            ids, sizes_to_offsets(lengths) * ids.itemsize
                        ),
                    }
                )

    return docs.select(doc_id(), sanitize_text()).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )


def _places(
    lengths: np.ndarray, capacity: int, max_steps: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and offset. `lengths` must be ascending."""
    bins = complete_bins(
        np.bincount(lengths, minlength=capacity + 1).tolist(), max_steps
    )
    packed_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    seq_idx, rank = expand_segments(np.fromiter(map(len, bins), np.int64))
    starts = sizes_to_offsets(packed_lengths)[:-1]
    by_length = np.argsort(packed_lengths, kind="stable")
    return (
        seq_idx[by_length],
        (starts - starts[np.arange(len(packed_lengths)) - rank])[by_length],
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pool_size: int = POOL_SIZE,
    steps_per_piece: float = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each row of `split_into_pieces` a `sequence_id` and an `offset`, leaving no gaps.

    Other columns pass through, so drop `ids` first if only the layout is needed. Existing
    `sequence_id` and `offset` columns are replaced. Each task packs a pool of about `pool_size` rows
    with a search budget of `steps_per_piece` steps per row. These settings only limit packing
    efficiency: every row, including duplicates, gets its own position. Pieces of equal length are
    assigned in id order. Empty input returns no rows, and a length outside 1 to `capacity` raises
    `ValueError`.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces, metrics = materialize_with_metrics(
        pieces, rows="count(*)", fitting=f"count_if(length BETWEEN 1 AND {capacity})"
    )
    if metrics["fitting"] < metrics["rows"]:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        max_steps = max(steps_per_piece * len(pool), _MIN_SEARCH_STEPS)
        seq_idx, offsets = _places(pool["length"].to_numpy(), capacity, max_steps)
        sequence_ids = (pool["sequence_id"][0].as_py() << 32) + seq_idx
        packed = pool.drop_columns("sequence_id").append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [offsets]).take(
            np.lexsort((offsets, seq_idx))
        )

    # Until a piece is packed, `sequence_id` holds its pool number.
    num_pools = max(1, -(-metrics["rows"] // pool_size))
    doc_key = coalesce("doc_id", monotonically_increasing_id())
    pooled = pieces.withColumn(
        "sequence_id", pmod(F.hash(doc_key, "piece"), lit(num_pools))
    )
    output_schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    by_pool = pooled.repartitionById(num_pools, "sequence_id").groupBy("sequence_id")
    return by_pool.applyInArrow(pack_pool, output_schema)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated `ids` and per-piece `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
