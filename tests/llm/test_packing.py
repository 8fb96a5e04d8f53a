import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlink.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from rosterlink.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from rosterlink.llm.tokens import Encoder, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.model.base import group
from tests.support import assert_rows_equal, collect_rows

FRAGMENTS = [
    *" \n\t\xa0\x85 \x1c'.,aé1я中😀\0",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
    "x" * 70,
]


@pytest.fixture(scope="module")
def vocabulary():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    return Vocabulary.read(
        tokenizer_dir / "byte_bpe_50k.json", tokenizer_dir / "byte_bpe_50k.tiktoken"
    )


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return Encoder(vocabulary), Encoder(vocabulary._replace(ranks=None))


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(encoders, plain_ids, texts):
    for encoder in encoders:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == [*map(plain_ids, texts)]


def size_histogram(sizes, capacity):
    return np.bincount(sizes, minlength=capacity + 1).tolist()


def optimal_bin_count(sizes, capacity):
    @cache
    def find_min_bins(num_placed: int, free_capacities: tuple) -> int:
        if num_placed == len(sizes):
            return len(free_capacities)
        placements = (
            (
                *free_capacities[:i],
                free_capacity - sizes[num_placed],
                *free_capacities[i + 1 :],
            )
            for i, free_capacity in enumerate((*free_capacities, capacity))
        )
        return min(
            find_min_bins(num_placed + 1, tuple(sorted(p)))
            for p in placements
            if min(p) >= 0
        )

    return find_min_bins(0, ())


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(1500):
        capacity = rng.randint(8, 30)
        min_size, max_size = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        sizes = [rng.randint(min_size, max_size) for _ in range(rng.randint(1, 11))]
        counts = size_histogram(sizes, capacity)
        bins = complete_bins(counts)
        assert (
            Counter(chain(*bins)) == Counter(sizes) and max(map(sum, bins)) <= capacity
        )
        assert (
            bin_count_lower_bound(counts)
            <= len(bins)
            == optimal_bin_count(sizes, capacity)
        )
        num_improved += len(bins) < len(best_fit_decreasing(counts))
    assert num_improved > 20


@pytest.mark.parametrize("max_steps", [0, 50, 5_000])
def test_packs_all_items_when_search_hits_step_limit(max_steps):
    sizes = random.Random(1).choices(range(20, 51), k=600) + [1] * 3000
    bins = complete_bins(size_histogram(sizes, 100), max_steps)
    assert Counter(chain(*bins)) == Counter(sizes) and max(map(sum, bins)) <= 100
    assert len(bins) <= len(best_fit_decreasing(size_histogram(sizes, 100)))


def test_splits_only_long_documents_with_remainder_in_first_piece(spark, vocabulary):
    docs_df = documents(spark, [(n, " the" * n) for n in (0, 3, 4, 7, 9)])
    pieces_df = split_into_pieces(docs_df, vocabulary, 2, max_length=4).drop("ids")
    lengths_by_doc = {0: [1], 3: [4], 4: [1, 4], 7: [4, 4], 9: [2, 4, 4]}
    expected = [
        (doc_id, piece_index, sum(lengths[:piece_index]), length)
        for doc_id, lengths in lengths_by_doc.items()
        for piece_index, length in enumerate(lengths)
    ]
    assert_rows_equal(pieces_df, expected)


def test_documents_round_trip_through_packed_sequences(
    cluster_like, vocabulary, plain_ids
):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 500))) for doc_id in range(300)
    ] + EDGE_CASE_ROWS
    docs_df = with_clashing_columns(documents(cluster_like, rows))
    packed_df = pack_pieces(split_into_pieces(docs_df, vocabulary, 2), pool_size=300)
    sequences = {row[0]: row for row in collect_rows(assemble_sequences(packed_df))}

    pieces = packed_df.collect()
    for sequence_id, sequence_pieces in group(
        pieces, lambda piece: piece.sequence_id
    ).items():
        sequence_pieces.sort(key=lambda piece: piece.offset)
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert (
            total_length <= 1024
            and [piece.offset for piece in sequence_pieces] == offsets
        )
        token_bytes = b"".join(piece.ids for piece in sequence_pieces)
        assert sequences[sequence_id][1:] == (
            token_bytes,
            [piece.doc_id for piece in sequence_pieces],
            offsets,
        )
    pieces_by_doc = group(
        sorted(pieces, key=lambda piece: piece.piece), lambda piece: piece.doc_id
    )
    for (doc_id, text), num_copies in Counter(rows).items():
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces_by_doc[doc_id]), "<u4"
        )
        assert ids.tolist() == [*plain_ids(text), 2] * num_copies
    assert len(sequences) <= 1.03 * sum(piece.length for piece in pieces) / 1024


def test_handles_empty_input_and_rejects_oversized_pieces(spark, vocabulary):
    assert pack_pieces(split_into_pieces(documents(spark, []), vocabulary, 2)).isEmpty()
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            split_into_pieces(documents(spark, [(1, "a b c")]), vocabulary, 2),
            capacity=2,
        )
