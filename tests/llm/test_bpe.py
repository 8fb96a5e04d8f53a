"""Test BPE encoding and decoding against the `tokenizers` reference implementation."""

import hashlib
import json
import os
import random
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlink.llm.bpe import BytePairCodec, decode_ids, encode_texts
from rosterlink.llm.queries import WORD_TOKENIZER, token_round_trips
from rosterlink.llm.texts import get_utf8_buffers
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_rows

EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        "n't",
        "''",
        "12",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\N{LINE SEPARATOR}",
    ),
    *(
        "\N{IDEOGRAPHIC SPACE}",
        "\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING LONG SOLIDUS OVERLAY}",
    ),
    *("\N{ANGSTROM SIGN}", "\N{HANGUL CHOSEONG KIYEOK}", "\N{HANGUL JUNGSEONG A}"),
    *("é", "İ", "ΟΔΟΣ", "ß", "ǅ", "½", "漢字", "😀", "the"),
]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def both(request):
    return BytePairCodec(get_tokenizer_path(request.param)), Tokenizer.from_file(
        str(get_tokenizer_path(request.param))
    )


def reference_round_trip(tokenizer, texts):
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    return ids, tokenizer.decode_batch(ids, skip_special_tokens=False)


def assert_matches_reference(codec_and_reference, texts, **options):
    codec, reference = codec_and_reference
    ids = codec.encode(pa.array(texts, pa.string()), **options)
    assert (ids.to_pylist(), codec.decode(ids).to_pylist()) == reference_round_trip(
        reference, texts
    )


@settings(max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5)).map(
            "".join
        ),
        max_size=30,
    )
)
def test_arbitrary_text_matches_reference(both, texts):
    assert_matches_reference(both, texts)


def test_edge_case_pairs_and_common_characters_match_reference(both):
    assert_matches_reference(
        both,
        [
            f"{a}{b} x{a}{b}y {a} {b}"
            for a in EDGE_CASE_FRAGMENTS
            for b in EDGE_CASE_FRAGMENTS
        ],
    )
    assert_matches_reference(
        both, [f"{c}a{c}{c} {c} 1{c}. {c}'s" for c in map(chr, range(0x600))]
    )


def test_long_words_and_repeated_characters_match_reference(both):
    rng = random.Random(0)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=n))
        for n in (*range(40, 60), 50_000)
    ]
    assert_matches_reference(
        both,
        words + [unit * n for unit in ("a", "!", "ha") for n in (*range(70), 9_999)],
    )


@pytest.mark.parametrize("slice_bytes", [1, 7, 300])
def test_encoding_is_independent_of_slice_size(both, slice_bytes):
    text = (
        generate_text(random.Random(1), 40, "bb")
        + "  \n\n "
        + " ".join(EDGE_CASE_FRAGMENTS)
    )
    assert_matches_reference(both, ["", text, "", "a b"], slice_bytes=slice_bytes)


def test_words_are_split_at_byte_pairs_absent_from_vocabulary(both):
    codec, reference = both
    word = "thereяaçéqzing"
    ((pretoken, _),) = reference.pre_tokenizer.pre_tokenize_str(word)
    vocab_text = " ".join(reference.get_vocab())
    split_offsets = [
        i for i in range(1, len(pretoken)) if pretoken[i - 1 : i + 1] not in vocab_text
    ]
    assert 1 < len(split_offsets) < len(word) - 1
    assert codec.merger.cuts(*get_utf8_buffers(pa.array([word]))).tolist() == [
        0,
        *split_offsets,
        len(pretoken),
    ]


def test_handles_edge_case_rows_and_extra_columns(spark, both):
    codec, reference = both
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result_df = decode_ids(encode_texts(docs_df, codec), codec)
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    assert_rows_equal(result_df, zip(doc_ids, *reference_round_trip(reference, texts)))
    assert decode_ids(encode_texts(documents(spark, []), codec), codec).isEmpty()


def test_decode_handles_unknown_ids_and_invalid_utf8(spark, both):
    codec, reference = both
    id_lists = [None, [], [None, -1, 64, 10**6, 65], [127], [127, 64, 158, 224]]
    ids_df = create_df(
        spark, enumerate(id_lists), doc_id=pa.int64(), ids=pa.list_(pa.int32())
    )
    expected_texts = reference.decode_batch(
        [[], [], [64, 65], *id_lists[3:]], skip_special_tokens=False
    )
    assert_rows_equal(decode_ids(ids_df, codec).drop("ids"), enumerate(expected_texts))


def test_rejects_unsupported_normalizer(tmp_path):
    definition = json.loads(get_tokenizer_path(WORD_TOKENIZER).read_text()) | {
        "normalizer": {"type": "NFKD"}
    }
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="normalizer"):
        BytePairCodec(tmp_path / "other.json")


def test_round_trip_query_returns_digests_for_every_document(spark, data_folder):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts, *_ = zip(
        *collect_rows(pq.read_table(f"{data_folder}/sf0.01/documents.parquet"))
    )
    reference_results = reference_round_trip(
        Tokenizer.from_file(str(get_tokenizer_path(WORD_TOKENIZER))), texts
    )
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, ids, text in zip(doc_ids, *reference_results)
    ]
    assert_rows_equal(token_round_trips(spark, f"{data_folder}/sf0.01"), expected)
