"""Byte-pair encoding (BPE) and decoding that match the output of `tokenizers`.

Texts are split on whitespace into chunks, and each distinct chunk in a slice is split into words.
`merging` then splits the words into fragments whose boundaries no token crosses. Encoding and
decoding each take one pass without a shuffle, and the vocabulary is serialized with the tasks.
"""

import json
import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rosterlink.llm.corpus import doc_id, make_text_udf, sanitize_text
from rosterlink.llm.merging import BytePairMerger, concat_list_groups
from rosterlink.llm.texts import (
    binary_array,
    iter_bounded_chunks,
    byte_lookup_table,
    sizes_to_offsets,
    get_utf8_buffers,
)

# Pre-tokenization pattern for vocabularies with an end-of-word suffix; whitespace is dropped.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SLICE_BYTES = 2 * 1024 * 1024

# In tokens, these bytes map to their own code points; the rest map to U+0100 and above.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CODE_POINT_TO_BYTE = dict(zip(_VISIBLE_BYTES, _VISIBLE_BYTES))
_CODE_POINT_TO_BYTE |= dict(
    enumerate(sorted({*range(0x100)} - {*_VISIBLE_BYTES}), start=0x100)
)

# Supported normalizers: those that are unaffected by chunk boundaries.
_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_IS_SPACE = byte_lookup_table(b" \t\n\r")
_MAY_BEGIN_SPACE = byte_lookup_table(bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]))
# Latin, Greek and Cyrillic characters that normalize one-to-one regardless of context and are
# classified the same in every Unicode version. The apostrophe is excluded, as it has its own rules.
_PLAIN_CHUNK_PATTERN = (
    r"^[ \t\n\r]?[!-&(-~\x{A1}-\x{12F}\x{131}-\x{24F}\x{3A3}-\x{481}]+$"
)
_PLAIN_CHARACTERS = "".join(map(chr, range(0x482)))
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def _steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


def _splits_by_word_pattern(config: dict) -> bool:
    """Return True for `WORD_PATTERN` splitting, False for GPT-2 splitting; raise if unsupported."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    normalizers = _steps(config["normalizer"], "normalizers")
    *splits, last_step = _steps(config["pre_tokenizer"], "pretokenizers") or [{}]
    word_split = {
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    unsupported_flags = ["single_word", "lstrip", "rstrip"] + (
        ["normalized"] if normalizers else []
    )
    checks = {
        "model": model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": all(step in _NORMALIZERS for step in normalizers),
        "pre-tokenizer": last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and splits
        == ([] if last_step["use_regex"] else [{"type": "Split", **word_split}]),
        "decoder": all(
            s["type"] == "ByteLevel" for s in _steps(config["decoder"], "decoders")
        ),
        "added tokens": not any(
            token[flag] for token in added_tokens for flag in unsupported_flags
        ),
    }
    if failed := [component for component, passed in checks.items() if not passed]:
        raise ValueError(
            f"Not a plain byte-level BPE tokenizer; see its {' and '.join(failed)}"
        )
    return bool(splits)


def _classify_character(character: str) -> int:
    char_class = {"L": _LETTER, "N": _NUMBER}.get(
        unicodedata.category(character)[0], _OTHER
    )
    return _SPACE if character.isspace() else char_class


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _mark_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Mark the last byte of each whitespace run, since it may belong to the following word."""
    return _IS_SPACE[data[:-1]] & ~_MAY_BEGIN_SPACE[data[1:]]


class BytePairCodec:
    """A byte-level BPE tokenizer from a `tokenizers` JSON file, with optional end-of-word suffix."""

    def __init__(self, path: str | Path):
        tokenizer = tokenizers.Tokenizer.from_file(str(path))
        config = json.loads(tokenizer.to_str())
        self._by_word_pattern = _splits_by_word_pattern(config)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        normalized = [self._normalize(character)[0] for character in _PLAIN_CHARACTERS]
        self._normal_codes = np.array(list(map(ord, normalized)), "<u2")
        self._kinds = np.array(list(map(_classify_character, normalized)), np.uint8)
        self._widths = np.array(
            [len(character.encode()) for character in normalized], np.uint8
        )

        model = config["model"]
        added_tokens = config["added_tokens"]
        self._added = {token["content"]: token["id"] for token in added_tokens}
        self._any_added = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        alphabet = [
            chr(code)
            for code in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        self.merger = BytePairMerger(
            [
                [vocab[symbol + suffix] for symbol in alphabet]
                for suffix in ("", word_suffix)
            ],
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in model["merges"]
            ],
            [
                _token_to_bytes(token.removesuffix(word_suffix))
                for token in vocab
                if token not in self._added
            ],
        )

        # Without a decoder, output the raw vocabulary strings separated by spaces.
        to_bytes, self._gap = (
            (_token_to_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in vocab.items()
            if token not in self._added
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._shown = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def _normalize(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )

    def _encode_plain(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks, normalizing via a lookup table and splitting on character class changes."""
        codes = np.frombuffer(
            str(get_utf8_buffers(chunks)[0], "utf-8").encode("utf-16-le"), "<u2"
        )
        classes = self._kinds.take(codes)
        chunk_offsets = sizes_to_offsets(pc.utf8_length(chunks).to_numpy())
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        if self._by_word_pattern:
            is_boundary[:-1] |= classes == _NUMBER
        else:
            is_boundary[1:] &= codes != ord(" ")
        is_boundary[chunk_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        normalized = np.frombuffer(
            str(self._normal_codes.take(codes), "utf-16-le").encode(), np.uint8
        )
        words = binary_array(
            normalized, sizes_to_offsets(self._widths.take(codes))[word_offsets]
        )
        keep_mask = (classes[word_offsets[:-1]] != _SPACE) | (not self._by_word_pattern)
        group_offsets = np.searchsorted(word_offsets[:-1][keep_mask], chunk_offsets)
        return concat_list_groups(
            self.merger.encode(words.filter(keep_mask)), group_offsets
        )

    def _encode_any(self, chunks: pa.Array) -> pa.ListArray:
        """Encode arbitrary chunks, normalizing and splitting with the `tokenizers` Unicode tables."""
        words, indices, group_offsets = [], [], [0]
        added_indices = {content: i for i, content in enumerate(self._added)}
        for chunk in chunks.to_pylist():
            for segment in (
                re.split(f"({self._any_added})", chunk) if added_indices else [chunk]
            ):
                if segment in added_indices:
                    indices.append(added_indices[segment])
                    continue
                for word, _ in self._pre_tokenizer.pre_tokenize_str(
                    self._normalize(segment)
                ):
                    indices.append(len(added_indices) + len(words))
                    words.append(_token_to_bytes(word))
            group_offsets.append(len(indices))
        encoded = self.merger.encode(pa.array(words, pa.binary()))
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], encoded.type
        )
        ordered = pa.concat_arrays([added_ids, encoded]).take(
            np.array(indices, np.int64)
        )
        return concat_list_groups(ordered, np.array(group_offsets))

    def _encode_part(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = get_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = _mark_chunk_starts(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        distinct = chunks.dictionary.cast(pa.string())

        is_plain = pc.match_substring_regex(distinct, _PLAIN_CHUNK_PATTERN)
        if self._added:
            is_plain = pc.and_not(
                is_plain, pc.match_substring_regex(distinct, self._any_added)
            )
        fallback_ids = self._encode_any(distinct.filter(pc.invert(is_plain)))
        encoded = pa.concat_arrays(
            [fallback_ids, self._encode_plain(distinct.filter(is_plain))]
        )
        encoded_indices = (
            pc.rank(is_plain, tiebreaker="first").to_numpy().astype(np.int32) - 1
        )
        ids_by_chunk = encoded.take(encoded_indices[chunks.indices.to_numpy()])
        return concat_list_groups(
            ids_by_chunk, np.searchsorted(chunk_offsets, text_offsets)
        )

    def encode(self, texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> pa.ListArray:
        """Encode non-null texts as token IDs, processing up to about `slice_bytes` at a time."""
        counts = np.zeros(len(texts) + 1, np.int64)
        ids = [pa.array([], pa.int32())]
        for start_row, part in iter_bounded_chunks(
            texts, _mark_chunk_starts, slice_bytes
        ):
            id_lists = self._encode_part(part)
            counts[
                start_row + 1 : start_row + 1 + len(part)
            ] += id_lists.value_lengths().to_numpy()
            ids.append(id_lists.flatten())
        return pa.ListArray.from_arrays(counts.cumsum(), pa.concat_arrays(ids))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text, skipping null and unknown IDs."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (0 <= ids) & (ids < len(self._shown))
        tokens = self._shown.take(pa.array(ids, mask=~is_known))
        row_indices = (
            id_lists.value_parent_indices().filter(tokens.is_valid()).to_numpy()
        )
        offsets = np.searchsorted(row_indices, np.arange(len(id_lists) + 1))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), self._gap
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return (doc_id, ids) for every row, encoding the full text with no added tokens or truncation.

    Special tokens that appear in the text are encoded as such. Null or empty text yields an empty
    list. Rows with null IDs and duplicate rows are encoded normally, and empty input returns no
    rows. Merges of equal priority are applied left to right.
    """
    ids = make_text_udf(codec.encode, "array<int>", SLICE_BYTES)(sanitize_text())
    return docs.select(doc_id(), ids.alias("ids"))


def decode_ids(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `ids` into a `text` column, including special tokens.

    Any existing `text` column is replaced. A null or empty list decodes to an empty string, and
    invalid UTF-8 becomes U+FFFD. If the tokenizer has no decoder, the raw vocabulary strings are
    joined with spaces.
    """
    decode_udf = arrow_udf(lambda id_lists: codec.decode(id_lists), "string")
    return encoded.withColumn("text", decode_udf("ids"))
