"""Encode batches of text as token ids using a tokenizer's public vocabulary files."""

import base64
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from rosterlink.llm.texts import (
    binary_array,
    byte_lookup_table,
    sizes_to_offsets,
    iter_slices,
    get_utf8_buffers,
)

# Pre-tokenizer pattern that GPT-2-style byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that cannot start whitespace: printable ASCII and the UTF-8 lead bytes of U+00C0 to U+07FF.
_BEGINS_WORD = byte_lookup_table(bytes([*range(0x21, 0x7F), *range(0xC3, 0xE0)]))
# A space and a short run of Latin, Greek or Cyrillic, which all regex engines classify identically.
_PLAIN_WORD = r"^ [!-~\x{C0}-\x{4FF}][\x00-\x{4FF}]{0,64}$"

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class Vocabulary(NamedTuple):
    """Tokenizer file contents, serialised with tasks so executors do not need the files."""

    definition: str
    ranks: bytes | None

    @classmethod
    def read(
        cls, json_path: str | Path, ranks_path: str | Path | None = None
    ) -> "Vocabulary":
        """Load a vocabulary from any `tokenizers` JSON file.

        For a byte-level BPE that splits by `SPLIT_PATTERN`, also pass the same vocabulary as
        `tiktoken` ranks to produce identical ids about ten times faster.
        """
        ranks = Path(ranks_path).read_bytes() if ranks_path else None
        return cls(Path(json_path).read_text(encoding="utf-8"), ranks)


class Encoder:
    """Batch encoder whose ids match those of `tokenizers` with `add_special_tokens=False`."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = tokenizers.Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        if vocabulary.ranks:
            lines = map(bytes.split, vocabulary.ranks.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            self._merger = tiktoken.Encoding(
                "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        id_chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for text_slice in iter_slices(texts):
            encodings = self._tokenizer.encode_batch_fast(
                texts[text_slice].to_pylist(), add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_chunks)

    def _all_at_once(self, plain_words: pa.Array) -> pa.Array:
        data, offsets = get_utf8_buffers(plain_words)
        ids = self._merger.encode_to_numpy(str(data, "utf-8"), disallowed_special=())
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        """Encode each distinct word once. Safe because a word's leading space starts a new token."""
        data, offsets = get_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & _BEGINS_WORD[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.cast(pa.string())

        is_plain = pc.match_substring_regex(distinct_words, _PLAIN_WORD)
        if added_tokens := self._tokenizer.get_added_tokens_decoder().values():
            added_pattern = "|".join(re.escape(token.content) for token in added_tokens)
            is_plain = pc.and_not(
                is_plain, pc.match_substring_regex(distinct_words, added_pattern)
            )
        fallback_ids = self._one_by_one(distinct_words.filter(pc.invert(is_plain)))
        encoded = pa.concat_arrays(
            [fallback_ids, self._all_at_once(distinct_words.filter(is_plain))]
        )
        positions = (
            pc.rank(is_plain, tiebreaker="first").to_numpy().astype(np.int32) - 1
        )
        ids_by_word = encoded.take(positions[words.indices.to_numpy()])
        token_offsets = ids_by_word.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.LargeListArray.from_arrays(token_offsets, ids_by_word.values)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts, and each text's offset into them."""
        id_lists = (
            self._word_by_word(texts) if self._merger else self._one_by_one(texts)
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
