"""Language identification with a byte-level bidirectional GRU.

The network processes the full text in both directions and predicts language probabilities for each
byte. Document probabilities are the mean over all bytes. Inference is a single pass with no
shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    inline,
    octet_length,
    struct,
    when,
    xxhash64,
)

from rosterlink.llm.corpus import doc_id, make_text_udf, sanitize_text
from rosterlink.llm.gru import BOUNDARY_SYMBOL, Network
from rosterlink.llm.texts import get_utf8_buffers
from rosterlink.llm.training import Adam, balanced_sample

UNDETERMINED = "und"

_PASSAGE_BYTES = 96
_PASSAGES_PER_UPDATE = 64
_SLICE_BYTES = 4_500_000


def _has_letter() -> Column:
    return sanitize_text().rlike(r"\p{L}")


def _to_symbol_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a symbol stream with a boundary after each text, and the text offsets within it."""
    data, offsets = get_utf8_buffers(pc.ascii_lower(texts))
    stream = np.insert(data.astype(np.uint16), offsets[1:], BOUNDARY_SYMBOL)
    return stream, offsets + np.arange(len(offsets))


class LanguageModel(NamedTuple):
    """A language classifier, consisting of the sorted language labels and the trained network."""

    languages: tuple[str, ...]
    network: Network

    def _labelled(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (text offsets, probabilities) per chunk, with zero probability at boundaries."""
        stream, offsets = _to_symbol_stream(texts)
        chunk_start = 0
        for probabilities in self.network.probabilities(stream):
            size = probabilities.shape[1]
            probabilities[
                :,
                np.flatnonzero(
                    stream[chunk_start : chunk_start + size] == BOUNDARY_SYMBOL
                ),
            ] = 0
            yield (offsets - chunk_start).clip(0, size), probabilities
            chunk_start += size

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return mean-pooled byte probabilities with shape (text, language); 0 for empty texts."""
        sums = np.zeros((len(texts), len(self.languages)))
        for offsets, probabilities in self._labelled(texts):
            text_indices = np.flatnonzero(np.diff(offsets))
            sums[text_indices] += np.add.reduceat(
                probabilities, offsets[text_indices], axis=1
            ).T
        totals = sums.sum(axis=1, keepdims=True)
        return np.divide(sums, totals, out=sums, where=totals > 0)

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into maximal byte spans with the same predicted language."""
        label_chunks = [
            p.argmax(axis=0).astype(np.int16)[p.any(axis=0)]
            for _, p in self._labelled(texts)
        ]
        labels = np.concatenate(label_chunks)
        _, offsets = get_utf8_buffers(texts)
        span_bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
        list_offsets = np.searchsorted(span_bounds, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
        span_languages = pa.array(self.languages).take(labels[span_bounds[:-1]])
        fields = [
            span_bounds[:-1] - text_starts,
            span_bounds[1:] - text_starts,
            span_languages,
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang_pred"])
        return pa.ListArray.from_arrays(list_offsets, spans)


def _sample_documents(docs: DataFrame, max_documents: int, max_bytes: int) -> pa.Table:
    """Return a sorted (text, label) sample, selecting by size before fetching the full texts."""
    examples = docs.select(sanitize_text(), expr("string(lang) AS label"))
    examples = examples.withColumn("draw", xxhash64("text", "label"))
    metadata = struct("draw", when(_has_letter(), octet_length("text"))).alias(
        "measures"
    )
    candidates = sorted(
        balanced_sample(examples, "draw", max_documents, metadata).collect()
    )
    bytes_by_label = Counter({label: 0 for _, label in candidates})
    selected_hashes = []
    for (doc_hash, size), label in candidates:
        if size and bytes_by_label[label] < max_bytes / len(bytes_by_label):
            bytes_by_label[label] += size
            selected_hashes.append(doc_hash)
    sample_keys = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    texts = (
        examples.join(broadcast(sample_keys), "draw").dropDuplicates(["draw"]).toArrow()
    )
    return texts.sort_by([("label", "ascending"), ("draw", "ascending")])


def _sample_passages(
    stream: np.ndarray, bounds: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample training symbols and labels, each with shape (position, passage).

    Language `i` occupies `stream[bounds[i]:bounds[i + 1]]`. Each passage concatenates two random
    segments so that the network learns to switch languages. Some passages have a boundary between
    the segments, to help with texts of only one or two words.
    """
    labels = rng.integers(len(bounds) - 1, size=(2, _PASSAGES_PER_UPDATE))
    starts = rng.integers(np.diff(bounds)[labels])
    split_points = rng.integers(_PASSAGE_BYTES, size=len(labels.T))
    positions = np.arange(_PASSAGE_BYTES)
    label, start = (
        np.where(positions[:, None] < split_points, *pair) for pair in (labels, starts)
    )
    passages = stream[
        bounds[label] + (start + positions[:, None]) % np.diff(bounds)[label]
    ]
    boundary_passages = np.arange(0, len(split_points), 3)
    passages[split_points[boundary_passages], boundary_passages] = BOUNDARY_SYMBOL
    return passages, label


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 4_000,
    max_bytes: int = 64 * 1024 * 1024,
    units: int = 8,
    updates: int = 300,
    learning_rate: float = 0.05,
    seed: int = 0,
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `max_documents` documents, balanced by language.

    Texts are fetched in full, and each update resamples from all their bytes. No more documents are
    added for a language once it reaches its share of `max_bytes`. Documents with no language or no
    letters are ignored; if none remain, the model predicts `und`. The default of eight `units` per
    direction suits a handful of languages; increase `units` and `updates` for more.
    """
    sample = _sample_documents(docs, max_documents, max_bytes)
    rng = np.random.default_rng(seed)
    if not len(sample):
        return LanguageModel((UNDETERMINED,), Network.random(units, 1, rng))
    languages, first_indices = np.unique(sample["label"].to_numpy(), return_index=True)
    stream, offsets = _to_symbol_stream(sample["text"].combine_chunks())
    network = Network.random(units, len(languages), rng)
    optimiser = Adam(network)
    for step in range(updates):
        gradients = network.gradients(
            *_sample_passages(stream, offsets[[*first_indices, -1]], rng)
        )
        norm = sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
        clipped_gradients = [gradient / max(norm, 1) for gradient in gradients]
        optimiser.step(clipped_gradients, learning_rate * (1 - step / updates))
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score) for each row, based only on its full text.

    The score is the pooled probability of the most likely language, with ties going to the first in
    sorted order. Texts that are null, empty or have no letters get `und` with score 0. Null ids and
    duplicate rows are labelled normally, and empty input returns no rows.
    """

    def predict_language(texts: pa.Array) -> pa.Array:
        probabilities = model.pooled(texts)
        languages = pa.array(model.languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [languages, probabilities.max(axis=1)], ["name", "score"]
        )

    prediction = make_text_udf(
        predict_language, "name string, score double", _SLICE_BYTES
    )(sanitize_text())
    labelled_docs = docs.select(
        doc_id(), prediction.alias("best"), _has_letter().alias("has_letter")
    )
    is_known = col("has_letter") & (col("best.name") != UNDETERMINED)
    return labelled_docs.select(
        "doc_id",
        when(is_known, col("best.name")).otherwise(UNDETERMINED).alias("lang_pred"),
        when(is_known, col("best.score")).otherwise(0.0).alias("score"),
    )


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, start, end, lang_pred) spans over all bytes, to find mixed-language texts.

    Positions are UTF-8 byte offsets and `end` is exclusive. Null or empty texts have no spans.
    """
    spans_type = "array<struct<start: long, end: long, lang_pred: string>>"
    spans = make_text_udf(model.spans, spans_type, _SLICE_BYTES)(sanitize_text())
    return docs.select(doc_id(), inline(spans))
