"""Toxicity scores from averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Each text is represented as a bag of its words' character n-grams, hashed into an embedding table.
An unseen misspelling therefore shares embeddings with the correctly spelled word.
Each executor trains a full model on one shard of the examples, from the same initialisation, and
the parameters are averaged (Zinkevich et al., 2010). Scoring takes one pass without a shuffle.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, get, lit, pmod, sequence

from rosterlink.llm.corpus import doc_id, make_text_udf, sanitize_text
from rosterlink.llm.subwords import (
    LENGTHS,
    NEUTRAL_SUBWORDS,
    NUM_BUCKETS,
    Bags,
    hash_subwords,
)
from rosterlink.llm.texts import release_freed_memory, get_utf8_buffers
from rosterlink.llm.training import Adam, balanced_sample, softmax
from rosterlink.sources.scratch import materialize_with_counts

THRESHOLD = 0.5

_TEXTS_PER_SHARD = 1_000
_TEXTS_PER_UPDATE = 64
# A class too small to give each shard this many examples is replicated across shards.
_LEAST_PER_CLASS = 200
_BLOCKS = 16
# Relative frequency at or above which a text counts fully towards a subword's statistics.
_FULL_SHARE = 1 / 3_000
# Chi-square at which a subword's association with a class is treated as 50% likely to be real.
_SIGNIFICANT_CHI_SQUARE = 20
_MIN_FEATURE_SCALE = 1e-3
# Approximate fraction of a word's subwords unchanged by one edit, by n-gram length.
_KEEP_PROBABILITIES = np.array([0.5, 0.3, 0.15, 0.1], np.float32)
_MISSPELT_SHARE = 0.2
_MIN_EVIDENCE = 0.5
# Among the shortest subwords of harmless out-of-vocabulary words, the number that match a toxic
# word by chance, per subword not seen in training.
_COLLISION_RATE = 0.12
_LEARNING_RATE = 4.0
_WEIGHT_DECAY = 3e-5


class ToxicityModel(NamedTuple):
    embeddings: np.ndarray  # shape: (dimensions, rows)
    weights: np.ndarray  # shape: (classes, dimensions)
    bias: np.ndarray  # shape: (classes,)

    @property
    def margins(self) -> np.ndarray:
        """Logit margin of each embedding row. Averaging is linear, so this can be precomputed."""
        return (self.weights[1] - self.weights[0]) @ self.embeddings

    def gradients(self, bags: Bags, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean cross-entropy for the embeddings, weights and bias."""
        errors = (
            _toxic_probability(bags.average(self.margins), self.bias) - labels
        ) / len(labels)
        margin_grads = bags.spread_back(errors, self.embeddings.shape[1]).astype(
            self.embeddings.dtype
        )
        return [
            np.outer(self.weights[1] - self.weights[0], margin_grads),
            np.outer([-1, 1], self.embeddings @ margin_grads),
            np.multiply([-1, 1], errors.sum()),
        ]


def _toxic_probability(mean_margins: np.ndarray, bias: np.ndarray) -> np.ndarray:
    return softmax(np.outer([0, 1], mean_margins) + bias[:, None])[1]


def _compute_feature_scales(
    batches: list[tuple[Bags, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding rows seen in `batches` and a feature scale for each.

    The scale grows with the subword's log-count ratio (Wang and Manning, 2012), weighted by its
    significance. Rare harmless words in toxic examples therefore update too slowly to be memorised.
    """
    bucket_counts = np.zeros(2 * NUM_BUCKETS)
    for bags, labels in batches:
        weights = np.minimum(bags.share / _FULL_SHARE, 1, dtype=bucket_counts.dtype)
        np.add.at(bucket_counts, labels[bags.text] * NUM_BUCKETS + bags.row, weights)
    rows = np.flatnonzero(bucket_counts[:NUM_BUCKETS] + bucket_counts[NUM_BUCKETS:])
    counts = bucket_counts.reshape(2, NUM_BUCKETS)[:, rows]
    class_sizes = np.bincount(
        np.concatenate([labels for _, labels in batches]), minlength=2
    ).clip(1)

    (clean_rate, toxic_rate), total, doc_freqs = (
        counts / class_sizes[:, None],
        class_sizes.sum(),
        counts.sum(axis=0),
    )
    log_ratio = abs(np.log((toxic_rate + 2 / total) / (clean_rate + 2 / total)))
    chi_square = (
        total
        * class_sizes.prod()
        * (toxic_rate - clean_rate) ** 2
        / doc_freqs
        / (total + 1 - doc_freqs)
    )
    scales = log_ratio * (chi_square / (chi_square + _SIGNIFICANT_CHI_SQUARE)) ** 2
    return rows, (
        scales / scales.max(initial=_MIN_FEATURE_SCALE) + _MIN_FEATURE_SCALE
    ).astype(np.float32)


def _train(
    examples: pa.Table, dimensions: int, updates: int, seed: int
) -> ToxicityModel:
    """Train a model on one shard.

    The features of toxic examples are randomly down-weighted, some further to simulate a
    misspelling in every word.
    """
    record_batches = (
        examples.sort_by("draw").combine_chunks().to_batches(_TEXTS_PER_UPDATE)
    )
    batches = [
        (Bags.of(batch["text"]), batch["label"].to_numpy()) for batch in record_batches
    ]
    rows, scales = _compute_feature_scales(batches)
    keep_probs = _KEEP_PROBABILITIES[rows % len(LENGTHS)]
    compact_idx = np.zeros(NUM_BUCKETS, np.int32)
    compact_idx[rows] = np.arange(len(rows))
    for bags, _ in batches:
        bags.row[:] = compact_idx[bags.row]
        bags.share[:] *= scales[bags.row]

    rng = np.random.default_rng(seed)
    class_sizes = np.bincount(examples["label"], minlength=2)
    weights = rng.normal(size=(2, dimensions)).astype(np.float32)
    model = ToxicityModel(
        np.zeros((dimensions, len(rows)), np.float32), weights, _log_prior(*class_sizes)
    )
    optimiser = Adam(model)
    decay = _WEIGHT_DECAY / len(examples)
    for update in range(updates):
        bags, labels = batches[update % len(batches)]
        toxic_idx = np.flatnonzero(labels[bags.text])
        freqs = bags.share.copy()
        is_misspelt = (rng.random(len(labels)) < _MISSPELT_SHARE)[bags.text[toxic_idx]]
        freqs[toxic_idx] *= rng.uniform(_MIN_EVIDENCE, 1, len(labels))[
            bags.text[toxic_idx]
        ]
        freqs[toxic_idx] *= np.where(is_misspelt, keep_probs[bags.row[toxic_idx]], 1)
        grads_and_params = zip(
            model.gradients(bags._replace(share=freqs), labels), model
        )
        learning_rate = _LEARNING_RATE * (1 - update / updates)
        optimiser.step(
            [grad + decay * param for grad, param in grads_and_params], learning_rate
        )

    return model._replace(
        embeddings=_build_embedding_table(rows, model.embeddings * scales, scales)
    )


def _build_embedding_table(
    rows: np.ndarray, vectors: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Expand the trained vectors into the full embedding table.

    Unseen subwords of the shortest length get a vector that offsets the chance matches expected
    alongside them (see `_COLLISION_RATE`).
    """
    importance = np.where(rows % len(LENGTHS) == 0, scales**4, 0)
    mean_vector = vectors @ importance / max(importance.sum(), 1)
    table = np.zeros((len(vectors), NUM_BUCKETS), np.float32)
    table[:, :: len(LENGTHS)] = -_COLLISION_RATE * mean_vector[:, None]
    table[:, rows] = vectors
    return table


def _log_prior(clean: int, toxic: int) -> np.ndarray:
    return np.log([clean + 2, toxic + 1])


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return up to `max_rows` distinct (draw, label, text) rows and the clean and toxic counts."""
    sample = balanced_sample(labels, "doc_id", max_rows, kept="doc_id")
    examples = docs.select(doc_id(), sanitize_text()).join(broadcast(sample), "doc_id")
    examples = examples.selectExpr("xxhash64(text, label) AS draw", "label", "text")
    class_filters = {"clean": "label = 0", "toxic": "label = 1"}
    examples, counts = materialize_with_counts(
        examples.dropDuplicates(["draw"]), **class_filters
    )
    if sum(counts.values()) <= max_rows:
        return examples, counts
    # Ids shared by multiple distinct texts fanned out the join past the limit, so resample.
    sample = balanced_sample(examples, "draw", max_rows, kept="draw")
    return materialize_with_counts(
        examples.join(broadcast(sample), "draw", "left_semi"), **class_filters
    )


def _in_shards(examples: DataFrame, clean: int, toxic: int) -> DataFrame:
    n_shards = -(-(clean + toxic) // _TEXTS_PER_SHARD)
    splits_per_class = [
        min(max(size // _LEAST_PER_CLASS, 1), n_shards) for size in (clean, toxic)
    ]
    step = get(lit(splits_per_class), col("label").cast("int"))
    shard_ids = sequence(pmod("draw", step).cast("int"), lit(n_shards - 1), step)
    return examples.withColumn("shard", explode(shard_ids)).repartitionById(
        n_shards, "shard"
    )


def _average_block(block: pa.Table) -> pa.Table:
    values, _ = get_utf8_buffers(block.sort_by("shard")["values"].combine_chunks())
    mean = values.view(np.float32).reshape(len(block), -1).mean(axis=0)
    return pa.table({"block": block["block"][:1], "values": [mean.tobytes()]})


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 16_000,
    dimensions: int = 4,
    updates: int = 150,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the full text of up to `max_documents` documents labelled by `clean_binary_labels`.

    The sample is as balanced as the class sizes allow. Duplicate texts count once. Texts that share
    an id share its label and count towards the same limit. Only the averaged model is collected to
    the driver. If either class has no examples, as with empty input, training is skipped: every
    text scores the smoothed toxic prior, which is below the threshold if no example is toxic.
    """
    examples, counts = _sample_examples(docs, labels, max_documents)
    if not all(counts.values()):
        zeros = np.zeros((dimensions, NUM_BUCKETS), np.float32)
        return ToxicityModel(zeros, zeros[:, :2].T, _log_prior(**counts))

    def train_shard(shard: pa.Table) -> pa.Table:
        model = _train(shard, dimensions, updates, seed)
        release_freed_memory()
        flat_params = np.concatenate(
            [param.ravel() for param in model], dtype=np.float32
        )
        values = [block.tobytes() for block in np.array_split(flat_params, _BLOCKS)]
        shard_ids = pa.repeat(shard["shard"][0], _BLOCKS)
        return pa.table({"shard": shard_ids, "block": range(_BLOCKS), "values": values})

    shards = _in_shards(examples, **counts).groupBy("shard")
    blocks = shards.applyInArrow(
        train_shard, "shard int, block long, values binary"
    ).groupBy("block")
    mean = (
        blocks.applyInArrow(_average_block, "block long, values binary")
        .toArrow()
        .sort_by("block")
    )
    flat_params = get_utf8_buffers(mean["values"].combine_chunks())[0].view(np.float32)
    embeddings, weights, bias = np.split(flat_params, [dimensions * NUM_BUCKETS, -2])
    return ToxicityModel(
        embeddings.reshape(dimensions, -1), weights.reshape(2, -1), bias
    )


def _score_texts(margins: np.ndarray, bias: np.ndarray, texts: pa.Array) -> pa.Array:
    margin_sums = np.zeros(len(texts))
    subword_counts = np.full(len(texts), NEUTRAL_SUBWORDS)
    for text_idx, buckets in hash_subwords(texts):
        margin_sums += np.bincount(text_idx, margins.take(buckets), len(texts))
        subword_counts += np.bincount(text_idx, minlength=len(texts))
    return pa.array(_toxic_probability(margin_sums / subword_counts, bias))


def _score(model: ToxicityModel) -> Column:
    return make_text_udf(partial(_score_texts, model.margins, model.bias), "double")(
        sanitize_text()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score) per row, where score is the probability that its full text is toxic.

    Long texts are processed in chunks without affecting the result. Text that is null, empty or has
    no letters or digits is scored by the bias alone. Null ids and duplicate rows are scored
    normally, identical texts get identical scores, and empty input returns no rows.
    """
    return docs.select(doc_id(), _score(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below `threshold`, preserving all columns."""
    return docs.where(_score(model) < threshold)
