"""Shared classifier training utilities: folds, label cleaning, sampling and the optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, create_map, lit, pmod, xxhash64

from rosterlink.llm.corpus import doc_id
from rosterlink.operators.frames import aggregate

MAX_CLASSES = 1_000

_SAMPLE_HASH_RANGE = 2**40


def in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the CRC-32 of `doc_id` as a string. Null ids are in no fold."""
    return (crc32(doc_id().cast("string")) % n_folds).eqNullSafe(fold)


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one (doc_id, label) per document, dropping nulls and non-binary or conflicting labels."""
    valid_df = labels.select(doc_id(), col(label_col).cast("int").alias("mark"))
    valid_df = valid_df.where("doc_id IS NOT NULL AND mark IN (0, 1)")
    per_doc_df = aggregate(
        valid_df, ["doc_id"], label="min(mark)", agree="min(mark) = max(mark)"
    )
    return per_doc_df.where("agree").drop("agree")


def balanced_sample(
    df: DataFrame, key_col: str, max_rows: int, kept: Column | str
) -> DataFrame:
    """Return a class-balanced sample of up to `max_rows` rows, selecting `kept` and `label`.

    Rows are sampled by a hash of `key_col`, so the result is deterministic regardless of
    partitioning, and duplicates count once. Rare classes are included in full and their unused
    quota goes to the other classes. Rows with a null label are dropped. `kept` is evaluated only
    for sampled rows, before the shuffle.
    """
    df = df.where("label IS NOT NULL")
    counts = dict(df.groupBy("label").count().limit(MAX_CLASSES + 1).collect())
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"The labels have more than {MAX_CLASSES} distinct values")

    remaining, thresholds = max_rows, []
    for i, label in enumerate(sorted(counts, key=lambda label: (counts[label], label))):
        quota = min(counts[label], remaining / (len(counts) - i))
        remaining -= quota
        thresholds += [lit(label), lit(quota / counts[label] * _SAMPLE_HASH_RANGE)]
    key_hash = pmod(xxhash64(key_col), lit(_SAMPLE_HASH_RANGE))
    scaled_hash = (
        key_hash / create_map(*thresholds)[col("label")] if thresholds else key_hash
    )
    sampled_df = df.where(scaled_hash < 1).select(
        kept, "label", scaled_hash.alias("depth")
    )
    sorted_df = sampled_df.dropDuplicates(["depth", "label"]).orderBy("depth", "label")
    return sorted_df.limit(max_rows).drop("depth")


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the first axis."""
    probs = np.exp(logits - logits.max(axis=0))
    probs /= probs.sum(axis=0)
    return probs


class Adam:
    """Adam optimiser that updates parameter arrays in place (Kingma and Ba, 2015)."""

    def __init__(
        self, parameters: Sequence[np.ndarray], betas: tuple[float, float] = (0.9, 0.99)
    ):
        self._parameters = parameters
        self._decays = betas
        self._steps = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        beta1, beta2 = self._decays
        learning_rate *= (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._moments
        ):
            exp_avg += (1 - beta1) * (grad - exp_avg)
            exp_avg_sq += (1 - beta2) * (grad * grad - exp_avg_sq)
            param -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-12)
