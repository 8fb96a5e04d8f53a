"""Similarity joins between tables of names, including names that share no token.

Two token-sorted names meet a threshold only if they are within a few insertions and deletions of
each other. Each name gets a set of signatures such that any such pair shares at least one, so an
equi-join finds the pairs without an all-pairs comparison:

* short names: hashes of the name with parts of the alphabet masked out (`masked_hashes`);
* long names, which would need too many masks: enough segments that one has at most one edit, each
  expanded to its single-character deletions and keyed by position;
* long names when `recall` is below 1: bigram samples, enough to achieve that recall for the
  worst-case pair at the threshold.

The two sides are joined within signature `buckets`. The number of buckets and tasks scales with the
input, not their size, regardless of the session's number of shuffle partitions.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    concat,
    expr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, LongType

from rosterlink.functions import buckets, kernels
from rosterlink.functions.similarity import ratio, sorted_text
from rosterlink.operators.catalog import prepare_catalog_entries
from rosterlink.operators.frames import compute_once
from rosterlink.operators.joins import MAX_SALTED_KEYS, lookup_join
from rosterlink.operators.names import get_distinct_names, filter_searchable
from rosterlink.operators.screening import max_unaligned_fraction
from rosterlink.schemas import MATCH_THRESHOLD
from rosterlink.sources.scratch import materialize, materialize_with_counts

SHARES_TOKEN = "arrays_overlap(split(text, ' '), split(other_text, ' '))"
SIGNATURES_PER_TASK = 4_000_000
# A signature shared by more texts than this on either side is salted into tiles across buckets.
TILE_SIDE = 10_000

# Narrower segments find the same pairs; wider segments would only add signatures.
_MAX_SEGMENT_WIDTH = 16
_HASH_ARRAY_TYPE = ArrayType(LongType())
_BUCKETS_PER_TASK = 6
# Approximate number of texts sampled per side. The sample affects only partitioning, not results.
_ESTIMATE_SAMPLE_SIZE = 1_000


class _SignatureScheme(NamedTuple):
    """Signature generation for both sides of a search. Uses the size and edits columns."""

    slack: float
    recall: float

    @property
    def edits_per_character(self) -> float:
        return 2 * self.slack / (1 - self.slack)

    @property
    def masked_edits(self) -> int:
        """Edit limit for masks; one lower with sampling, which is more selective than segments."""
        return kernels.MAX_MASKED_EDITS - (self.recall < 1)

    @property
    def longest_masked(self) -> int:
        return int((self.masked_edits + 1) / self.edits_per_character)

    def _samples(self) -> int:
        """Return the number of bigram samples needed for the target recall.

        Each edit removes at most one bigram of the names' common subsequence.
        """
        probabilities = (
            (self.longest_masked * (1 - 3 * self.slack) - num_drawn)
            / (self.longest_masked * (1 + 3 * self.slack) - num_drawn)
            for num_drawn in range(kernels.BIGRAMS_PER_SAMPLE)
        )
        return math.ceil(
            math.log(1 - self.recall) / math.log(1 - math.prod(probabilities))
        )

    def _segments(self, text: str, is_left: bool) -> str:
        """Build the SQL expression for segment signatures.

        Some segment i of the left name has at most one edit, with at most 2i + 1 edits before it.
        """
        max_width = 1 / (self.edits_per_character / 2 + 1 / (self.longest_masked + 1))
        width = min(int(max_width), _MAX_SEGMENT_WIDTH)

        def build_zone_expr(segment_index: str) -> str:
            return f"int(log2({segment_index} + 1))"

        def build_deletions_expr(start: str, length: int, position_range: str) -> str:
            deletion = f"overlay(substr({text}, {start} + 1, {length}) PLACING '' FROM place FOR 1)"
            return f"transform(sequence({position_range}), place -> {deletion})"

        if is_left:
            variants = build_deletions_expr(f"i * {width}", width, f"1, {width + 1}")
            hashes = f"transform({variants}, piece -> xxhash64({build_zone_expr('i')}, piece))"
            return f"flatten(transform(sequence(0, int(edits div 2)), i -> {hashes}))"
        short_segment = f"substr({text}, start + 1, {width - 1})"
        variants = f"array_append({build_deletions_expr('start', width + 1, f'2, {width + 1}')}, {short_segment})"
        last_segment = f"(start + 1) div {width - 2}" if width > 2 else "size"
        zones = f"sequence({build_zone_expr(f'(start + {width}) div {width + 2}')}, {build_zone_expr(last_segment)})"
        hashes = f"transform({zones}, zone -> transform({variants}, piece -> xxhash64(zone, piece)))"
        return f"flatten(transform(sequence(0, size - {width - 1}), start -> flatten({hashes})))"

    def of(self, text: str, is_left: bool) -> Column:
        """Return the array of signatures for the `text` column.

        The left name's length determines the signature type, so a right name gets every type that
        a matching left name could have.
        """
        max_length = self.longest_masked
        length_factor = 1 if is_left else 1 + self.edits_per_character
        # A right name's masks only need to cover left names that are short enough to use masks.
        edits = (
            "edits"
            if is_left
            else f"least(edits, int({self.slack}D * (size + {max_length}L)))"
        )
        mask_edits = f"if(size <= {max_length * length_factor}D, least({edits}, {self.masked_edits}), NULL)"
        is_long = f"size * {length_factor}D > {max_length}"
        if self.recall < 1:
            num_samples = expr(f"if({is_long}, {self._samples()}, NULL)")
            long_signatures = arrow_udf(kernels.sampled_bigrams, _HASH_ARRAY_TYPE)(
                text, num_samples
            )
        else:
            segments = f"array_distinct({self._segments(text, is_left)})"
            long_signatures = expr(f"if({is_long}, {segments}, array())")
        return concat(
            arrow_udf(kernels.masked_hashes, _HASH_ARRAY_TYPE)(text, expr(mask_edits)),
            long_signatures,
        )


class _SearchSide:
    """The materialized texts and row count for one side of a search."""

    def __init__(self, texts: DataFrame, scheme: _SignatureScheme, is_left: bool):
        self.texts, counts = materialize_with_counts(texts.toDF("text"), texts="true")
        self.count = counts["texts"]
        self.signatures = scheme
        self.is_left = is_left

    def _signed(self, texts: DataFrame) -> DataFrame:
        edits = f"int(size * {self.signatures.edits_per_character}D) AS edits"
        with_lengths = texts.selectExpr("text", "length(text) AS size", edits)
        with_signatures = compute_once(
            with_lengths, hashes=self.signatures.of("text", self.is_left)
        )
        return with_signatures.selectExpr("text", "hashes", "xxhash64(text) AS salt")

    def estimate(self) -> DataFrame:
        """Return signatures for a sample of texts, with their left and right sampling weights."""
        step = 1 + self.count // _ESTIMATE_SAMPLE_SIZE
        left_weight, right_weight = (step, 0) if self.is_left else (0, step)
        return self._signed(
            self.texts.where(f"xxhash64(text) % {step} = 0")
        ).selectExpr(
            "explode(hashes) AS signature",
            f"{left_weight}L AS lefts",
            f"{right_weight}L AS rights",
        )

    def parcels(
        self, num_tasks: int, num_buckets: int, grids: list[buckets.SaltGrid]
    ) -> DataFrame:
        # An exchange on text itself could merge with an earlier one and lose its partition count.
        with_signatures = self._signed(
            self.texts.repartition(num_tasks, xxhash64("text"))
        )
        assign_buckets = partial(buckets.deal, num_buckets, grids, self.is_left)
        return with_signatures.mapInArrow(
            assign_buckets, from_arrow_schema(buckets.PACKED_BUCKET_SCHEMA)
        )


def _estimate_block_sizes(
    left: _SearchSide, right: _SearchSide
) -> tuple[list[int], dict[int, list[int]]]:
    """Estimate each side's total signature count and its text count per skewed signature."""
    blocks = left.estimate().union(right.estimate()).rollup("signature")
    sizes = blocks.agg(array(F.sum("lefts"), F.sum("rights")).alias("sizes"))
    skewed_blocks = sizes.where(f"signature IS NULL OR array_max(sizes) > {TILE_SIDE}")
    sizes_by_signature = dict(
        skewed_blocks.orderBy(array_max("sizes").desc())
        .limit(MAX_SALTED_KEYS)
        .collect()
    )
    return sizes_by_signature.pop(None, [0, 0]), sizes_by_signature


def _find_inexact_candidates(
    left: _SearchSide, right: _SearchSide, slack: float
) -> DataFrame:
    parallelism = left.texts.sparkSession.sparkContext.defaultParallelism
    totals, skewed_blocks = _estimate_block_sizes(left, right)
    left_tasks, right_tasks, join_tasks = (
        max(parallelism, math.ceil(count / SIGNATURES_PER_TASK))
        for count in (*totals, sum(totals))
    )
    num_buckets = join_tasks * _BUCKETS_PER_TASK

    def build_salt_grid(signature: int, sizes: list[int]) -> buckets.SaltGrid:
        tile_side = max(TILE_SIDE, math.sqrt(math.prod(sizes) / num_buckets))
        return buckets.SaltGrid(
            signature, *(max(1, math.ceil(size / tile_side)) for size in sizes)
        )

    def join_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from buckets.generate_candidate_pairs(
            pa.Table.from_batches(batches), slack
        )

    grids = [build_salt_grid(*block) for block in skewed_blocks.items()]
    bucketed = left.parcels(left_tasks, num_buckets, grids).union(
        right.parcels(right_tasks, num_buckets, grids)
    )
    by_bucket = bucketed.repartitionById(join_tasks, "bucket").groupBy("bucket")
    pairs = by_bucket.applyInArrow(join_bucket, from_arrow_schema(buckets.PAIR_SCHEMA))
    return pairs.repartition(join_tasks, *pairs.columns).distinct()


def find_fuzzy_candidates(
    texts: DataFrame, other_texts: DataFrame, threshold: float, recall: float = 1
) -> DataFrame:
    """Return the distinct (text, other_text) candidate pairs for `find_similar_texts` to score."""
    if not (70 if recall == 1 else 80) <= threshold <= 100 or not 0 < recall <= 1:
        raise ValueError(
            "Near names need a threshold of 70 or more, and 80 for a recall below 1"
        )
    slack = max_unaligned_fraction(threshold)
    left = _SearchSide(texts, _SignatureScheme(slack, recall), is_left=True)
    right = _SearchSide(other_texts, _SignatureScheme(slack, recall), is_left=False)
    # Identical texts collide on every signature, so they are joined directly instead.
    exact_matches = left.texts.where("text <> ''").join(
        right.texts.hint("merge"), "text"
    )
    return _find_inexact_candidates(left, right, slack).union(
        exact_matches.select("text", "text")
    )


def find_similar_texts(
    texts: DataFrame, other_texts: DataFrame, threshold: float, recall: float = 1
) -> DataFrame:
    """Return (text, other_text, sort_score) for pairs whose similarity ratio meets the threshold.

    Both inputs are single columns of distinct `sorted_text` values. Each qualifying pair is found
    with probability at least `recall`, regardless of length; exact matches are always found.
    """
    pairs = find_fuzzy_candidates(texts, other_texts, threshold, recall)
    scored = compute_once(pairs, sort_score=ratio("text", "other_text"))
    return scored.where(col("sort_score") >= threshold)


def find_similar_entries(
    roster: DataFrame,
    catalog: DataFrame,
    threshold: float = MATCH_THRESHOLD,
    recall: float = 1,
) -> DataFrame:
    """Return (match_key, candidate_id, sort_score, shares_token) for similar names and entries.

    Each distinct text is searched once, then joined back to its word-order variants and homonyms.
    """
    keys = filter_searchable(get_distinct_names(roster)).select("match_key").distinct()
    keys = materialize(keys.withColumn("text", sorted_text("match_key")))
    entries = materialize(
        prepare_catalog_entries(catalog).select(
            "candidate_id", sorted_text("candidate_key").alias("other_text")
        )
    )
    similar_pairs = find_similar_texts(
        keys.select("text").distinct(),
        entries.select("other_text").distinct(),
        threshold,
        recall,
    )
    matches = lookup_join(
        entries,
        keys.join(similar_pairs, "text"),
        ["other_text"],
        ["candidate_id"],
        "inner",
    )
    return matches.selectExpr(
        "match_key", "candidate_id", "sort_score", f"{SHARES_TOKEN} AS shares_token"
    )
