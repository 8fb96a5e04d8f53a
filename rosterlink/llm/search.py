"""Ranked search by pipelined term partitioning (Moffat, Webber, Zobel and Baeza-Yates, 2007).

Terms are partitioned across a few pipeline stages (owners). Each query (item) is passed between
stages as a bundle containing its unprocessed terms (route) and sparse accumulators of partial
document scores. Each stage cogroups the bundles with its postings and adds integer scores.

Rare terms are processed first to keep accumulators small during shuffles. The most frequent terms
are processed in the final stage, which emits only the top-k documents. Each query has one bundle
per index shard, so the work for a high-frequency term is spread over as many tasks as shards.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    floor,
    greatest,
    lit,
    ln,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rosterlink.llm.corpus import sanitize_text
from rosterlink.llm.term_index import (
    DOC_NUMBER_DTYPE,
    TermIndex,
    build_index,
    extract_terms,
    unpack_posting,
)
from rosterlink.operators.frames import aggregate
from rosterlink.operators.joins import SizedTable, lookup_join
from rosterlink.sources.scratch import materialize, materialize_with_metrics

# Query terms are broadcast when the total query size is at most this many bytes.
MAX_BROADCAST_ITEM_BYTES = 2 * 1024 * 1024

# The maximum document frequency grows by this factor from one stage to the next.
_OWNER_STEP = 8
# Maximum score contribution of a term per unit of weight.
_IMPACT_SCALE = 1_000_000
_SHARDS_PER_TASK = 256
_HITS_SCHEMA = pa.schema(
    {"item": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class BM25Scoring:
    """BM25 using integer arithmetic, so rankings do not depend on summation order.

    k1 is `saturation_tenths` / 10 and b is `length_percent` / 100.
    """

    saturation_tenths: int = 12
    length_percent: int = 25

    def weight(self, doc_freq: Column, n_documents: int) -> Column:
        """Return the inverse document frequency scaled by 1,000. Always non-negative."""
        return floor(1000 * ln(float(2 * n_documents + 2) / (2 * doc_freq + 1)))

    def damping(
        self, doc_lengths: list[int], n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's half-saturation term frequency, scaled by 1,000."""
        b_percent = self.length_percent
        length_norms = [
            100 - b_percent + b_percent * length * n_documents // n_terms
            for length in doc_lengths
        ]
        return self.saturation_tenths * np.array(length_norms, np.int64)

    def impacts(self, term_freqs: np.ndarray, damping: np.ndarray) -> np.ndarray:
        return 1000 * _IMPACT_SCALE * term_freqs // (1000 * term_freqs + damping)


@dataclass(frozen=True)
class _ShardSearcher:
    """Scores query bundles against one shard of a pipeline stage's postings."""

    scoring: BM25Scoring
    n_documents: int
    n_terms: int
    top: int
    number: int

    def forward(self, bundles: pa.Table, shard: pa.Table) -> pa.Table:
        """Add this stage's term scores to each bundle and remove those terms from its route."""
        doc_lengths = shard["lengths"].drop_null()[0].as_py()
        damping = self.scoring.damping(doc_lengths, self.n_documents, self.n_terms)
        postings = (
            shard.select(["term", "numbers", "occurrences"]).drop_null().to_pydict()
        )
        impacts = {}
        for term, *packed in zip(*postings.values()):
            doc_numbers, term_freqs = unpack_posting(*packed)
            impacts[term] = doc_numbers, self.scoring.impacts(
                term_freqs, damping[doc_numbers]
            )

        def update_bundle(bundle: dict) -> dict:
            scores = np.zeros(len(doc_lengths), np.int64)
            scores[np.frombuffer(bundle["met"], DOC_NUMBER_DTYPE)] = np.frombuffer(
                bundle["scores"], np.int64
            )
            for entry in bundle["route"]:
                if entry["term"] in impacts:
                    doc_numbers, impact = impacts[entry["term"]]
                    scores[doc_numbers] += entry["weight"] * impact
            route = [entry for entry in bundle["route"] if entry["owner"] > self.number]
            candidates = self._contenders(
                scores, _IMPACT_SCALE * sum(entry["weight"] for entry in route)
            )
            accumulators = {
                "met": candidates.astype(DOC_NUMBER_DTYPE).tobytes(),
                "scores": scores[candidates].tobytes(),
            }
            return bundle | accumulators | {"route": route}

        return pa.Table.from_pylist(
            list(map(update_bundle, bundles.to_pylist())), bundles.schema
        )

    def _contenders(self, scores: np.ndarray, max_remaining_score: int) -> np.ndarray:
        """Return the matched documents whose score upper bound can still reach the top k.

        A pruned document may match again later, but its score is then an underestimate, so it
        still cannot reach the top k.
        """
        candidates = np.flatnonzero(scores)
        if len(candidates) <= self.top:
            return candidates
        kth_score = np.partition(scores[candidates], -self.top)[-self.top]
        return candidates[scores[candidates] + max_remaining_score >= kth_score]

    def select(self, bundles: pa.Table, shard: pa.Table) -> pa.Table:
        """Run the final stage and return each query's top-k documents in this shard."""
        doc_ids = shard["doc_ids"].drop_null()[0].values
        query_ids, doc_numbers, top_scores = [], [], []
        for bundle in self.forward(bundles, shard).to_pylist():
            scores = np.frombuffer(bundle["scores"], np.int64)
            top_idx = np.argsort(-scores, kind="stable")[: self.top]
            query_ids += [bundle["item"]] * len(top_idx)
            doc_numbers += np.frombuffer(bundle["met"], DOC_NUMBER_DTYPE)[
                top_idx
            ].tolist()
            top_scores += scores[top_idx].tolist()
        return pa.table(
            [query_ids, doc_ids.take(pa.array(doc_numbers, pa.int32())), top_scores],
            _HITS_SCHEMA,
        )


@dataclass(frozen=True)
class _Items:
    """Tokenized queries as (item, item_id, block, terms), and whether they can be broadcast."""

    rows: DataFrame
    blocks: int
    is_small: bool

    @classmethod
    def of(cls, queries: DataFrame, items_per_block: int) -> "_Items":
        tokenized_df = queries.select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            extract_terms(sanitize_text()).alias("terms"),
        )
        size_expr = "octet_length(concat_ws(' ', string(item_id), terms)) + 1"
        rows, metrics = materialize_with_metrics(
            tokenized_df, count="count(*)", size=f"sum({size_expr})"
        )
        n_blocks = max(1, -(-metrics["count"] // items_per_block))
        rows = rows.withColumn("block", pmod(xxhash64("item"), lit(n_blocks)))
        return cls(rows, n_blocks, (metrics["size"] or 0) <= MAX_BROADCAST_ITEM_BYTES)

    def asked(self) -> DataFrame:
        return self.rows.selectExpr("block", "item", "explode(terms) AS term")

    def side(self, derived_df: DataFrame) -> SizedTable:
        """Wrap a DataFrame as a sized join input. It must have at most one row per query term."""
        return SizedTable(derived_df, self.is_small)


def _build_routes(
    queries: _Items, index: TermIndex, scoring: BM25Scoring, owners: int
) -> DataFrame:
    """Return (block, item, route), listing positive-IDF terms with their stage and total weight."""
    doc_freqs = aggregate(index.postings, ["term"], holders="sum(holders)")
    idf_bucket = floor(log(float(_OWNER_STEP), index.n_documents / col("holders")))
    index_terms = doc_freqs.select(
        "term",
        greatest(owners - 1 - idf_bucket, lit(0)).alias("owner"),
        scoring.weight(col("holders"), index.n_documents).alias("weight"),
    )
    query_terms = queries.asked().join(
        index_terms.where("weight > 0").hint("merge"), "term"
    )
    route_entries = aggregate(
        query_terms, ["block", "item", "term", "owner"], weight="sum(weight)"
    )
    route_expr = "collect_list(struct(term, owner, weight))"
    return materialize(aggregate(route_entries, ["block", "item"], route=route_expr))


def _search_shards(
    index: TermIndex, queries: _Items, top: int, scoring: BM25Scoring, owners: int
) -> DataFrame:
    """Return (item, doc_id, score) for each query's top-k documents in each shard."""
    routes = _build_routes(queries, index, scoring, owners)
    route_entries = routes.selectExpr("block", "inline(route)")
    shards = index.shards.selectExpr(
        "*", f"explode(sequence(0L, {queries.blocks - 1})) AS block"
    )

    def apply_stage(
        bundles: DataFrame, stage: int, stage_fn: Callable, schema: StructType
    ) -> DataFrame:
        stage_terms = (
            route_entries.where(col("owner") == stage)
            .select("block", "term")
            .distinct()
        )
        postings = lookup_join(
            index.postings, queries.side(stage_terms), ["term"], ["shard"], "inner"
        )
        grouped_postings = postings.unionByName(
            shards, allowMissingColumns=True
        ).groupBy("block", "shard")
        searcher = _ShardSearcher(scoring, index.n_documents, index.n_terms, top, stage)
        cogrouped = bundles.groupBy("to_block", "to_shard").cogroup(grouped_postings)
        return cogrouped.applyInArrow(partial(stage_fn, searcher), schema)

    join_inputs = shards.select("block", "shard"), queries.side(routes)
    bundles = lookup_join(
        *join_inputs, ["block"], ["shard"], "inner", _SHARDS_PER_TASK
    ).selectExpr(
        "block AS to_block",
        "shard AS to_shard",
        "item",
        "route",
        "X'' AS met",
        "X'' AS scores",
    )
    for stage in range(owners - 1):
        bundles = apply_stage(bundles, stage, _ShardSearcher.forward, bundles.schema)
    return apply_stage(
        bundles, owners - 1, _ShardSearcher.select, from_arrow_schema(_HITS_SCHEMA)
    )


def _rank_hits(
    index: TermIndex, queries: _Items, top: int, scoring: BM25Scoring, owners: int
) -> DataFrame:
    if top < 1 or owners < 1:
        raise ValueError("A search needs at least one owner and one result per item")
    hits = _search_shards(index, queries, top, scoring, owners)
    # Spark applies the rank limit both before and after the shuffle.
    rank_window = Window.partitionBy("item").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked_df = hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= top
    )
    joined_df = ranked_df.join(
        queries.rows.select("item", "item_id").hint("merge"), "item"
    )
    return joined_df.select("item_id", "rank", "doc_id", "score")


def search(
    index: TermIndex,
    queries: DataFrame,
    top: int = 20,
    scoring: BM25Scoring = BM25Scoring(),
    owners: int = 3,
    items_per_block: int = 512,
) -> DataFrame:
    """Return (item_id, rank, doc_id, score) for the `top` documents per (item_id, text) query.

    Only positive scores are returned, and repeated query terms count once per occurrence. Ties are
    broken by ascending doc_id, nulls last. A query that is null, empty or has no indexed terms
    returns no rows, as does an empty query table or index. Rows with a null or duplicate item_id
    are ranked independently. `owners` (the number of pipeline stages) and `items_per_block` affect
    execution only, not the result.
    """
    return _rank_hits(index, _Items.of(queries, items_per_block), top, scoring, owners)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 20,
    scoring: BM25Scoring = BM25Scoring(),
    owners: int = 3,
    items_per_block: int = 512,
) -> DataFrame:
    """Index and `search` the documents. For small query sets, index only the query terms."""
    prepared_queries = _Items.of(queries, items_per_block)
    vocabulary = None
    if prepared_queries.is_small:
        vocabulary = (
            prepared_queries.asked()
            .select("term")
            .toArrow()["term"]
            .unique()
            .cast(pa.string())
        )
    return _rank_hits(
        build_index(docs, vocabulary), prepared_queries, top, scoring, owners
    )
