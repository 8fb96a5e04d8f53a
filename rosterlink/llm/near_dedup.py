"""Near-duplicate clustering with bottom-k sketches, without enumerating all pairs in a cluster.

1. Texts with the same words are deduplicated into one node with a single sketch.
2. Sketch values form an inverted index. A matching pair shares many values, so it must share one of
   the rarest in each sketch. Only those are indexed (prefix filtering), which keeps common passages
   out of the posting lists.
3. Posting lists with the same representative node are merged into a block, and each block's texts
   go to one task. There, pairs are filtered by union sketch and verified by exact Jaccard similarity.
4. A block too large for one task is hash-partitioned into chunks twice, independently, which
   connects a large cluster of near duplicates in linear time. Nodes still outside the block's
   largest component are then compared with the whole block, tile by tile, so no match is missed.
5. If many nodes remain outside, the block holds texts that share a template, which sketches are too
   coarse to distinguish from near duplicates. Steps 2 to 4 are repeated with full shingle sets in
   place of sketches. Only the rarest quarter of each set is then indexed, excluding the template.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, monotonically_increasing_id

from rosterlink.llm.corpus import (
    with_join_hint,
    deduplicate_by_marks,
    row_key,
    make_text_udf,
    sanitize_text,
)
from rosterlink.llm.sketches import SKETCH_SCHEMA, JaccardSimilarity
from rosterlink.operators.components import connected_components
from rosterlink.operators.frames import aggregate, keep_least
from rosterlink.operators.joins import lookup_join, materialize_with_size
from rosterlink.session import compute_partitions
from rosterlink.sources.scratch import materialize_and_coalesce

CHUNK_BYTES = 4 * 1024 * 1024

# Each text counts as at least 8 KB, which also bounds the number of texts per chunk.
_ROW_WEIGHT_SQL = "greatest(octet_length(text), 8192)"
_WIDE_ROWS_PER_TASK = 10_000
_FULL_SETS_PER_TASK = 2_000
# Tiling replicates a block's texts once per chunk outside its largest component.
_MAX_LINES = 2


def _build_candidate_blocks(nodes: DataFrame) -> DataFrame:
    """Return (block, node) rows such that any two nodes with enough sketch overlap share a block."""
    values = nodes.select("node", "least_overlap", explode("sketch").alias("value"))
    shared_values = values.groupBy("value").count().where("count > 1")
    rarest_first = aggregate(
        lookup_join(values, shared_values, ["value"], ["node", "value"], "inner"),
        ["node", "least_overlap"],
        shared="sort_array(collect_list(struct(count, value))).value",
        posts="int(count(*) - least_overlap + 1)",
    )
    prefix_sql = "explode(slice(shared, 1, posts)) AS value"
    postings = rarest_first.where("posts > 0").selectExpr("node", "posts", prefix_sql)
    postings, _ = materialize_and_coalesce(postings)
    blocks = aggregate(
        postings, ["value"], block="max_by(node, struct(posts, node))", n="count(*)"
    )
    members = lookup_join(
        postings, blocks.where("n > 1"), ["value"], ["node", "value"], "inner"
    )
    return members.select("block", "node")


def _join_texts(members: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Return (block, node, text) rows. Only candidate texts are re-read and shuffled."""
    candidates = aggregate(members, ["node"], blocks="collect_set(block)")
    candidates, count = materialize_and_coalesce(
        candidates.join(nodes.select("node", "row_key"), "node")
    )
    keys = with_join_hint(candidates.select("row_key", "node"), count)
    texts = (
        docs.select(row_key(), sanitize_text())
        .join(keys, "row_key")
        .dropDuplicates(["node"])
    )
    block_texts = texts.join(candidates, "node").selectExpr(
        "explode(blocks) AS block", "node", "text"
    )
    return materialize_and_coalesce(block_texts, _WIDE_ROWS_PER_TASK)[0]


def _link_tiles(rows: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    tile_keys = ["block", "line", "tile"]
    tiled = rows.select(
        *tile_keys, "component", "rank", "is_probe", "is_target", "text"
    )
    tiled = tiled.repartition(compute_partitions(rows.sparkSession), *tile_keys)
    return tiled.groupBy(*tile_keys).applyInArrow(
        lambda rows: similarity.link(rows), "a long, b long"
    )


def _split_blocks_into_tiles(members: DataFrame) -> DataFrame:
    """Assign each small block to one tile; hash-partition larger ones twice into `chunks` tiles."""
    return members.selectExpr(
        "*", "explode(IF(chunks > 1, array(0, 1), array(0))) AS line"
    ).selectExpr(
        "*",
        "pmod(xxhash64(line, node), coalesce(chunks, 1)) AS tile",
        "node AS component",
        "node AS rank",
        "true AS is_probe",
        "true AS is_target",
    )


def _find_unresolved_blocks(
    members: DataFrame, components: DataFrame, chunk_bytes: int
) -> tuple[DataFrame, int]:
    """Return the members of blocks with multiple components, and the maximum `lines` of any block.

    `lines` is the number of chunks needed for the texts outside a block's largest component.
    """
    labelled = members.join(components, "node", "left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    labelled, _ = materialize_and_coalesce(labelled, _WIDE_ROWS_PER_TASK)
    block_stats = aggregate(
        aggregate(labelled, ["block", "component"], weight=f"sum({_ROW_WEIGHT_SQL})"),
        ["block"],
        largest="max_by(component, struct(weight, component))",
        lines=f"ceil((sum(weight) - max(weight)) / {chunk_bytes})",
    )
    metrics = Observation()
    block_stats = materialize_with_size(
        block_stats.where("lines > 0").observe(metrics, F.max("lines").alias("lines"))
    )
    return (
        lookup_join(labelled, block_stats, ["block"], ["node"], "inner"),
        metrics.get["lines"] or 0,
    )


def _build_remaining_tiles(unresolved: DataFrame) -> DataFrame:
    """Build tiles that compare nodes outside a block's largest component with the whole block."""
    assignments_sql = """concat(
        transform(sequence(0, lines - 1), n -> named_struct(
            'line', n, 'tile', pmod(xxhash64(node), chunks), 'is_probe', false)),
        transform(IF(component = largest, array(), sequence(0, chunks - 1)), n -> named_struct(
            'line', pmod(hash(node), lines), 'tile', n, 'is_probe', true)))"""
    return unresolved.selectExpr("*", f"inline({assignments_sql})").selectExpr(
        "*",
        "NOT is_probe AS is_target",
        f"IF(component = largest, {2**63 - 1}, node) AS rank",
    )


def _refine_blocks(members: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Re-block by full shingle set into (block, node, text) rows; any matching pair shares a block."""
    texts = members.select("node", "text").dropDuplicates(["node"])
    shingle_sets = texts.withColumn(
        "sketch", make_text_udf(similarity.full_sets, "array<long>")("text")
    )
    min_overlap_sql = (
        f"({similarity.percent}L * size(sketch) + 99) div 100 AS least_overlap"
    )
    nodes, _ = materialize_and_coalesce(
        shingle_sets.selectExpr("*", min_overlap_sql), _FULL_SETS_PER_TASK
    )
    block_texts = (
        _build_candidate_blocks(nodes)
        .distinct()
        .join(nodes.select("node", "text"), "node")
    )
    return materialize_and_coalesce(block_texts, _WIDE_ROWS_PER_TASK)[0]


def _find_components(
    members: DataFrame,
    similarity: JaccardSimilarity,
    chunk_bytes: int,
    is_finest: bool = False,
) -> DataFrame:
    """Return (node, component) rows for nodes with at least one near-duplicate match."""
    block_sizes = aggregate(
        members, ["block"], chunks=f"ceil(sum({_ROW_WEIGHT_SQL}) / {chunk_bytes})"
    )
    large_blocks = materialize_with_size(block_sizes.where("chunks > 1"))
    members = lookup_join(members, large_blocks, ["block"], ["node"])
    edges, _ = materialize_and_coalesce(
        _link_tiles(_split_blocks_into_tiles(members), similarity)
    )
    components = connected_components(edges)
    if large_blocks.rows.isEmpty():
        return components
    components, _ = materialize_and_coalesce(components)
    unresolved, max_lines = _find_unresolved_blocks(
        members.where("chunks > 1"), components, chunk_bytes
    )
    if not max_lines:
        return components
    if is_finest or max_lines <= _MAX_LINES:
        edges = _link_tiles(_build_remaining_tiles(unresolved), similarity)
    else:
        needs_refinement = col("lines") > _MAX_LINES
        refined = _refine_blocks(unresolved.where(needs_refinement), similarity)
        edges = _link_tiles(
            _build_remaining_tiles(unresolved.where(~needs_refinement)), similarity
        )
        edges = edges.union(
            _find_components(refined, similarity, chunk_bytes, is_finest=True)
        )
    edges, edge_count = materialize_and_coalesce(edges)
    return connected_components(edges.union(components)) if edge_count else components


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept, row_key) for every input row.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle counts as one shingle; a null or blank text has no shingles and matches nothing.
    `component_id` is the lowest id in the connected component, and the row with that id is marked
    `kept`. Duplicate rows get the same result. `component_id` is null only if every id in the
    component is null. Empty input returns no rows.

    Each task compares two chunks of about `chunk_bytes` of text; this never affects the result.
    """
    sketch = make_text_udf(similarity.sketch, SKETCH_SCHEMA)(sanitize_text())
    sketched = docs.select(row_key(), sketch.alias("of")).select("row_key", "of.*")
    sketched, _ = materialize_and_coalesce(sketched, _WIDE_ROWS_PER_TASK)
    id_order_sql = "row_key.doc_id IS NULL, row_key"
    nodes = keep_least(
        sketched.where("n_shingles > 0"), ["digest"], id_order_sql, copies="count(*)"
    )
    nodes = nodes.withColumn("node", monotonically_increasing_id())
    nodes, _ = materialize_and_coalesce(nodes, _WIDE_ROWS_PER_TASK)

    members = _join_texts(_build_candidate_blocks(nodes), nodes, docs)
    clustered, _ = materialize_and_coalesce(
        nodes.join(_find_components(members, similarity, chunk_bytes), "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "digest", "row_key.doc_id", "coalesce(component, node) AS component"
        )
    )
    component_ids = aggregate(clustered, ["component"], lowest="min(doc_id)")
    ids_by_digest = lookup_join(
        clustered, component_ids, ["component"], ["digest"]
    ).select("digest", "lowest")
    rows = sketched.select("row_key", "digest", "n_shingles")
    return lookup_join(rows, ids_by_digest, ["digest"], ["row_key"]).selectExpr(
        "row_key.doc_id",
        "n_shingles",
        "coalesce(lowest, row_key.doc_id) AS component_id",
        "row_key.doc_id <=> component_id AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return one copy of each row that `find_near_duplicates` marks `kept`, with all its columns."""
    return deduplicate_by_marks(
        docs, row_key(), find_near_duplicates(docs, similarity)["row_key", "kept"]
    )
