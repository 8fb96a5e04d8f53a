"""Cluster names connected by similar spellings or by past lookups."""

from pyspark.sql import DataFrame

from rosterlink.functions.names import match_key
from rosterlink.functions.similarity import sorted_text
from rosterlink.functions.text import has_token
from rosterlink.operators.components import connected_components
from rosterlink.operators.frames import aggregate, compute_once, union_tables
from rosterlink.operators.joins import lookup_join
from rosterlink.operators.names import get_distinct_names, filter_searchable
from rosterlink.operators.near_names import SHARES_TOKEN, find_similar_texts
from rosterlink.operators.results import IS_MATCHED
from rosterlink.schemas import MATCH_THRESHOLD
from rosterlink.sources.scratch import materialize


def _with_group_totals(members: DataFrame, id_column: str, **aggs: str) -> DataFrame:
    members = materialize(members)
    groups = aggregate(members, ["component"], **aggs)
    return lookup_join(members, groups, ["component"], [id_column], "inner")


def cluster_spellings(
    roster: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Cluster names that are transitively linked by similar spellings with a token in common.

    Each name gets its cluster's most frequent spelling as standard_name, plus the cluster's spelling
    and row counts. Names with the same tokens share a node, so they are never paired.
    """
    names = filter_searchable(get_distinct_names(roster)).withColumn(
        "node", sorted_text("match_key")
    )
    names = materialize(names.select("nom", "roster_rows", "node"))
    nodes = names.select("node").distinct()
    edges = find_similar_texts(nodes, nodes, threshold).where(
        f"text < other_text AND {SHARES_TOKEN}"
    )
    components = connected_components(materialize(edges.select("text", "other_text")))
    members = lookup_join(names, components, ["node"], ["nom"])
    return _with_group_totals(
        members.selectExpr(
            "nom", "roster_rows", "coalesce(component, node) AS component"
        ),
        "nom",
        standard_name="min(struct(-roster_rows, nom)).nom",
        spellings="count(*)",
        cluster_rows="sum(roster_rows)",
    ).select("nom", "standard_name", "spellings", "cluster_rows")


def find_alias_groups(*result_tables: DataFrame) -> DataFrame:
    """Group the match keys of input and matched names that are connected by past lookups.

    A group with matched_keys > 1 contains differently named players, which suggests an incorrect
    match.
    """
    results = union_tables(result_tables, ["input_name", "matched_name", "review"])
    pairs = results.where(IS_MATCHED).select("input_name", "matched_name").distinct()
    key_pairs = compute_once(
        pairs, typed=match_key("input_name"), matched=match_key("matched_name")
    )
    valid_pairs = key_pairs.where(has_token("typed") & has_token("matched"))
    edges = materialize(valid_pairs.select("typed", "matched").distinct())
    matched_keys = edges.selectExpr("matched AS node", "true AS was_matched").distinct()
    return _with_group_totals(
        connected_components(edges).join(matched_keys, "node", "left"),
        "node",
        group_key="min(node)",
        group_size="count(*)",
        matched_keys="count(was_matched)",
    ).selectExpr("node AS match_key", "group_key", "group_size", "matched_keys")
