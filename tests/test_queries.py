"""Check every built-in query against the reference model on generated, edge-case and empty data."""

from collections import Counter
from datetime import datetime, timezone

import pytest

from rosterlink.queries.index import get_queries_by_name
from tests.model import Model, rules
from tests.model.base import group
from tests.support import assert_rows_equal, collect_rows

DATASET_KINDS = ("generated", "odd", "empty")
# The last column of these queries is free text, so only its presence is compared.
QUERIES_ENDING_IN_FREE_TEXT = {
    "quarantine_workbooks",
    "export_report_workbooks",
    "read_legacy_workbooks",
}


def approx_similar_names(rows, model):
    true_pairs = model.loosely_similar
    assert len(set(rows)) == len(rows)
    assert set(rows) <= {pair[:3] for pair in true_pairs}
    assert {pair[:3] for pair in true_pairs if pair[2] == 100} <= set(rows)
    for predicate, min_recall in (
        (lambda p: p[2] < 100, 0.9),
        (lambda p: not p[3], 0.7),
    ):
        expected = {pair[:3] for pair in filter(predicate, true_pairs)}
        assert len(expected & set(rows)) >= min_recall * len(expected)


def log_roster_lookups(rows, model):
    assert_rows_equal(
        [(*row[:2], *row[4:]) for row in rows], model.log_roster_lookups()
    )
    assert len({row[2] for row in rows}) == len(rows)
    files, runs = ({row[i] for row in rows} for i in (0, 3))
    assert len(files) == len(runs) == len({(row[0], row[3]) for row in rows})


def approx_frequent_names(rows, model):
    keys = [
        rules.key(row.nom) for row in model.table("rosters") if rules.words(row.nom)
    ]
    name_counts = ((name, count, len(keys)) for name, count in Counter(keys).items())
    assert_rows_equal(rows, [row for row in name_counts if row[1] >= 0.002 * len(keys)])


def approx_distinct_players(rows, model):
    named_rows = (row for row in model.reports if rules.words(row.nom))
    rows_by_month = group(named_rows, lambda row: row.received_at.date().replace(day=1))
    assert_rows_equal(
        [row[:2] for row in rows],
        [(month, len(records)) for month, records in rows_by_month.items()],
    )
    cumulative_names = set()
    for month, _, *estimates in sorted(rows):
        names = {rules.key(row.nom) for row in rows_by_month[month]}
        cumulative_names |= names
        assert estimates == pytest.approx(
            [len(names), len(cumulative_names)], rel=0.05, abs=2
        )


def approx_value_quantiles(rows, model):
    valid_observations = (
        obs
        for obs in model.observations
        if obs.value > 0 and obs.born and obs.born <= obs.day
    )
    age_groups = group(valid_observations, lambda obs: rules.age(obs.born, obs.day))
    assert_rows_equal(
        [row[:2] for row in rows],
        [(age, len(records)) for age, records in age_groups.items()],
    )
    for age, count, *estimates in rows:
        values = [obs.value for obs in age_groups[age]]
        assert estimates == sorted(estimates) and set(estimates) <= set(values)
        for quantile, estimate in zip((0.25, 0.5, 0.9, 0.99), estimates):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * count - 1
            )


def learned_match_classifier(rows, model):
    cutoff = datetime(2024, 10, 1, tzinfo=timezone.utc)
    holdout = {
        row.review_id: row
        for row in model.table("reviewed_pairs")
        if row.reviewed_at >= cutoff
    }
    assert sorted(row[0] for row in rows) == sorted(holdout)
    assert all(
        0 <= prob <= 1 and prediction == (prob >= 0.5) for _, prob, prediction in rows
    )
    errors = [
        abs(prob - holdout[review_id].is_match)
        for review_id, prob, _ in rows
        if holdout[review_id].is_match is not None
    ]
    if len(errors) >= 200:
        assert sum(error < 0.5 for error in errors) >= 0.8 * len(errors)
        assert sum(error**2 for error in errors) <= 0.15 * len(errors)


def learned_value_estimates(rows, model):
    values = {
        e.candidate_id: rules.status_and_value(e)[1]
        for e in model.table("player_catalog")
    }
    roles = [
        (candidate_id, "unknown")
        for candidate_id, value in values.items()
        if value == 0
    ]
    roles += [
        (candidate_id, "holdout")
        for candidate_id, value in values.items()
        if value > 0 and candidate_id % 5 == 0
    ]
    assert_rows_equal([row[:2] for row in rows], roles)
    assert all(0 < estimate < float("inf") for _, _, estimate in rows)


def learned_surname_split(rows, model):
    assert sorted(row[0] for row in rows) == sorted(
        name for name in model.names if name.split()
    )
    for name, family, given, reordered, differs_from_rule in rows:
        assert name.split() in (
            f"{given} {family}".split(),
            f"{family} {given}".split(),
        )
        assert family and reordered == f"{family.upper()} {given}"
        assert differs_from_rule == (reordered != rules.surname_first(name))


def surnames_from_verdicts(rows, model):
    assert sorted(row[0] for row in rows) == sorted(
        name for name in model.names if name.split()
    )
    verdicts_by_name = group(
        model.table("reviewed_surnames"), lambda verdict: verdict.nom
    )
    for name, family, given, reordered, decided_by, confidence in rows:
        assert sorted(f"{family} {given}".split()) == sorted(name.split())
        assert family and reordered == f"{family.upper()} {given}"
        verdicts = sorted(
            verdicts_by_name.get(name, []), key=lambda v: (v.reviewed_at, v.label_id)
        )
        labels = [(verdict.family_name or "").split() for verdict in reversed(verdicts)]
        if valid_labels := [
            tokens for tokens in labels if tokens and set(tokens) <= set(name.split())
        ]:
            assert (decided_by, confidence) == ("verdict", None)
            assert set(family.split()) == set(max(valid_labels, key=valid_labels.count))
        else:
            assert decided_by == "model" and 0 <= confidence <= 1
            assert given or len(name.split()) == 1


# These queries have no single expected result, so each is checked against its own invariants.
PROPERTY_CHECKS = {
    check.__name__: check
    for check in (
        approx_similar_names,
        log_roster_lookups,
        approx_frequent_names,
        approx_distinct_players,
        approx_value_quantiles,
        learned_match_classifier,
        learned_value_estimates,
        learned_surname_split,
        surnames_from_verdicts,
    )
}


@pytest.mark.parametrize("query", get_queries_by_name())
@pytest.mark.parametrize("kind", DATASET_KINDS)
def test_query_matches_reference_model(datasets, kind, query):
    rows, model = collect_rows(datasets[kind].result(query)), datasets[kind].model
    if query in PROPERTY_CHECKS:
        PROPERTY_CHECKS[query](rows, model)
        return
    if query in QUERIES_ENDING_IN_FREE_TEXT:
        rows = [(*row[:-1], bool(row[-1])) for row in rows]
    assert_rows_equal(rows, getattr(Model, query)(model))
    assert rows or kind == "empty"
