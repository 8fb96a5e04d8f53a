"""Reference model for the lookup log and the result store."""

from datetime import timedelta
from functools import cached_property
from itertools import pairwise

from tests.model import rules
from tests.model.base import families, group, origin, review_fields
from tests.model.catalog import CatalogModel
from tests.model.pages import profile, recency
from tests.model.rules import key

HOUR = timedelta(hours=1)


def is_matched(result):
    return result.review is None and bool(result.matched_name)


def count_outcomes(lookups):
    num_flagged = sum(lookup.review == rules.NEEDS_REVIEW for lookup in lookups)
    return (
        sum(map(is_matched, lookups)),
        num_flagged,
        sum(bool(r.error_text) for r in lookups),
    )


class LookupModel(CatalogModel):
    @cached_property
    def lookups(self):
        return sorted(
            set(self.table("result_log")), key=lambda r: (r.resolved_at, r.result_id)
        )

    @cached_property
    def by_name(self):
        named_lookups = (
            lookup for lookup in self.lookups if lookup.input_name is not None
        )
        return group(named_lookups, lambda lookup: lookup.input_name)

    @cached_property
    def store(self):
        return {result.input_name: result for result in self.table("result_store")}

    def is_fresh(self, name):
        return name in self.store and rules.NOW - self.store[name].resolved_at <= HOUR

    def stored_fields(self, name):
        result = self.store.get(name)
        if result and result.review == rules.NEEDS_REVIEW:
            return review_fields(name)
        sort_name = rules.capitals_first(name)
        if not result:
            return name, rules.backwards(name), "", "08/01/2025", 0.0, sort_name, "", ""
        if result.matched_name:
            name = result.matched_name
            sort_name = rules.surname_first(result.matched_name)
        leading_fields = (
            name,
            rules.backwards(name),
            result.birth_date or "",
            "08/01/2025",
        )
        return (
            *leading_fields,
            result.market_value,
            sort_name,
            result.contract_end or "",
            result.review,
        )

    def report_from_store(self):
        return [
            (*origin(row), *self.stored_fields(row.nom))
            for row in self.table("rosters")
        ]

    def enrich_roster_incremental(self):
        for row in self.table("rosters"):
            get_fields = (
                self.stored_fields if self.is_fresh(row.nom) else self.catalog_fields
            )
            yield *origin(row), *get_fields(row.nom), self.is_fresh(row.nom)

    def log_roster_lookups(self):
        """Yield a log record per roster row, omitting the two IDs, whose values are arbitrary."""
        records = {record[0]: record for record in self.resolve_names()}
        records |= {
            name: (*self.store[name], "reused")
            for name in records
            if self.is_fresh(name)
        }
        records[None] = (
            None,
            None,
            0.0,
            "actif",
            "",
            "",
            rules.NEEDS_REVIEW,
            "Nom absent",
            rules.NOW,
        )
        records[None] += ("no_name",)
        for row in self.table("rosters"):
            _, _, value, status, *_, error, _, _ = record = records[row.nom]
            yield *origin(row), *record, bool(
                error
            ) or value <= 0 and status == "inconnu"

    def fresh_results(self):
        for name in self.names:
            result = self.store.get(name)
            age = result and (rules.NOW - result.resolved_at).total_seconds()
            if self.is_fresh(name):
                yield name, "fresh", age, result.matched_name, result.market_value, result.review
            else:
                yield name, "stale" if result else "missing", age, None, None, None

    def outdated_results(self):
        for name, result in self.store.items():
            match = self.winner(name)
            old = (
                (result.matched_name, result.market_value)
                if is_matched(result)
                else (None, None)
            )
            new = (match.entry.player_name, match.value) if match else (None, None)
            if bool(match) != is_matched(result):
                change = "now_matched" if match else "now_unmatched"
            elif key(old[0]) != key(new[0]):
                change = "other_player"
            elif match and abs(old[1] - new[1]) > 1e-6:
                change = "other_value"
            else:
                continue
            yield name, change, old[0], new[0], old[1], new[1]

    def latest_results(self):
        return [
            (*rows[-1][2:11], rows[-1].result_id, len(rows))
            for rows in self.by_name.values()
        ]

    def upsert_results(self):
        merged = {name: (*result, "kept") for name, result in self.store.items()}
        for name, rows in self.by_name.items():
            merged[name] = *rows[-1][2:11], "replaced" if name in merged else "inserted"
        return merged.values()

    def stream_upsert_results(self):
        for name, *fields, action in self.upsert_results():
            yield name, *fields, (
                None if action == "kept" else self.by_name[name][-1].result_id
            )

    def unprocessed_names(self):
        for lookup in self.lookups:
            is_incomplete = (
                lookup.player_status == "inconnu" and lookup.market_value <= 0
            )
            if lookup.error_text or is_incomplete:
                yield *lookup[:3], lookup.error_text or "Traitement incomplet"

    def enrichment_summary(self):
        for run_id, rows in group(self.lookups, lambda lookup: lookup.run_id).items():
            names = {lookup.input_name for lookup in rows} - {None}
            num_updated = sum(
                r.market_value > 0 or r.player_status != "inconnu" for r in rows
            )
            counts = (
                len(rows),
                len(names),
                num_updated,
                len(rows) - num_updated,
                *count_outcomes(rows),
            )
            yield run_id, *counts, rows[0].resolved_at, rows[-1].resolved_at

    def stream_lookup_progress(self):
        def get_window_key(lookup):
            return lookup.run_id, lookup.resolved_at.replace(
                minute=0, second=0, microsecond=0
            )

        for window_key, rows in group(self.lookups, get_window_key).items():
            num_late = sum(
                lookup.received_at - lookup.resolved_at > HOUR for lookup in rows
            )
            yield *window_key, len(rows), *count_outcomes(rows), num_late

    def match_changes(self):
        for name, rows in self.by_name.items():
            for old, new in pairwise(filter(is_matched, rows)):
                if key(old.matched_name) != key(new.matched_name):
                    yield new.result_id, name, new.resolved_at, old.matched_name, new.matched_name

    def slipped_lookups(self):
        def score_pair(input_lookup, matched_lookup):
            return rules.score(input_lookup.input_name, matched_lookup.matched_name)

        def is_mismatch(lookup):
            names = lookup.input_name or "", lookup.matched_name
            return (
                all(key(name).split() for name in names)
                and score_pair(lookup, lookup) < 90
            )

        mismatches = filter(is_mismatch, filter(is_matched, self.lookups))
        for rows in group(mismatches, lambda lookup: lookup.run_id).values():
            rows = sorted(rows, key=lambda lookup: lookup.result_id)
            for i, lookup in enumerate(rows):
                neighbors = rows[max(i - 1, 0) : i] + rows[i + 1 : i + 2]
                fields = (
                    lookup.result_id,
                    lookup.run_id,
                    lookup.input_name,
                    lookup.matched_name,
                )
                if candidates := [
                    other for other in neighbors if score_pair(lookup, other) >= 90
                ]:
                    best_match = max(
                        candidates, key=lambda other: score_pair(lookup, other)
                    )
                    yield *fields, best_match.result_id, best_match.matched_name
                elif any(score_pair(other, lookup) >= 90 for other in neighbors):
                    yield *fields, None, None

    def alias_groups(self):
        results = filter(is_matched, self.lookups + self.table("result_store"))
        edges = {
            (key(result.input_name), key(result.matched_name)) for result in results
        }
        edges = [(src, dst) for src, dst in edges if src.split() and dst.split()]
        matched_keys = {dst for _, dst in edges}
        for name, component in families(
            {name for edge in edges for name in edge}, edges
        ).items():
            yield name, min(component), len(component), len(component & matched_keys)

    def stream_profile_details(self):
        captures = sorted(self.table("profile_pages"), key=recency)
        for url, history in group(captures, lambda capture: capture.url).items():
            profiles = [profile(capture.html) for capture in history]
            birth_dates = [None] + [dob for dob, _ in profiles if dob]
            contract_ends = ["?"] + [
                end for _, end in profiles if end not in (None, "?")
            ]
            yield url, birth_dates[-1], contract_ends[-1], len(history), history[
                -1
            ].fetched_at
