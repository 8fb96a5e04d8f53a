"""Reference implementations of the name normalization and catalog matching queries."""

import math
import statistics
from collections import Counter, namedtuple
from datetime import date
from functools import cache, cached_property
from itertools import combinations

from tests.model import rules
from tests.model.base import (
    Tables,
    families,
    group,
    matched_fields,
    origin,
    review_fields,
)
from tests.model.rules import key, read_date, words

Candidate = namedtuple("Candidate", "entry id score value homonyms")


def get_market_value(entry):
    return rules.status_and_value(entry)[1]


def rank(candidate):
    return -candidate.score, -candidate.value, candidate.id


class CatalogModel(Tables):
    @cached_property
    def entries(self):
        return [
            entry for entry in self.table("player_catalog") if words(entry.player_name)
        ]

    @cached_property
    def homonyms(self):
        return group(sorted(self.entries), lambda entry: key(entry.player_name))

    @cached_property
    def holders(self):
        postings = [
            (token, entry)
            for entry in self.entries
            for token in words(entry.player_name)
        ]
        return group(postings, lambda posting: posting[0])

    @cache
    def all_candidates(self, name):
        if name is None or rules.is_short_name(name):
            return []
        block_entries = {
            entry for token in words(name) for _, entry in self.holders.get(token, [])
        }
        candidates = [
            Candidate(
                entry,
                entry.candidate_id,
                rules.score(name, entry.player_name),
                get_market_value(entry),
                self.homonyms[key(entry.player_name)],
            )
            for entry in block_entries
        ]
        return sorted(candidates, key=rank)

    @cache
    def candidates(self, name):
        return [c for c in self.all_candidates(name) if c.entry == c.homonyms[0]]

    def winner(self, name):
        return next((c for c in self.candidates(name) if c.score >= 90), None)

    def catalog_fields(self, name, day="08/01/2025"):
        if not (match := self.winner(name)):
            return review_fields(name, day)
        contract_end = (
            "?"
            if match.entry.contract_end in (None, "", "-")
            else match.entry.contract_end
        )
        contract_end = "fin de carriere" if match.value == -1 else contract_end
        return matched_fields(
            match.entry.player_name,
            match.entry.birth_date,
            match.value,
            contract_end,
            day,
        )

    def normalize_names(self):
        return [
            (name, key(name), rules.is_short_name(name), count)
            for name, count in self.names.items()
        ]

    def name_order_forms(self):
        formatters = (rules.surname_first, rules.backwards, rules.capitals_first)
        return [
            (*origin(r), r.nom, *(formatter(r.nom) for formatter in formatters))
            for r in self.table("rosters")
        ]

    def append_reordered_names(self):
        return [
            (*row[:3], rules.surname_first(row.nom), *row[3:])
            for row in self.table("rosters")
        ]

    def expand_variants(self):
        for name in self.names:
            for index, variant in enumerate(rules.variants(name)):
                yield name, index, variant, len(name.split()) > 6

    def cluster_name_spellings(self):
        blocks = group(
            ((token, n) for n in self.searched for token in words(n)),
            lambda posting: posting[0],
        )
        pairs = (pair for block in blocks.values() for pair in combinations(block, 2))
        edges = [
            (a, b) for (_, a), (_, b) in pairs if rules.sort_score(key(a), key(b)) >= 90
        ]
        for name, cluster in families(self.searched, edges).items():
            canonical_name = min(
                cluster, key=lambda spelling: (-self.names[spelling], spelling)
            )
            yield name, canonical_name, len(cluster), sum(
                self.names[spelling] for spelling in cluster
            )

    def parse_market_values(self):
        for entry in self.table("player_catalog"):
            yield entry.candidate_id, rules.amount(
                entry.value_text
            ), *rules.status_and_value(entry)

    def catalog_homonyms(self):
        for name, (primary, *shadowed) in self.homonyms.items():
            for entry in shadowed:
                birth_dates = read_date(entry.birth_date), read_date(primary.birth_date)
                same_birth_date = (
                    None if None in birth_dates else birth_dates[0] == birth_dates[1]
                )
                has_higher_value = get_market_value(entry) > get_market_value(primary)
                yield entry.candidate_id, name, primary.candidate_id, len(
                    shadowed
                ) + 1, has_higher_value, same_birth_date

    def token_block_sizes(self):
        token_counts = Counter(token for name in self.searched for token in words(name))
        block_sizes = [
            (token, token_counts[token], len(postings))
            for token, postings in self.holders.items()
        ]
        total_pairs = sum(a * b for _, a, b in block_sizes)
        return [
            (token, a, b, a * b, a * b / total_pairs)
            for token, a, b in block_sizes
            if a
        ]

    def candidates_from_catalog(self):
        for name in self.searched:
            for candidate in self.candidates(name):
                shared_tokens = words(name) & words(candidate.entry.player_name)
                yield name, candidate.id, len(shared_tokens), len(
                    candidate.homonyms
                ) - 1, candidate.score

    def match_names_to_catalog(self):
        for name in self.searched:
            if match := self.winner(name):
                tie_count = sum(c.score == match.score for c in self.candidates(name))
                is_ambiguous = tie_count > 1 or len(match.homonyms) > 1
                yield name, match.id, match.entry.player_name, match.score, match.value, tie_count, is_ambiguous

    def match_with_club(self):
        for row in self.table("rosters"):
            matches = [
                (c.id, c.score, key(row.club) == key(c.entry.club) != "")
                for c in self.all_candidates(row.nom)
                if c.score >= 90
            ]
            yield *origin(row), *max(
                matches, key=lambda match: match[2], default=(None,) * 3
            )

    def roster_club_mismatches(self):
        for row, (*_, alternative_id, _, same_club) in zip(
            self.table("rosters"), self.match_with_club()
        ):
            match = self.winner(row.nom)
            if match and len({key(row.club), key(match.entry.club)} - {""}) == 2:
                match_details = (
                    match.id,
                    match.entry.player_name,
                    match.entry.club,
                    match.score,
                )
                cause = (
                    (alternative_id, "wrong_match")
                    if same_club
                    else (None, "possible_transfer")
                )
                yield *origin(row), row.nom, row.club, *match_details, *cause

    def assign_one_to_one(self):
        for file, rows in group(
            self.table("rosters"), lambda row: row.source_file
        ).items():
            names = {row.nom for row in rows} - {None}
            pairs = [
                (*rank(c), name) for name in names for c in self.all_candidates(name)
            ]
            assignments, assigned_ids = {}, set()
            for negated_score, _, candidate_id, name in sorted(pairs):
                if (
                    -negated_score >= 90
                    and name not in assignments
                    and candidate_id not in assigned_ids
                ):
                    assignments[name] = candidate_id, -negated_score
                    assigned_ids.add(candidate_id)
            for name in names:
                yield file, name, *assignments.get(name, (None, None))

    def review_suggestions(self):
        for name in self.searched:
            for position, candidate in enumerate(
                [] if self.winner(name) else self.candidates(name)[:3], 1
            ):
                yield name, position, candidate.id, candidate.entry.player_name, candidate.score, self.names[
                    name
                ]

    def apply_review_decisions(self, names=None):
        catalog_ids = {entry.candidate_id for entry in self.table("player_catalog")}
        sorted_reviews = sorted(
            self.table("reviewed_pairs"), key=lambda r: (r.reviewed_at, r.review_id)
        )
        valid_reviews = [
            row
            for row in sorted_reviews
            if row.is_match is not None and row.candidate_id in catalog_ids
        ]
        reviews_by_name = group(valid_reviews, lambda row: row.input_name)
        for name in self.names if names is None else names:
            latest_by_id = {
                row.candidate_id: row for row in reviews_by_name.get(name, [])
            }
            latest_reviews = [
                row
                for row in reviews_by_name.get(name, [])
                if latest_by_id[row.candidate_id] is row
            ]
            confirmed_ids = [row.candidate_id for row in latest_reviews if row.is_match]
            if confirmed_ids:
                yield name, confirmed_ids[-1], "confirmed"
            elif not (match := self.winner(name)):
                yield name, None, "unmatched"
            elif match.id in latest_by_id:
                yield name, None, "rejected"
            else:
                yield name, match.id, "automatic"

    @cached_property
    def loosely_similar(self):
        pairs = (
            (name_key, entry, rules.sort_score(name_key, key(entry.player_name)))
            for name_key in set(map(key, self.searched))
            for entry in self.entries
        )
        return [
            (
                name_key,
                entry.candidate_id,
                score,
                bool(words(name_key) & words(entry.player_name)),
            )
            for name_key, entry, score in pairs
            if score >= 85
        ]

    def similar_name_pairs(self):
        return [pair for pair in self.loosely_similar if pair[2] >= 90]

    def link_reports_to_catalog(self):
        entries_by_birth_date = group(
            self.entries, lambda entry: read_date(entry.birth_date)
        )
        row_counts = Counter(
            (row.nom, read_date(row.dob)) for row in self.table("report_rows")
        )
        for (name, birth_date), count in row_counts.items():
            if name is not None and birth_date:
                candidates = [
                    Candidate(
                        e,
                        e.candidate_id,
                        rules.score(name, e.player_name),
                        get_market_value(e),
                        (),
                    )
                    for e in entries_by_birth_date.get(birth_date, [])
                ]
                matches = [
                    (c.id, c.score)
                    for c in sorted(candidates, key=rank)
                    if c.score >= 90
                ]
                yield name, birth_date, count, *(
                    matches[0] if matches else (None, None)
                )

    def score_name_pairs(self):
        for row in self.table("reviewed_pairs"):
            yield row.review_id, *rules.similarity_scores(
                row.input_name, row.candidate_name
            )

    def threshold_sweep(self):
        labeled_scores = [
            (rules.similarity_scores(row.input_name, row.candidate_name), row.is_match)
            for row in self.table("reviewed_pairs")
            if None not in (row.is_match, row.input_name, row.candidate_name)
        ]
        for index, scorer in enumerate(
            ("sort_score", "partial_score", "set_score", "score")
        ):
            for threshold in range(50, 101):
                confusion = Counter(
                    (scores[index] >= threshold, is_match)
                    for scores, is_match in labeled_scores
                )
                tp, fp, fn = (
                    confusion[True, True],
                    confusion[True, False],
                    confusion[False, True],
                )
                precision_recall = (
                    tp / (tp + errors) if tp + errors else None for errors in (fp, fn)
                )
                yield scorer, threshold, tp, fp, fn, *precision_recall

    def roster_valuation(self):
        for file, rows in group(
            self.table("rosters"), lambda row: row.source_file
        ).items():
            matches = [match for row in rows if (match := self.winner(row.nom))]
            values = list({match.id: match.value for match in matches}.values())
            known_values = [value for value in values if value > 0]
            counts = (
                len(rows),
                len(matches),
                len(values),
                values.count(-1),
                len(known_values),
            )
            yield file, *counts, math.fsum(known_values), (
                statistics.median(known_values) if known_values else None
            )

    def repeated_players(self):
        def get_player_key(row):
            if match := self.winner(row.nom):
                return row.source_file, *match.entry[:2]
            return (
                row.source_file,
                None,
                " ".join(sorted(key(row.nom).split())) or row.nom,
            )

        named_rows = (row for row in self.table("rosters") if (row.nom or "").split())
        for (file, candidate_id, name), rows in group(
            named_rows, get_player_key
        ).items():
            if len(rows) > 1:
                row_indices = [row.row_index for row in rows]
                spellings = {row.nom for row in rows}
                name = min(spellings) if candidate_id is None else name
                yield file, candidate_id, name, len(rows), len(spellings), min(
                    row_indices
                ), max(row_indices)

    def expiring_contracts(self):
        today = rules.NOW.date()
        matched_rows = (row for row in self.table("rosters") if self.winner(row.nom))
        for entry, rows in group(
            matched_rows, lambda row: self.winner(row.nom).entry
        ).items():
            contract_end = read_date(entry.contract_end)
            birth_date = read_date(entry.birth_date)
            if (
                get_market_value(entry) != -1
                and contract_end
                and today <= contract_end <= date(2025, 7, 8)
            ):
                age = birth_date and rules.age(birth_date, today)
                files = {row.source_file for row in rows}
                yield *entry[:2], contract_end, (
                    contract_end - today
                ).days, age, get_market_value(entry), len(files)

    def estimate_match_weights(self):
        def is_non_null_match(a, b):
            return a is not None and a == b

        distinct_rows = {
            (row.nom, row.club, row.poste) for row in self.table("rosters")
        }
        pattern_counts = Counter(
            (
                c.score >= 90,
                is_non_null_match(club, c.entry.club),
                is_non_null_match(position, c.entry.poste),
            )
            for name, club, position in distinct_rows
            for c in self.candidates(name)
        )
        if not pattern_counts:
            return []
        priors, agreement_probs = [0.1, 0.9], [[0.9] * 3, [0.1] * 3]
        for _ in range(20):
            class_totals, agreement_totals = [0.0, 0.0], [[0.0] * 3, [0.0] * 3]
            for pattern, count in pattern_counts.items():
                joint_probs = [
                    prior
                    * math.prod(
                        p if agrees else 1 - p for p, agrees in zip(probs, pattern)
                    )
                    for prior, probs in zip(priors, agreement_probs)
                ]
                for label in (0, 1):
                    weight = count * joint_probs[label] / sum(joint_probs)
                    class_totals[label] += weight
                    agreement_totals[label] = [
                        a + weight * b for a, b in zip(agreement_totals[label], pattern)
                    ]
            priors = [total / sum(class_totals) for total in class_totals]
            agreement_probs = [
                [a / class_totals[label] for a in agreement_totals[label]]
                for label in (0, 1)
            ]
        return zip(("name", "club", "poste"), *agreement_probs, [priors[0]] * 3)

    def enrich_roster_from_catalog(self):
        return [
            (*origin(row), *self.catalog_fields(row.nom))
            for row in self.table("rosters")
        ]

    def stream_enrich_roster(self):
        for row in self.table("rosters"):
            yield *origin(row), *self.catalog_fields(
                row.nom, f"{row.received_at:%d/%m/%Y}"
            )
