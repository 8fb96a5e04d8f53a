"""Reference model for historical reports: consolidation, data quality checks and value history."""

from collections import Counter, namedtuple
from datetime import datetime, timezone
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np

from tests.model import rules
from tests.model.base import group, origin
from tests.model.catalog import CatalogModel
from tests.model.rules import key, read_date, standardize_date

Seen = namedtuple("Seen", "day received_at source_file row_index value nom born")
Day = namedtuple("Day", "player day nom value observations conflicting")


def combination(row):
    return row.nom, standardize_date(row.dob), row.run_date, row.valeur, row.nom2


def group_duplicates(rows):
    return group(sorted(rows, key=origin), combination)


class ReportModel(CatalogModel):
    @cached_property
    def reports(self):
        return self.table("report_rows")

    @cached_property
    def observations(self):
        rows = (
            Seen(day, row.received_at, *origin(row), value, row.nom, read_date(row.dob))
            for row in self.reports
            if (day := read_date(row.run_date))
            and (value := rules.number(row.valeur)) is not None
        )
        return sorted(obs for obs in rows if rules.words(obs.nom))

    @cached_property
    def players(self):
        return group(self.daily_player_values(), lambda daily: daily.player)

    def standardize_dates(self):
        for row in self.reports:
            yield *origin(row), read_date(row.dob, lenient=False), standardize_date(
                row.dob
            )

    def standardize_dates_lenient(self):
        for text, count in Counter(
            row.dob for row in self.reports if row.dob is not None
        ).items():
            parse_mode = "lenient" if read_date(text) else "unreadable"
            yield text, read_date(text), (
                "strict" if standardize_date(text) else parse_mode
            ), count

    def conflicting_birth_dates(self):
        valid_rows = (
            row for row in self.reports if rules.words(row.nom) and read_date(row.dob)
        )
        for name, rows in group(valid_rows, lambda row: key(row.nom)).items():
            dob_counts = Counter(read_date(row.dob) for row in rows)
            modal_dob = min(dob_counts, key=lambda dob: (-dob_counts[dob], dob))
            for dob, count in dob_counts.items() if len(dob_counts) > 1 else ():
                is_swapped = (dob.year, dob.day, dob.month) == (
                    modal_dob.year,
                    modal_dob.month,
                    modal_dob.day,
                )
                yield name, dob, count, dob == modal_dob, is_swapped and dob != modal_dob

    def consolidate_report_rows(self):
        groups = group_duplicates(self.reports)
        return [
            (*dedup_key, *origin(rows[0]), len(rows))
            for dedup_key, rows in groups.items()
        ]

    def consolidate_report_rows_lenient(self):
        normalized_rows = (
            row._replace(dob=str(read_date(row.dob))) for row in self.reports
        )
        groups = group_duplicates(normalized_rows)
        return [
            (*dedup_key, *origin(rows[0]), len(rows))
            for dedup_key, rows in groups.items()
        ]

    def consolidate_incremental(self):
        cutoff = datetime(2024, 12, 1, tzinfo=timezone.utc)
        for dedup_key, rows in group_duplicates(self.reports).items():
            batch, row_key = min(
                (1 + (row.received_at >= cutoff), origin(row)) for row in rows
            )
            yield *dedup_key, *row_key, batch

    def enrich_and_consolidate(self):
        is_new_by_key = {}
        for row in self.table("rosters"):
            name, _, dob, run_date, value, sort_name, *_ = self.catalog_fields(row.nom)
            text = (
                None if value is None else np.format_float_positional(value, trim="-")
            )
            is_new_by_key[
                name or None, standardize_date(dob), run_date, text, sort_name or None
            ] = True
        is_new_by_key.update(dict.fromkeys(map(combination, self.reports), False))
        return [(*dedup_key, is_new) for dedup_key, is_new in is_new_by_key.items()]

    def report_quality(self):
        retained_counts = Counter(
            rows[0].source_file for rows in group_duplicates(self.reports).values()
        )
        for file, rows in group(self.reports, lambda row: row.source_file).items():
            num_flagged = sum(row.controle == rules.NEEDS_REVIEW for row in rows)
            num_bad_dates = sum(
                not standardize_date(row.dob) for row in rows if (row.dob or "").strip()
            )
            num_bad_values = sum(
                rules.number(row.valeur) is None for row in rows if row.valeur
            )
            yield file, len(
                rows
            ), num_flagged, num_bad_dates, num_bad_values, retained_counts[file], len(
                rows
            ) - retained_counts[
                file
            ]

    def review_queue(self):
        flagged = (row for row in self.reports if row.controle == rules.NEEDS_REVIEW)
        for name, rows in group(flagged, lambda row: row.nom).items():
            first_received_at = min(row.received_at for row in rows)
            for row in rows:
                yield *origin(row), name, row.run_date, len(rows), first_received_at

    def repair_review_rows(self):
        flagged = [row for row in self.reports if row.controle == rules.NEEDS_REVIEW]
        decisions = self.apply_review_decisions({row.nom for row in flagged} - {None})
        matches = {name: match for name, *match in decisions} | {
            None: (None, "unmatched")
        }
        players = {
            e[0]: (e.player_name, e.birth_date) for e in self.table("player_catalog")
        }
        for row in flagged:
            name, dob = players.get(matches[row.nom][0], (None, None))
            history = self.players.get(f"{key(name)}|{read_date(dob) or ''}", [])
            run_date = read_date(row.run_date)
            prior_values = [
                (daily[1], daily[3])
                for daily in history
                if run_date and daily[1] <= run_date
            ]
            as_of_fields = max(prior_values, default=(None, None))
            yield *origin(row), row.nom, *matches[
                row.nom
            ], name, dob, *as_of_fields, bool(prior_values)

    def column_width_profile(self):
        for index, header in enumerate(
            "NOM DOB DATE VALEUR NOM2 FIN-CONTRAT CONTROLE".split(), 2
        ):
            max_length = max(
                map(len, [header] + [row[index] or "" for row in self.reports])
            )
            yield header, max_length, max_length + 2, min(max_length + 2, 50)

    def export_report_csv(self):
        for row in self.reports:
            yield *origin(row), *(text or "" for text in (row.nom, None, *row[3:9]))

    def export_report_workbooks(self):
        """Yield a summary per workbook. The last column only flags whether there is a path."""
        for file, rows in group(self.reports, lambda row: row.source_file).items():
            num_flagged = sum(row.controle == rules.NEEDS_REVIEW for row in rows)
            yield file, len(rows), num_flagged, max(
                3, *(len(row.nom or "") for row in rows)
            ) + 2, True

    def daily_player_values(self):
        groups = group(
            self.observations, lambda obs: (f"{key(obs.nom)}|{obs.born or ''}", obs.day)
        )
        for group_key, rows in groups.items():
            values = {obs.value for obs in rows}
            yield Day(
                *group_key, rows[-1].nom, rows[-1].value, len(rows), len(values) > 1
            )

    def latest_player_values(self):
        for player, history in self.players.items():
            peak = max(history, key=lambda daily: daily.value)
            latest = history[-1]
            peak_fields = (peak.value, peak.day) if peak.value > 0 else (None, None)
            yield player, latest.nom, latest.value, history[0].day, latest.day, len(
                history
            ), *peak_fields

    def value_history(self):
        for player, history in self.players.items():
            periods = [
                list(period)
                for _, period in groupby(history, lambda daily: daily.value)
            ]
            for prev_period, period, next_period in zip(
                [None] + periods, periods, periods[1:] + [None]
            ):
                valid_to = next_period and next_period[0].day
                prev_value = prev_period and prev_period[0].value
                yield player, period[0].day, valid_to, period[0].value, prev_value, len(
                    period
                )

    def stream_value_history(self):
        return [period[:4] for period in self.value_history()]

    def top_value_movers(self):
        moves = []
        for player, history in self.players.items():
            closing_values = {
                daily.day.replace(day=1): daily.value
                for daily in history
                if daily.value > 0
            }
            for (prev_month, old), (month, new) in pairwise(closing_values.items()):
                if (month - prev_month).days <= 31 and (change := round(new - old, 6)):
                    moves.append(
                        (
                            month,
                            "up" if change > 0 else "down",
                            player,
                            old,
                            new,
                            change,
                        )
                    )
        moves.sort(key=lambda move: (-abs(move[5]), move[2]))
        for group_key, ranked in group(moves, lambda move: move[:2]).items():
            for rank, move in enumerate(ranked[:10], 1):
                yield *group_key, rank, *move[2:]

    def roster_values_as_of(self):
        latest_first = group(reversed(self.observations), lambda obs: key(obs.nom))
        for row in self.table("rosters"):
            history = latest_first.get(key(row.nom), [])
            prior_values = (
                (obs.day, obs.value)
                for obs in history
                if obs.received_at <= row.received_at
            )
            yield *origin(row), *next(prior_values, (None, None))
