"""Load tables as lists of rows and provide shared helpers for the reference model."""

from collections import Counter, defaultdict, namedtuple
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.model import rules


def group(rows, key_func):
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return dict(groups)


def origin(row):
    return row.source_file, row.row_index


def families(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def matched_fields(name, birth_date, value, contract_end, day="08/01/2025"):
    reversed_name = rules.backwards(name)
    surname_first = rules.surname_first(name)
    return (
        name,
        reversed_name,
        birth_date or "",
        day,
        value,
        surname_first,
        contract_end or "",
        None,
    )


def review_fields(name, day="08/01/2025"):
    return name, "", "", day, None, "", "", rules.NEEDS_REVIEW


class Tables:
    def __init__(self, folder):
        self.folder = folder

    @cache
    def table(self, name):
        arrow_table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple("Row", arrow_table.column_names)
        return [row_type(**values) for values in arrow_table.to_pylist()]

    @cached_property
    def names(self):
        return Counter(row.nom for row in self.table("rosters") if row.nom is not None)

    @cached_property
    def searched(self):
        return [
            name
            for name in self.names
            if not rules.is_short_name(name) and rules.words(name)
        ]
