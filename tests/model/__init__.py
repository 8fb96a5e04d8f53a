"""Brute-force Python reference implementations of all queries, sharing no code with the library."""

from tests.model.files import FileModel
from tests.model.lookups import LookupModel
from tests.model.reports import ReportModel


class Model(FileModel, LookupModel, ReportModel):
    """Provides one method per query name, returning the expected rows as tuples in column order."""
