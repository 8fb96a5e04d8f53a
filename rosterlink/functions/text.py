"""Whitespace handling and tokenization.

Names entered in spreadsheets contain tabs, line breaks and non-breaking spaces, which Spark's
`trim` and `\\s` do not fully cover. The whole library splits and strips on the set defined here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, lit, regexp_extract_all

ColumnOrName = Column | str

WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# The same characters, for use inside a regex character class.
SPACE_CHAR_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def tokens(text: ColumnOrName) -> Column:
    """Split text into tokens on runs of whitespace; null for null input."""
    return regexp_extract_all(text, lit(f"[^{SPACE_CHAR_CLASS}]+"), 0)


def has_token(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character; null for null input."""
    return as_column(text).rlike(f"[^{SPACE_CHAR_CLASS}]")


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))
