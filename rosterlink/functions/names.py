"""Name normalization for match keys, and name formats used in reports."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    size,
    transform,
    translate,
    upper,
    when,
)

from rosterlink.functions.text import (
    SPACE_CHAR_CLASS,
    ColumnOrName,
    as_column,
    strip,
    tokens,
)

# Shorter names match too many players to be looked up without manual review.
MIN_NAME_LENGTH = 7

# No code point at or above this decomposes canonically to an ASCII letter, digit or whitespace.
_FOLDABLE_CODE_POINT_LIMIT = 0x2200

_ALL_CAPS_PATTERN = r"^(?=.*\p{IsUppercase})[^\p{IsLowercase}\p{IsTitlecase}]*$"


def _build_folding_table() -> tuple[str, str]:
    """Map characters to their lowercase base forms, since Spark lacks NFD normalization."""
    folded = {}
    for character in map(chr, range(_FOLDABLE_CODE_POINT_LIMIT)):
        base = re.sub(
            r"[^A-Za-z0-9\s]", "", unicodedata.normalize("NFD", character)
        ).lower()
        if base and base != character:
            folded[character] = base
    return "".join(folded), "".join(folded.values())


_ACCENTED, _PLAIN = _build_folding_table()


def match_key(name: ColumnOrName) -> Column:
    """The form in which names are compared: "Jean-Luc N'Dalé" gives "jean luc ndale".

    Accents, case and punctuation go and hyphens become spaces. Letters without an ASCII base, such
    as ø or Cyrillic ones, vanish, so a key can be empty. Inner white space stays as it is.
    """
    folded = translate(name, _ACCENTED + "Æ", _PLAIN + "æ")
    expanded = replace(folded, lit("æ"), lit("ae"))
    cleaned = regexp_replace(expanded, f"[^a-z0-9{SPACE_CHAR_CLASS}-]+", "")
    return replace(strip(cleaned), lit("-"), lit(" "))


def is_too_short(name: ColumnOrName, min_length: int = MIN_NAME_LENGTH) -> Column:
    """Check whether the raw name, after trimming, is too short to search for."""
    return length(strip(name)) < min_length


def surname_first(name: ColumnOrName) -> Column:
    """Format a name as "FAMILY Given": "Jan van Oster" becomes "VAN OSTER Jan".

    The family name is the last token, or the last two if there are at least three. A single token
    keeps the trailing separator space. Returns null if there are no tokens.
    """
    words = tokens(name)
    num_tokens = size(words)
    num_given = (
        when(num_tokens > 2, num_tokens - 2).when(num_tokens == 2, 1).otherwise(0)
    )
    family_name = upper(array_join(F.slice(words, num_given + 1, 2), " "))
    given_names = array_join(F.slice(words, 1, num_given), " ")
    return concat(family_name, when(num_tokens > 0, " "), given_names)


def reversed_tokens(name: ColumnOrName) -> Column:
    """Reverse the token order, returning an empty string for a null or blank name."""
    return concat_ws(" ", reverse(tokens(name)))


def is_all_capitals(token: Column) -> Column:
    """Check whether the token has cased letters and all are uppercase, as in "J."."""
    return token.rlike(_ALL_CAPS_PATTERN)


def capitals_first(name: ColumnOrName) -> Column:
    """Move the first all-uppercase token to the front; a name without one is unchanged."""
    words = tokens(name)
    caps_index = array_position(transform(words, is_all_capitals), True).cast("int") - 1
    remainder = array_join(F.filter(words, lambda _, index: index != caps_index), " ")
    return when(
        caps_index >= 0, concat_ws(" ", get(words, caps_index), remainder)
    ).otherwise(as_column(name))
