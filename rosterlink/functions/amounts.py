"""Parse and format market values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_extract,
    replace,
    when,
)

from rosterlink.functions.text import SPACE_CHAR_CLASS, ColumnOrName
from rosterlink.schemas import UNKNOWN_VALUE

# The site's amount format: digits, an optional decimal comma, and a millions or thousands suffix.
_AMOUNT_PATTERN = rf"(?<!\d)(\d++(?:,\d++)?)[{SPACE_CHAR_CLASS}]*+(mio\.|K)"
_PLAIN_NUMBER_PATTERN = r"^-?\d++(?:\.\d++)?\z"
# Enough optional decimal places for any double.
_PLAIN_FORMAT = "0." + "#" * 340


def amount_in_millions(text: ColumnOrName) -> Column:
    """Parse the first amount in the text into millions, returning 0 if there is none.

    For example, "12,50 mio. €" gives 12.5 and "750 K €" gives 0.75. Signs, decimal points
    and other units are not supported, so "1.5 mio." parses as 5.
    """
    digits = replace(regexp_extract(text, _AMOUNT_PATTERN, 1), lit(","), lit("."))
    divisor = when(regexp_extract(text, _AMOUNT_PATTERN, 2) == "K", 1000.0).otherwise(
        1.0
    )
    return coalesce(digits.try_cast("double") / divisor, lit(UNKNOWN_VALUE))


def plain_number(text: ColumnOrName) -> Column:
    """Parse a decimal like "12.5" or "-1"; return null otherwise, including for "NaN" and "12,5"."""
    return regexp_extract(text, _PLAIN_NUMBER_PATTERN, 0).try_cast("double")


def plain_decimal(number: ColumnOrName) -> Column:
    """Format a number in its shortest form, with no exponent or trailing ".0", as in a spreadsheet."""
    return call_function("format_number", number, lit(_PLAIN_FORMAT))
