"""Parsing of manually entered dates, date formatting and UTC calendar arithmetic.

Text is rewritten to year-month-day and cast, so that results depend neither on the session's time
zone nor on its locale or parser policy.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    dayofmonth,
    element_at,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    str_to_map,
    timestamp_micros,
    translate,
    try_element_at,
    unix_micros,
    year,
)

from rosterlink.functions.text import SPACE_CHAR_CLASS, ColumnOrName

# Month names in calendar order: French, French as the site abbreviates them, and English.
FRENCH_MONTHS = (
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
).split()
FRENCH_SHORT_MONTHS = (
    "janv. févr. mars avr. mai juin juil. août sept. oct. nov. déc.".split()
)
ENGLISH_SHORT_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR

_DAY_PATTERN = _MONTH = r"(\d\d?)"
_YEAR_PATTERN = r"((?!0000)\d{4})"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_MONTH_LETTERS = "".join(sorted(set("".join(FRENCH_MONTHS + ENGLISH_SHORT_MONTHS))))


def _reorder_date_fields(text: ColumnOrName, pattern: str, replacement: str) -> Column:
    """Reorder the date fields captured by `pattern`; non-matching text leaves only the separators."""
    return regexp_replace(
        text,
        rf"(?s)^(?:[{SPACE_CHAR_CLASS}]*+{pattern}[{SPACE_CHAR_CLASS}]*+|.*)\z",
        replacement,
    )


def _parse_numeric_date(text: ColumnOrName, pattern: str, replacement: str) -> Column:
    return _reorder_date_fields(text, pattern, replacement).try_cast("date")


def _parse_named_month_date(text: ColumnOrName, lenient: bool) -> Column:
    # Each lookup key includes its separators, so the lookup validates those as well.
    formats = [(" ", FRENCH_MONTHS), ("-", ENGLISH_SHORT_MONTHS)]
    if lenient:
        formats.append((" ", FRENCH_SHORT_MONTHS))
    month_numbers = {
        f"{separator}{month}{separator}": number
        for separator, months in formats
        for number, month in enumerate(months, start=1)
    }
    lookup = str_to_map(
        lit(",".join(f"{key}:{value}" for key, value in month_numbers.items()))
    )
    month_key = translate(
        regexp_extract(text, r"\d(\D++)\d", 1), _MONTH_LETTERS.upper(), _MONTH_LETTERS
    )
    date_template = _reorder_date_fields(
        text, rf"{_DAY_PATTERN}\D++{_YEAR_PATTERN}", "$2-#-$1"
    )
    return replace(date_template, lit("#"), try_element_at(lookup, month_key)).try_cast(
        "date"
    )


def parse_date(text: ColumnOrName, lenient: bool = False) -> Column:
    """Parse the entire string as a date, returning null if it is not a valid date.

    Accepts "25 août 1996", "25-Aug-1996", D/M/Y, D-M-Y, D.M.Y, "D M Y", Y-M-D, Y/M/D and, only where
    day-first is invalid, M/D/Y. Years must have four digits. With `lenient`, also accepts abbreviated
    French months ("20 déc. 1998") and spreadsheet date cells ("1996-08-25 00:00:00").
    """
    parse_attempts = [
        _parse_numeric_date(
            text, rf"{_DAY_PATTERN}([/.-]){_MONTH}\2{_YEAR_PATTERN}", "$4-$3-$1"
        ),
        _parse_named_month_date(text, lenient),
        _parse_numeric_date(
            text, rf"{_YEAR_PATTERN}([/-]){_MONTH}\2{_DAY_PATTERN}", "$1-$3-$4"
        ),
        _parse_numeric_date(
            text, rf"{_MONTH}/{_DAY_PATTERN}/{_YEAR_PATTERN}", "$3-$1-$2"
        ),
        _parse_numeric_date(
            text,
            rf"{_DAY_PATTERN}[{SPACE_CHAR_CLASS}]++{_MONTH}[{SPACE_CHAR_CLASS}]++{_YEAR_PATTERN}",
            "$3-$2-$1",
        ),
    ]
    if lenient:
        parse_attempts.append(
            _parse_numeric_date(
                text, rf"{_YEAR_PATTERN}-(\d\d)-(\d\d) {_TIME_PATTERN}", "$1-$2-$3"
            )
        )
    return coalesce(*parse_attempts)


def format_french_date(date: ColumnOrName) -> Column:
    """Format a date as "25 août 1996", padding the year to four digits so it can be parsed again."""
    months = split(lit(",".join(f" {month} " for month in FRENCH_MONTHS)), ",")
    return concat(
        dayofmonth(date).cast("string"),
        element_at(months, F.month(date)),
        lpad(year(date).cast("string"), 4, "0"),
    )


def format_report_date(date: ColumnOrName) -> Column:
    """Format a date as dd/MM/yyyy for reports, e.g. "08/01/2025"."""
    return date_format(date, "dd/MM/yyyy")


def completed_years(born: ColumnOrName, on: ColumnOrName) -> Column:
    """Return the age in whole years as of `on`. A 29 February birthday is 1 March in non-leap years."""

    def encode_month_day(date: ColumnOrName) -> Column:
        return F.month(date) * 100 + dayofmonth(date)

    return (
        year(on)
        - year(born)
        - (encode_month_day(on) < encode_month_day(born)).cast("int")
    )


def _floor_micros(instant: ColumnOrName, unit_micros: int) -> Column:
    micros = unix_micros(instant)
    return micros - pmod(micros, lit(unit_micros))


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = _floor_micros(instant, _MICROS_PER_DAY) / _MICROS_PER_DAY
    return date_from_unix_date(epoch_days.cast("int"))


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(instant, _MICROS_PER_HOUR))


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating a naive datetime as already in UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)
