"""Tests for parsing and formatting dates, amounts and URLs."""

from datetime import date, datetime, timedelta, timezone
from itertools import product
from urllib.parse import quote

from hypothesis import given
from hypothesis import strategies as st

from rosterlink.functions import amounts, dates
from rosterlink.functions.urls import Site, percent_encode
from tests.builders import evaluate
from tests.model import rules
from tests.support import batches_of


def assert_evaluates_to(spark, function, expected: dict):
    assert dict(zip(expected, evaluate(spark, function, list(expected)))) == expected


def standardized(text):
    return dates.format_french_date(dates.parse_date(text))


def test_parses_all_nine_date_formats(spark):
    texts = (
        "25 AOÛT 1996,25-aug-1996,25/08/1996,1996-08-25,25-08-1996,08/25/1996,1996/8/25"
    )
    expected = dict.fromkeys(
        [*texts.split(","), "25  8 1996", "\xa025.08.1996\n"], "25 août 1996"
    )
    expected["01/02/1996"] = "1 février 1996"
    invalid_dates = "25 aout 1996,25  août 1996,25-mai-1996,31/02/2020,1/2/96,20 déc. 1998,1996.8.25,"
    expected |= dict.fromkeys(
        [*invalid_dates.split(","), "1996-08-25 00:00:00", "1996", None]
    )
    assert_evaluates_to(spark, standardized, expected)


def test_date_parsing_matches_reference_for_all_field_combinations(spark):
    fields = [
        "0",
        "1",
        "02",
        "13",
        "29",
        "31",
        "001",
        "1900",
        "2000",
        "0000",
        "Feb",
        "mai",
        "DÉC.",
    ]
    separators = [
        ("/", "/"),
        ("-", "-"),
        (".", "."),
        (" ", " "),
        (" \t", " "),
        ("/", "-"),
    ]
    texts = [
        f"{a}{first_sep}{b}{second_sep}{c}{time_suffix}"
        for a, b, c in product(fields, repeat=3)
        for first_sep, second_sep in separators
        for time_suffix in ["", *([" 23:59:59", " 24:00:00"] if len(a) == 4 else [])]
    ]
    for lenient in (False, True):
        actual = evaluate(spark, lambda text: dates.parse_date(text, lenient), texts)
        assert actual == [rules.read_date(text, lenient) for text in texts]


def test_french_dates_round_trip(spark):
    days = [date.min + timedelta(offset) for offset in range(0, 3_652_059, 997)] + [
        date(1582, 10, 9)
    ]
    assert (
        evaluate(
            spark, lambda day: dates.parse_date(dates.format_french_date(day)), days
        )
        == days
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    days = [date(2021, 2, 28), date(2021, 3, 1), date(2024, 2, 29)]
    assert evaluate(spark, dates.completed_years, [date(2000, 2, 29)] * 3, days) == [
        20,
        21,
        24,
    ]


def test_utc_truncation_ignores_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, timezone.utc)
        for year in (1969, 2024)
    ]
    assert evaluate(spark, dates.utc_day, timestamps) == [
        ts.date() for ts in timestamps
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert evaluate(spark, dates.utc_hour, timestamps) == hours


def test_parses_amounts_in_millions(spark):
    expected = {
        "12,50\xa0mio. €": 12.5,
        "750K": 0.75,
        "1.5 mio.": 5,
        "1.200 K": 0.2,
        "1,2,5 K": 0.0025,
    }
    expected |= dict.fromkeys(["-", "", "750 k", "1,2 mrd. €", "3 mio", "٣ K", None], 0)
    assert_evaluates_to(spark, amounts.amount_in_millions, expected)


@given(
    batches_of(st.lists(st.sampled_from(["1", "50", ",", ".", " ", "K", "mio.", "-"])))
)
def test_amount_parsing_matches_reference(spark, token_lists):
    texts = ["".join(tokens) for tokens in token_lists]
    assert evaluate(spark, amounts.amount_in_millions, texts) == list(
        map(rules.amount, texts)
    )
    assert evaluate(spark, amounts.plain_number, texts) == list(
        map(rules.number, texts)
    )


def test_formats_numbers_as_shortest_plain_decimals(spark):
    expected = {
        12.5: "12.5",
        -1.0: "-1",
        0.0: "0",
        100.0: "100",
        8.5e-5: "0.000085",
        1e9: "1000000000",
    }
    assert_evaluates_to(
        spark, amounts.plain_decimal, expected | {0.1 + 0.2: "0.30000000000000004"}
    )


@given(batches_of(st.text(st.characters(max_codepoint=0x2FF) | st.just("😀"))))
def test_percent_encoding(spark, texts):
    texts = [*texts, "a b/c*~+%2F"]
    assert evaluate(spark, percent_encode, texts) == list(map(quote, texts))


def test_resolves_urls_against_site_root(spark):
    root = "https://site.example"
    relative_urls = [
        "a/1",
        "/a/1",
        "./a/1",
        "../../a/1",
        "/fr/../a/1",
        "/a/./b/c/../../1",
        "https:a/1",
    ]
    expected = dict.fromkeys(relative_urls, f"{root}/a/1") | dict.fromkeys(
        [None, ""], root
    )
    expected |= {
        "..": f"{root}/",
        "a/b/..?x=/../#y": f"{root}/a/?x=/../#y",
        "a//b/.../É %2e": f"{root}/a//b/.../É %2e",
        "?page=2": f"{root}?page=2",
        "//other.example/./a": "https://other.example/./a",
        "HTTP://other.example/../a": "HTTP://other.example/../a",
        "mailto:someone@site.example": "mailto:someone@site.example",
    }
    assert_evaluates_to(spark, Site(root, "/search?q=").resolve, expected)
