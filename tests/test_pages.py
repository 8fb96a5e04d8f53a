"""Tests for HTML parsing with browser-style error recovery, using synthetic malformed markup."""

import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlink.functions import markup
from rosterlink.functions.pages import profile_fields, search_rows
from tests.builders import evaluate, profile_page

LINK = '<a title="Luc" href="/p/2">L.</a>'
CELL = f'<td class="hauptlink">{LINK}'
TABLE_START = '<table class="items"><tr><th>Nom'
LUC_ROW = (1, "Luc", "/p/2", "L.", None)

SEARCH_PAGES = {
    f'{TABLE_START}<tr>{CELL}<td class="x hauptlink rechts"> <b>9</b> K&nbsp;': [
        (*LUC_ROW[:4], "9K")
    ],
    f"{TABLE_START}<tr><td><table><tr>{CELL}<tr><td>Club</table></td></tr>": [
        (1, "Luc", "/p/2", "L.Club", None),
        (2, *LUC_ROW[1:]),
    ],
    f"{TABLE_START}<tr><td><table><tr>{CELL}</td>égaré<b>!": [
        (*LUC_ROW[:3], "égaré!L.", None),
        (2, *LUC_ROW[1:]),
    ],
    f"{TABLE_START}</tr>{CELL}": [LUC_ROW],
    f"{TABLE_START}<tbody>{CELL}</div></span></p><!-- x --> y": [
        (*LUC_ROW[:3], "L.y", None)
    ],
    f"{TABLE_START}<tr>{CELL}a </i> b < c": [(*LUC_ROW[:3], "L.a  b < c", None)],
    f'{TABLE_START}<tr>{CELL}<tr><td class="hauptlink"><a title="Coupé" href="/p': [
        LUC_ROW
    ],
    f"{TABLE_START}<tr>{CELL}</table>{TABLE_START}<tr>{CELL}": [LUC_ROW],
    f"{TABLE_START}</th></tr>{TABLE_START}<tr>{CELL}": [],
    f"<script>'{TABLE_START}<tr>{CELL}'</script><!--{TABLE_START}--><textarea>{TABLE_START}</textarea>": [],
    f"<template>{TABLE_START}</template><title>{TABLE_START}</title>{TABLE_START}<tr>{CELL}": [
        LUC_ROW
    ],
    f'<table class="items-pub"><tr><tr>{CELL}': [],
    f'<table class="items"><tr>{CELL}': [],
    f'{TABLE_START}<tr><td class="hauptlink"><a title="">x</a>{LINK}': [],
    f"{TABLE_START}<TR><TD CLASS=hauptlink><A href=#>+</A><A TITLE='a>b&#233;&amp;' title=no>": [
        (1, "a>bé&", None, "+", None)
    ],
    f'{TABLE_START}<tr><td class="hauptlink"><a data-title=x title=y href="?a&region=1&amp;b">': [
        (1, "y", "?a&region=1&b", "", None)
    ],
    "": [],
    None: [],
}

CONTRACT_LABEL = "Contrat jusqu'à:"
DETAILS_START = '<div class="data-header__details"><ul class="data-header__items">'
BIRTH_DATE_TAG = '<span itemprop="birthDate">'
PROFILE_PAGES = {
    profile_page("25 août 1996", "30 juin 2027"): ("25 août 1996", "30 juin 2027"),
    "<span>Contrat jusqu&#39;&agrave;: <span> 2027 </span></span><span>x": (
        None,
        "2027",
    ),
    f"<span>{CONTRACT_LABEL}</span><b>2027</b>": (None, ""),
    f"<span>{CONTRACT_LABEL.replace(chr(39), '’')}</span><span>2027": (None, ""),
    f"<p><span>{CONTRACT_LABEL}<span>2027<p>suite": (None, "2027"),
    f"{DETAILS_START}<li>Naissance<li>{BIRTH_DATE_TAG}non</span><li>Naissance {BIRTH_DATE_TAG} oui (1)<li>x": (
        "oui",
        "",
    ),
    f"{DETAILS_START}<li>Naissance {BIRTH_DATE_TAG}(28)": ("", ""),
    f'<ul class="data-header__items"><li>Naissance {BIRTH_DATE_TAG}hors du bloc': (
        None,
        "",
    ),
    None: (None, None),
}


def test_parses_search_pages(spark):
    parsed_pages = evaluate(spark, search_rows, list(SEARCH_PAGES))
    rows = [[tuple(row.values()) for row in page] for page in parsed_pages]
    assert dict(zip(SEARCH_PAGES, rows)) == SEARCH_PAGES


def test_parses_profile_pages(spark):
    parsed_pages = evaluate(spark, profile_fields, list(PROFILE_PAGES))
    assert {
        html: tuple(page.values()) for html, page in zip(PROFILE_PAGES, parsed_pages)
    } == PROFILE_PAGES


def test_parses_deeply_nested_elements():
    assert markup.text_of(markup.parse("<span>" * 20_000 + "fond")) == "fond"


TAG_NAMES = (
    "table tr td li p a b div span script template document tbody caption".split()
)
MALFORMED_HTML_FRAGMENTS = [
    "<",
    ">",
    "</",
    "<!--",
    "-->",
    '"',
    "=",
    "&#xD800;",
    "&#99999999999;",
    "\0",
    "x",
    " ",
]


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *(f"<{s}{tag}>" for tag in TAG_NAMES for s in ("", "/")),
                *MALFORMED_HTML_FRAGMENTS,
            ]
        )
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    pa.array([markup.text_of(markup.parse("".join(fragments)))])


def test_oversized_character_reference_decodes_to_replacement_character():
    char_ref = f"&#{'9' * 5000};"
    link = next(markup.parse(f'<a title="{char_ref}">{char_ref}').iter("a"))
    assert (
        markup.text_of(link)
        == markup.get_attribute(link, "title")
        == "\N{REPLACEMENT CHARACTER}"
    )


@pytest.mark.parametrize(
    "start, unit", [("", "<div>"), ("<p><table><td>", "<div></x><li>")]
)
def test_parses_unclosed_elements_within_time_limit(start, unit):
    start_time = time.thread_time()
    markup.parse(start + unit * 16_000)
    assert time.thread_time() - start_time < 1


def test_only_misplaced_tags_trigger_error_recovery(monkeypatch):
    recovered_tags = []
    original = markup._TreeBuilder.make_room
    monkeypatch.setattr(
        markup._TreeBuilder,
        "make_room",
        lambda builder, tag: recovered_tags.append(tag) or original(builder, tag),
    )
    rows = f"<tr>{CELL}</td></tr>" * 50
    page = markup.parse(f"<ul><li>Menu</li></ul><table><tbody>{rows}<tr><td>x<td>y")
    assert list(map(markup.text_of, page.iter("td"))) == ["L."] * 50 + ["x", "y"]
    assert recovered_tags == ["td"]
