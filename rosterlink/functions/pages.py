"""Extract fields from the site's search and profile pages."""

from collections.abc import Iterator
from itertools import islice
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from rosterlink.functions.markup import get_attribute, has_class, parse, text_of
from rosterlink.functions.text import ColumnOrName

# CSS classes and labels used by the site.
RESULT_TABLE_CLASS = "items"
MAIN_CELL_CLASS = "hauptlink"
RIGHT_CELL_CLASS = "rechts"
DETAILS_CLASS = "data-header__details"
DETAIL_LIST_CLASS = "data-header__items"
BIRTH_LABEL = "Naissance"
BIRTH_PROPERTY = "birthDate"
CONTRACT_LABEL = "Contrat jusqu'à:"

_SEARCH_ROW_TEXT_FIELDS = ("player_name", "href", "status_text", "value_text")
_SEARCH_ROWS_TYPE = pa.list_(
    pa.struct(
        [
            ("row_pos", pa.int32()),
            *((name, pa.string()) for name in _SEARCH_ROW_TEXT_FIELDS),
        ]
    )
)
_PROFILE_TYPE = pa.struct([("birth_date", pa.string()), ("contract_end", pa.string())])


def _find_by_class(root: Element, tag: str, class_name: str) -> list[Element]:
    return [element for element in root.iter(tag) if has_class(element, class_name)]


def _find_titled_link(cells: list[Element]) -> tuple[str | None, Element | None]:
    for cell in cells:
        for link in cell.iter("a"):
            if (title := get_attribute(link, "title")) is not None:
                return title, link
    return None, None


def _extract_result_rows(page: Element) -> Iterator[tuple]:
    for table in _find_by_class(page, "table", RESULT_TABLE_CLASS)[:1]:
        for position, row in islice(enumerate(table.iter("tr")), 1, None):
            cells = _find_by_class(row, "td", MAIN_CELL_CLASS)
            name, link = _find_titled_link(cells)
            if name:
                status = text_of(next(row.iter("td")))
                value_cells = [
                    cell for cell in cells if has_class(cell, RIGHT_CELL_CLASS)
                ]
                value = text_of(value_cells[0]) if value_cells else None
                yield position, name, get_attribute(link, "href"), status, value


def _extract_birth_date(page: Element) -> str | None:
    dates = (
        text_of(span).partition("(")[0].strip()
        for details in _find_by_class(page, "div", DETAILS_CLASS)
        for detail_list in _find_by_class(details, "ul", DETAIL_LIST_CLASS)
        for item in detail_list.iter("li")
        if BIRTH_LABEL in text_of(item)
        for span in item.iter("span")
        if get_attribute(span, "itemprop") == BIRTH_PROPERTY
    )
    return next(dates, None)


def _extract_contract_text(page: Element) -> str:
    texts = map(text_of, page.iter("span"))
    has_label = any(CONTRACT_LABEL in text for text in texts)
    return next(texts, "") if has_label else ""


def _read_search_pages(pages: pa.Array) -> pa.Array:
    trees = (parse(html or "", only_tables=True) for html in pages.to_pylist())
    return pa.array(
        [list(_extract_result_rows(tree)) for tree in trees], _SEARCH_ROWS_TYPE
    )


def _read_profile_pages(pages: pa.Array) -> pa.Array:
    def extract_fields(html: str | None) -> tuple[str | None, str | None]:
        if html is None:
            return None, None
        page = parse(html)
        return _extract_birth_date(page), _extract_contract_text(page)

    return pa.array(
        map(extract_fields, pages.to_pylist()), _PROFILE_TYPE, size=len(pages)
    )


def search_rows(html: ColumnOrName) -> Column:
    """Extract the players from a search page's first result table.

    Returns an array of (row_pos, player_name, href, status_text, value_text). Rows of nested tables
    are numbered too, so a player can appear twice. Row 0 is assumed to be the header.
    """
    return arrow_udf(_read_search_pages, from_arrow_type(_SEARCH_ROWS_TYPE))(html)


def profile_fields(html: ColumnOrName) -> Column:
    """Extract a profile page's raw (birth_date, contract_end); the latter is empty if absent."""
    return arrow_udf(_read_profile_pages, from_arrow_type(_PROFILE_TYPE))(html)
