"""Builders for synthetic test data: pages, workbooks, tables and names."""

import io
import random
import zipfile
from datetime import date, datetime, timezone
from html import escape

import pyarrow as pa

from rosterlink.schemas import TABLE_SCHEMAS

NOON = datetime(2025, 1, 8, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DEFAULTS = {
    "source_file": "a.xlsx",
    "run_id": 1,
    "market_value": 0.0,
    "player_status": "actif",
}
_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build a standard table from partial rows, defaulting to sequential ids and noon times."""
    fields = dict(field.split() for field in TABLE_SCHEMAS[name].split(", "))

    def get_default(column: str, row_index: int):
        type_default = {"bigint": row_index, "timestamp": NOON}.get(fields[column])
        return _DEFAULTS.get(column, type_default)

    records = [
        {column: row.get(column, get_default(column, row_index)) for column in fields}
        for row_index, row in enumerate(rows)
    ]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in fields.items()}
    )
    return pa.Table.from_pylist(records, schema)


def table(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(arrow_table(name, rows))


def roster(spark, *names):
    return table(spark, "rosters", [{"nom": name} for name in names])


def files(spark, **contents):
    rows = [
        {"file_path": f"{name}.xlsx", "file_bytes": data}
        for name, data in contents.items()
    ]
    return table(spark, "report_files", rows)


def catalog(spark, *players):
    """Build a player catalog from names or (name, value in millions) pairs."""
    entries = [
        player if isinstance(player, tuple) else (player, 1) for player in players
    ]
    rows = [
        {"player_name": name, "value_text": f"{value} mio. €"}
        for name, value in entries
    ]
    return table(spark, "player_catalog", rows)


def evaluate(spark, function, *columns: list) -> list:
    """Apply a column function to lists of strings or numbers, and collect the results."""
    arrays = [pa.array(values) for values in columns]
    names = [f"argument{index}" for index in range(len(arrays))]
    df = spark.createDataFrame(pa.table(arrays, names))
    return df.select(function(*names)).toArrow().column(0).to_pylist()


def search_page(*players: tuple) -> str:
    """Build a search results page from (name, link, value text, optional first-cell remark)."""
    rows = "".join(
        f'<tr><td class="hauptlink"><a title="{escape(name)}" href="{link}">x</a> {"".join(remark)}'
        f'</td><td class="rechts hauptlink">{value}</td></tr>'
        for name, link, value, *remark in players
    )
    return f'<html><body><table class="items"><tr><th>Nom</th></tr>{rows}</table></body></html>'


def profile_page(birth_date: str | None, contract_end: str | None) -> str:
    birth_html = f'<li>Naissance (âge): <span itemprop="birthDate"> {birth_date} (28)</span></li>'
    contract_html = f"<span>Contrat jusqu'à:</span> <span>{contract_end}</span>"
    items = f'<ul class="data-header__items">{birth_html if birth_date is not None else ""}</ul>'
    return f'<div class="data-header__details">{items}</div>{contract_html if contract_end is not None else ""}'


class RawXmlCell(str):
    """A cell's XML attributes and content, written verbatim."""


def workbook(*rows: list, decoy_first: bool = False, from_1904: bool = False) -> bytes:
    """Build an xlsx file with `rows` in its first sheet. Uses shared strings; None omits a cell."""
    shared_strings: list[str] = []

    def render_cell(value) -> str:
        if isinstance(value, RawXmlCell):
            return value
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f' t="s"><v>{len(shared_strings) - 1}</v>'
        if isinstance(value, date):
            epoch = date(1904, 1, 1) if from_1904 else date(1899, 12, 30)
            return f' s="1"><v>{(value - epoch).days}</v>'
        return (
            f' t="b"><v>{value:d}</v>'
            if isinstance(value, bool)
            else f"><v>{value}</v>"
        )

    def render_sheet(sheet_rows) -> str:
        xml = ""
        for number, row in enumerate(sheet_rows, start=1):
            non_null = (
                (col, value)
                for col, value in zip("ABCDEFGHIJ", row)
                if value is not None
            )
            cells = "".join(
                f'<c r="{col}{number}"{render_cell(value)}</c>'
                for col, value in non_null
            )
            xml += f'<row r="{number}">{cells}</row>' if cells else ""
        return f"<worksheet {_MAIN_XMLNS}><sheetData>{xml}</sheetData></worksheet>"

    def render_relationships(**targets: str) -> str:
        items = "".join(
            f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for number, (kind, target) in enumerate(targets.items(), start=1)
        )
        return f"<Relationships>{items}</Relationships>"

    first_sheet_path = f"worksheets/sheet{2 if decoy_first else 1}.xml"
    parts = {
        "_rels/.rels": render_relationships(officeDocument="xl/workbook.xml"),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{from_1904:d}"/><sheets><sheet r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            worksheet=first_sheet_path,
            styles="styles.xml",
            sharedStrings="sharedStrings.xml",
        ),
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}><numFmts>"
        '<numFmt numFmtId="164" formatCode="d/m/yy"/>'
        '<numFmt numFmtId="165" formatCode="0.0 &quot;mio&quot;;[Red]0"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": render_sheet([["brouillon"]]),
    }
    parts[f"xl/{first_sheet_path}"] = render_sheet(rows)
    parts["xl/sharedStrings.xml"] = (
        f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def random_word(rng: random.Random, min_length: int = 1, max_length: int = 12) -> str:
    return "".join(
        rng.choices("aaeeioulnrstdmbkz", k=rng.randint(min_length, max_length))
    )


def add_typos(rng: random.Random, name: str, max_edits: int = 4) -> str:
    """Randomly delete, insert or substitute characters, trim the ends, or shuffle or add words."""
    for _ in range(rng.randint(0, max_edits)):
        index = rng.randrange(len(name) + 1)
        words = name.split()
        name = rng.choice(
            [
                name[:index] + name[index + 1 :],
                name[:index] + name[index + 1 :],
                name[:index] + rng.choice("aenx ") + name[index:],
                name[:index] + rng.choice("aenx \t") + name[index + 1 :],
                name[1:],
                name[:-1],
                " ".join(rng.sample(words, len(words))),
                " ".join([*words, rng.choice([*words, random_word(rng)])]),
            ]
        )
    return name
