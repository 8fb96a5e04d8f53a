"""Write sheets as xlsx files, batching cell encoding across small sheets."""

import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from itertools import groupby
from typing import BinaryIO
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterlink.sources.sheet_decoding import BOOLEAN, DATE, NUMBER, TEXT

HIGHLIGHT_COLOUR = "FFFF00"

_SCHEMAS_URL = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_SCHEMAS_URL}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = f"{_SCHEMAS_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_PATH = "xl/worksheets/sheet1.xml"

_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# Invalid XML characters are escaped as _xHHHH_, as is the "_" of text that resembles an escape.
_SPECIAL_CHAR_PATTERN = "[&<>\\x00-\\x08\\x0b-\\x1f\U0000fffe\U0000ffff]"
_ESCAPE_CODE_PATTERN = "x[0-9a-fA-F]{4}"
# Built-in number formats: general, date, datetime, time.
_NUMBER_FORMAT_IDS = (0, 14, 22, 21)
# Cell markup in `CELL_TYPES` order, with a final entry for empty cells.
_CELL_OPEN_TAGS = (
    ' t="inlineStr"><is><t xml:space="preserve">',
    "><v>",
    "><v>",
    ' t="b"><v>',
    "/>",
)
_CELL_CLOSE_TAGS = ("</t></is></c>", "</v></c>", "</v></c>", "</v></c>", "")
_ROWS_PER_CHUNK = 5_000
# Once markup is added, this much text may exceed the 2 GB limit of a non-ZIP64 entry.
_LARGE_SHEET_BYTES = 100_000_000


def _build_relationships_xml(**targets: str) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets.items(), start=1)
    )
    return f'<Relationships xmlns="{_SCHEMAS_URL}/package/2006/relationships">{relationships}</Relationships>'


# Each number format has a plain style followed by a highlighted one.
_STYLES = [
    f'<xf numFmtId="{format_id}" fontId="0" fillId="{fill_id}" borderId="0" xfId="0" '
    'applyNumberFormat="1" applyFill="1"/>'
    for format_id in _NUMBER_FORMAT_IDS
    for fill_id in (0, 2)
]
# Package parts that are identical in every workbook.
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMAS_URL}/package/2006/content-types"><Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PATH}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>'
    ),
    "_rels/.rels": _build_relationships_xml(officeDocument="xl/workbook.xml"),
    "xl/workbook.xml": (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _build_relationships_xml(
        worksheet="worksheets/sheet1.xml", styles="styles.xml"
    ),
    "xl/styles.xml": (
        f'<styleSheet {_MAIN_XMLNS}><fonts count="1"><font><sz val="11"/><name val="Calibri"/></font>'
        '</fonts><fills count="3"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill><fill><patternFill patternType="solid">'
        f'<fgColor rgb="FF{HIGHLIGHT_COLOUR}"/></patternFill></fill></fills>'
        '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
        f'<cellXfs count="{len(_STYLES)}">{"".join(_STYLES)}</cellXfs></styleSheet>'
    ),
}


def _escape_match(found: re.Match) -> str:
    return _ENTITIES.get(found[0]) or f"_x{ord(found[0]):04X}_"


def _escape_texts(texts: pa.Array) -> pa.Array:
    needs_escape = pc.match_substring_regex(
        texts, f"{_SPECIAL_CHAR_PATTERN}|_{_ESCAPE_CODE_PATTERN}"
    )
    escaped = [
        re.sub(
            f"{_SPECIAL_CHAR_PATTERN}|_(?={_ESCAPE_CODE_PATTERN})", _escape_match, text
        )
        for text in texts.filter(needs_escape).to_pylist()
    ]
    return (
        pc.replace_with_mask(texts, needs_escape, pa.array(escaped))
        if escaped
        else texts
    )


def _column_letters(place: int) -> str:
    quotient, remainder = divmod(place, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _to_excel_serial(text: str) -> tuple[str, int]:
    """Return the Excel serial for a date or time, and its index into `_NUMBER_FORMAT_IDS`."""
    is_time = "-" not in text
    timestamp = datetime.fromisoformat(f"1899-12-30 {text}" if is_time else text)
    days = (timestamp.replace(tzinfo=None) - datetime(1899, 12, 30)) / timedelta(days=1)
    # Excel serial dates incorrectly treat 1900 as a leap year.
    return repr(days - (2 <= days < 61)), (
        3 if is_time else 1 if days.is_integer() else 2
    )


def _rows_xml(rows: pa.Table, numbers: np.ndarray) -> pa.Array:
    """Encode each row as XML. `numbers` holds each row's 1-based position within its sheet."""
    texts = rows["cells"].combine_chunks().flatten().cast(pa.string()).fill_null("")
    cell_types = rows["cell_types"].combine_chunks().flatten().to_numpy().copy()
    widths = pc.list_value_length(rows["cells"]).to_numpy()
    offsets = np.append(0, np.cumsum(widths))
    row_indices = np.repeat(np.arange(len(rows)), widths)
    col_indices = np.arange(len(texts)) - offsets[row_indices]
    style_ids = rows["highlighted"].to_numpy()[row_indices].astype(int)
    numbers = numbers.tolist()

    # Numeric cells cannot hold NaN or Infinity, so write those as text.
    is_finite = pc.match_substring_regex(texts.filter(cell_types == NUMBER), r"\d$")
    cell_types[cell_types == NUMBER] = np.where(
        is_finite.to_numpy(zero_copy_only=False), NUMBER, TEXT
    )
    cell_types[pc.binary_length(texts).to_numpy() == 0] = len(_CELL_OPEN_TAGS) - 1
    if (is_date := cell_types == DATE).any():
        serials, format_indices = zip(
            *map(_to_excel_serial, texts.filter(is_date).to_pylist())
        )
        texts = pc.replace_with_mask(texts, is_date, pa.array(serials))
        style_ids[is_date] += 2 * np.array(format_indices)
    if (is_boolean := cell_types == BOOLEAN).any():
        is_true = pc.equal(pc.ascii_lower(texts.filter(is_boolean)), "true")
        texts = pc.replace_with_mask(texts, is_boolean, pc.if_else(is_true, "1", "0"))

    def take(choices: Sequence[str], indices: np.ndarray) -> pa.Array:
        return pa.array(choices, pa.string()).take(indices.astype(np.int64))

    cells = pc.binary_join_element_wise(
        take(
            ["", *(f'<row r="{number}">' for number in numbers)],
            (row_indices + 1) * (col_indices == 0),
        ),
        take(
            [f'<c r="{_column_letters(index)}' for index in range(widths.max())],
            col_indices,
        ),
        take([f'{number}"' for number in numbers], row_indices),
        take(
            ["", *(f' s="{style_id}"' for style_id in range(1, len(_STYLES)))],
            style_ids,
        ),
        take(_CELL_OPEN_TAGS, cell_types),
        _escape_texts(texts),
        take(_CELL_CLOSE_TAGS, cell_types),
        take(["", "</row>"], col_indices == widths[row_indices] - 1),
        "",
    )
    return pc.binary_join(pa.ListArray.from_arrays(offsets, cells), "")


def encode_sheets(rows: pa.Table) -> Iterator[Iterator[pa.Buffer]]:
    """Yield an iterator of row XML chunks for each sheet.

    `rows` must have `cells` (as text), `cell_types` and `highlighted`, and be sorted by `sheet`.
    """
    sheet_ids = rows["sheet"].to_numpy()
    row_numbers = np.arange(len(rows)) - np.searchsorted(sheet_ids, sheet_ids) + 1

    def encode_chunks() -> Iterator[tuple[int, pa.Scalar]]:
        for start in range(0, len(rows), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            xml = _rows_xml(rows[chunk], row_numbers[chunk])
            chunk_sheet_ids, offsets = np.unique(sheet_ids[chunk], return_index=True)
            xml_by_sheet = pa.ListArray.from_arrays(np.append(offsets, len(xml)), xml)
            yield from zip(chunk_sheet_ids, pc.binary_join(xml_by_sheet, ""))

    for _, sheet_chunks in groupby(encode_chunks(), lambda pair: pair[0]):
        yield (xml.as_buffer() for _, xml in sheet_chunks)


def write_sheet(
    target: BinaryIO,
    widths: Sequence[int],
    chunks: Iterable[pa.Buffer],
    cell_bytes: int,
) -> None:
    """Stream a sheet from `encode_sheets` to a workbook. `cell_bytes` is its in-memory size."""
    columns_xml = "".join(
        f'<col min="{number}" max="{number}" width="{width}" customWidth="1"/>'
        for number, width in enumerate(widths, start=1)
    )
    with ZipFile(target, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        for path, xml in _FIXED_PARTS.items():
            # Entries written with `open` get a fixed timestamp, keeping the output deterministic.
            with archive.open(path, "w") as part:
                part.write((_XML_DECLARATION + xml).encode())
        with archive.open(
            _SHEET_PATH, "w", force_zip64=cell_bytes > _LARGE_SHEET_BYTES
        ) as sheet:
            sheet.write(
                f"{_XML_DECLARATION}<worksheet {_MAIN_XMLNS}><cols>{columns_xml}</cols>".encode()
            )
            sheet.write(b"<sheetData>")
            for chunk in chunks:
                sheet.write(chunk)
            sheet.write(b"</sheetData></worksheet>")
