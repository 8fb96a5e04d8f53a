"""Stream the rows of a workbook's first sheet without holding them all in memory."""

import posixpath
import re
from array import array
from collections.abc import Callable, Iterator
from datetime import datetime, time, timedelta
from decimal import Decimal
from functools import lru_cache, partial
from typing import BinaryIO, NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from zipfile import ZipFile

ZIP_SIGNATURE = bytes.fromhex("504B0304")
LEGACY_SIGNATURE = bytes.fromhex("D0CF11E0A1B11AE1")
MAX_SHEET_ROWS = 1_048_576
# Limits on data that must be fully loaded: the shared string table, and the XML of a single row,
# string or metadata part. Larger workbooks are rejected before an executor runs out of memory.
MAX_SHARED_STRING_BYTES = 512 * 1024 * 1024
MAX_ELEMENT_BYTES = 32 * 1024 * 1024

# Cell strings that are treated as null.
MISSING_TEXTS = {
    *("NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None"),
    *("NaN", "-NaN", "nan", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
}

# Error cells decode to None. Empty cells and rows are omitted.
CellValue = str | bool | float | datetime | time | None
Row = dict[int, CellValue]

CELL_TYPES = ("text", "number", "date", "boolean")
TEXT, NUMBER, DATE, BOOLEAN = range(len(CELL_TYPES))

_CHUNK_BYTES = 64 * 1024
_CELL_TYPE_BY_PYTHON_TYPE = {float: NUMBER, datetime: DATE, time: DATE, bool: BOOLEAN}
_BUILT_IN_DATE_FORMATS = {*range(14, 23), 45, 46, 47}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")


def cell_text(value: CellValue) -> str | None:
    """The cell as text: numbers in their shortest form, dates like "1996-08-25 00:00:00"."""
    if value is None or value in MISSING_TEXTS:
        return None
    if isinstance(value, float):
        return format(Decimal(repr(value + 0.0)), "f").removesuffix(".0")
    return str(value)


def cell_type(value: CellValue) -> int:
    """Return the index of the cell's type in `CELL_TYPES`. Empty cells are treated as text."""
    return _CELL_TYPE_BY_PYTHON_TYPE.get(type(value), TEXT)


def _from_excel_serial(days: float, from_1904: bool) -> datetime | time | None:
    if from_1904:
        epoch = datetime(1904, 1, 1)
    else:
        # Excel serial dates incorrectly treat 1900 as a leap year.
        epoch = datetime(1899, 12, 31 if 0 < days < 60 else 30)
    try:
        timestamp = epoch + timedelta(milliseconds=round(days * 86_400_000))
    except OverflowError:
        return None
    return timestamp.time() if 0 <= days < 1 else timestamp


@lru_cache(maxsize=1024)
def _column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _elements(stream: BinaryIO, tag: str) -> Iterator[Element]:
    """Yield each fully parsed element with this tag, pruning the tree to bound memory use."""
    builder = TreeBuilder()
    # A synthetic root gives access to the partial tree, so no parser events are needed.
    root = builder.start("", {})
    parser = XMLParser(target=builder)
    buffered_bytes = 0
    while chunk := stream.read(_CHUNK_BYTES):
        parser.feed(chunk)
        node = root
        buffered_bytes = buffered_bytes + len(chunk)
        while node.tag != tag and len(node):
            for parsed_child in node[:-1]:
                buffered_bytes = 0
                yield from parsed_child.iter(tag)
            del node[:-1]
            node = node[0]
        if buffered_bytes > MAX_ELEMENT_BYTES:
            raise ValueError(f"an element is larger than {MAX_ELEMENT_BYTES} bytes")
    parser.close()
    yield from root.iter(tag)


class _SharedStrings:
    """Shared string table, stored in a contiguous buffer and accessed by index."""

    def __init__(self, texts: Iterator[str]):
        self.content = bytearray()
        self.offsets = array("q", [0])
        for text in texts:
            self.content += text.encode()
            self.offsets.append(len(self.content))
            if len(self.content) + 8 * len(self.offsets) > MAX_SHARED_STRING_BYTES:
                raise ValueError(
                    f"the shared strings exceed {MAX_SHARED_STRING_BYTES} bytes"
                )

    def __getitem__(self, index: int) -> str:
        return self.content[self.offsets[index] : self.offsets[index + 1]].decode()


class _XlsxPackage:
    """Reader for the xlsx package parts needed to decode the first sheet."""

    def __init__(self, file: BinaryIO):
        self.archive = ZipFile(file)
        workbook_path = self.links("")["officeDocument"]
        workbook = self.xml(workbook_path)
        parts = self.links(workbook_path)
        self.namespace = workbook.tag.removesuffix("workbook")
        tags = (self.namespace + name for name in ("is", "t", "v"))
        self.inline_tag, self.text_tag, self.value_tag = tags

        first_sheet = workbook.find("{*}sheets/{*}sheet")
        (rel_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        self.sheet_path = parts[rel_id]
        self.from_1904 = any(
            options.get("date1904") in ("1", "true")
            for options in workbook.findall("{*}workbookPr")
        )
        string_items = (
            self.elements(parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        self.strings = _SharedStrings(map(self.rich_text, string_items))
        self.date_styles = (
            self.styles_of_dates(parts["styles"]) if "styles" in parts else set()
        )

    def xml(self, path: str) -> Element:
        if self.archive.getinfo(path).file_size > MAX_ELEMENT_BYTES:
            raise ValueError(f"{path} is larger than {MAX_ELEMENT_BYTES} bytes")
        return fromstring(self.archive.read(path))

    def elements(self, path: str, name: str) -> Iterator[Element]:
        with self.archive.open(path) as stream:
            yield from _elements(stream, self.namespace + name)

    def links(self, path: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(path)
        return {
            key: posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
                "/"
            )
            for rel in self.xml(posixpath.join(folder, "_rels", f"{name}.rels"))
            for key in (rel.get("Id"), posixpath.basename(rel.get("Type")))
        }

    def styles_of_dates(self, path: str) -> set[str]:
        styles = self.xml(path)
        is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
        for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
            code = _FORMAT_LITERALS.sub(
                "", custom_format.get("formatCode", "")
            ).partition(";")[0]
            is_date[int(custom_format.get("numFmtId"))] = bool(
                re.search("(?i)[dmyhs]", code)
            )
        return {
            str(index)
            for index, style in enumerate(styles.findall("{*}cellXfs/{*}xf"))
            if is_date.get(int(style.get("numFmtId", 0)))
        }

    def rich_text(self, item: Element) -> str:
        if len(item) == 1 and item[0].tag == self.text_tag:
            text = item[0].text or ""
        else:
            runs = [item, *item.findall(self.namespace + "r")]
            text = "".join([run.findtext(self.text_tag, "") for run in runs])
        if "_x" not in text:
            return text
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def value(self, cell: Element) -> CellValue:
        data_type = cell.get("t", "n")
        if data_type == "inlineStr":
            return "".join(
                [self.rich_text(item) for item in cell if item.tag == self.inline_tag]
            )
        raw_value = cell.findtext(self.value_tag, "")
        if not raw_value or data_type == "str":
            return raw_value
        if data_type == "s":
            return self.strings[int(raw_value)]
        if data_type == "b":
            return raw_value in ("1", "true")
        if data_type == "d":
            return datetime.fromisoformat(raw_value.removesuffix("Z"))
        if data_type == "e":
            return None
        if cell.get("s", "0") in self.date_styles:
            return _from_excel_serial(float(raw_value), self.from_1904)
        return float(raw_value)

    def rows(self) -> Iterator[tuple[int, Row]]:
        row_number = 0
        seen_rows = bytearray(MAX_SHEET_ROWS + 1)
        for element in self.elements(self.sheet_path, "row"):
            row_number = int(element.get("r", row_number + 1))
            column = 0
            row = {}
            if not 1 <= row_number <= MAX_SHEET_ROWS:
                raise ValueError(f"row {row_number} lies outside a sheet")
            for cell in element:
                column = (
                    _column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
                )
                if len(cell) and (value := self.value(cell)) != "":
                    row[column] = value
            if row:
                if seen_rows[row_number]:
                    raise ValueError(f"row {row_number} occurs twice")
                seen_rows[row_number] = True
                yield row_number, row


def _legacy_rows(content: bytes) -> Iterator[tuple[int, Row]]:
    try:
        import xlrd
    except ImportError as error:
        raise ValueError(
            "the binary .xls format needs the xlrd package on executors"
        ) from error

    workbook = xlrd.open_workbook(file_contents=content, on_demand=True)
    converters = {
        xlrd.XL_CELL_TEXT: str,
        xlrd.XL_CELL_NUMBER: float,
        xlrd.XL_CELL_DATE: lambda days: _from_excel_serial(
            days, workbook.datemode == 1
        ),
        xlrd.XL_CELL_BOOLEAN: bool,
        xlrd.XL_CELL_ERROR: lambda _: None,
    }
    for row_number, cells in enumerate(workbook.sheet_by_index(0).get_rows(), start=1):
        non_empty = (
            (column, cell)
            for column, cell in enumerate(cells, start=1)
            if cell.value != ""
        )
        if row := {
            column: converters[cell.ctype](cell.value) for column, cell in non_empty
        }:
            yield row_number, row


class Sheet(NamedTuple):
    """A lazy worksheet. Each `rows` call re-decodes the non-empty rows, with 1-based indices."""

    rows: Callable[[], Iterator[tuple[int, Row]]]
    unpacked_bytes: int


def open_first_sheet(file: BinaryIO, legacy: bool = False) -> Sheet:
    """Open a workbook's first sheet. The file must stay open while the sheet is read.

    The format is detected from the file signature, since extensions are often wrong. A corrupt file
    raises either here or during row iteration. Binary .xls files raise unless `legacy` is set.
    """
    signature = file.read(len(LEGACY_SIGNATURE))
    if signature.startswith(ZIP_SIGNATURE):
        package = _XlsxPackage(file)
        return Sheet(
            package.rows, package.archive.getinfo(package.sheet_path).file_size
        )
    if legacy and signature == LEGACY_SIGNATURE:
        content = signature + file.read()
        return Sheet(partial(_legacy_rows, content), len(content))
    raise ValueError("not an xlsx workbook" if signature else "the file is empty")
