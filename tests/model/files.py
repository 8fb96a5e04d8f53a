"""Reference model for workbook processing, parsing the XLSX XML with regular expressions."""

import io
import re
import zipfile
from collections import namedtuple
from datetime import datetime, timedelta, timezone
from functools import cache
from html import unescape

import numpy as np

from tests.model import rules
from tests.model.base import origin
from tests.model.pages import PageModel
from tests.model.reports import group_duplicates

REPORT_HEADERS = ("NOM", "DOB", "DATE", "VALEUR", "NOM2")
MISSING_PATTERN = (
    r"NA|N/A|n/a|#N/A|#N/A N/A|#NA|<NA>|NULL|null|None|-?(NaN|nan|1\.#IND|1\.#QNAN)"
)

JULY, DECEMBER = (datetime(2024, month, 1, tzinfo=timezone.utc) for month in (7, 12))

Cell = namedtuple("Cell", "text kind")
BLANK = Cell(None, None)
Filed = namedtuple("Filed", "source_file row_index nom dob run_date valeur nom2")


def _attribute(name, tag):
    match = re.search(rf'\b{name}="([^"]*)"', tag)
    return match and match[1]


def _extract_text(xml):
    return unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", xml)))


@cache
def grid(content):
    """Return the first sheet's non-empty cells by row and column letter, or None if unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
        rel_id = _attribute("r:id", parts["xl/workbook.xml"])
    except (zipfile.BadZipFile, KeyError):
        return None
    rel = re.search(
        rf'<Relationship Id="{rel_id}"[^>]*>', parts["xl/_rels/workbook.xml.rels"]
    )[0]
    shared_strings = re.findall(
        r"(?s)<si>.*?</si>", parts.get("xl/sharedStrings.xml", "")
    )
    format_ids = re.findall(
        r'numFmtId="(\d+)"', parts["xl/styles.xml"].partition("<cellXfs")[2]
    )

    rows = {}
    sheet = parts["xl/" + _attribute("Target", rel)]
    for tag, body in re.findall(r"(?s)<c ([^>]*?)(?:/>|>(.*?)</c>)", sheet):
        cell_type = _attribute("t", tag)
        raw_value = "".join(re.findall(r"<v>([^<]*)</v>", body))
        if cell_type in ("s", "inlineStr", "str"):
            text = (
                _extract_text(shared_strings[int(raw_value)])
                if cell_type == "s"
                else _extract_text(body) or unescape(raw_value)
            )
            cell = text and Cell(
                None if re.fullmatch(MISSING_PATTERN, text) else text, "text"
            )
        elif not raw_value or cell_type == "e":
            cell = raw_value and BLANK
        elif cell_type == "b":
            cell = Cell(str(raw_value == "1"), "boolean")
        elif format_ids[int(_attribute("s", tag) or 0)] in ("14", "164"):
            cell = Cell(
                str(datetime(1899, 12, 30) + timedelta(float(raw_value))), "date"
            )
        else:
            cell = Cell(
                np.format_float_positional(float(raw_value), trim="-"), "number"
            )
        if cell:
            col, row_number = re.fullmatch(
                r"([A-Z])(\d+)", _attribute("r", tag)
            ).groups()
            rows.setdefault(int(row_number), {})[col] = cell
    return rows


def headers(rows):
    return {
        col: cell.text for col, cell in sorted(rows.get(1, {}).items()) if cell.text
    }


def is_workbook(file):
    return file.file_path.lower().endswith((".xls", ".xlsx"))


def reordered(cell):
    return rules.surname_first(cell.text) if cell.kind == "text" else cell.text


class EarlierPages(PageModel):
    """Page model restricted to captures fetched before `DECEMBER`."""

    def table(self, name):
        return [
            capture for capture in super().table(name) if capture.fetched_at < DECEMBER
        ]


class FileModel(PageModel):
    @cache
    def sheet_rows(self, table, required_headers):
        """Return (path, row index, [(header, cell)]) per row of files with the required headers."""
        records = []
        for file in filter(is_workbook, self.table(table)):
            rows = grid(file.file_bytes) or {}
            if set(required_headers) <= set(headers(rows).values()):
                for row_number in range(2, max(rows) + 1):
                    row = rows.get(row_number, {})
                    cells = [
                        (name, row.get(col, BLANK))
                        for col, name in headers(rows).items()
                    ]
                    records.append((file.file_path, row_number - 2, cells))
        return records

    def roster_cells(self):
        for *row_key, cells in self.sheet_rows("roster_files", ("NOM",)):
            yield row_key, dict(reversed(cells))["NOM"], cells

    def discover_workbooks(self):
        for folder, table in (("rosters", "roster_files"), ("reports", "report_files")):
            for file in filter(is_workbook, self.table(table)):
                signature = file.file_bytes[:8].hex()
                file_type = {"": "empty", "d0cf11e0a1b11ae1": "legacy"}.get(
                    signature, "other"
                )
                file_type = "zip" if signature.startswith("504b0304") else file_type
                yield folder, file.file_path, len(file.file_bytes), file_type

    def read_report_workbooks(self):
        return [
            Filed(
                *row_key, *(dict(reversed(cells))[name].text for name in REPORT_HEADERS)
            )
            for *row_key, cells in self.sheet_rows("report_files", REPORT_HEADERS)
        ]

    def read_legacy_workbooks(self):
        """Yield legacy workbook rows. The last column only flags whether there is a message."""
        roster_rows = [
            (*row_key, name.text, None, None, None, None)
            for row_key, name, _ in self.roster_cells()
        ]
        for folder, table, rows, required_headers in (
            ("rosters", "roster_files", roster_rows, {"NOM"}),
            (
                "reports",
                "report_files",
                self.read_report_workbooks(),
                set(REPORT_HEADERS),
            ),
        ):
            for path, _, content in filter(is_workbook, self.table(table)):
                if (
                    path.lower().endswith(".xls")
                    or content[:8].hex() == "d0cf11e0a1b11ae1"
                ):
                    yield from ((folder, *row, False) for row in rows if row[0] == path)
                    if not required_headers <= set(
                        headers(grid(content) or {}).values()
                    ):
                        yield folder, path, *[None] * 6, True

    def quarantine_workbooks(self):
        """Validate each report workbook. The last column only flags whether there is a message."""
        for file in filter(is_workbook, self.table("report_files")):
            if (rows := grid(file.file_bytes)) is None:
                yield file.file_path, False, "unreadable", None, 0, True
            elif missing := [
                name for name in REPORT_HEADERS if name not in headers(rows).values()
            ]:
                yield file.file_path, False, "missing_columns", ",".join(
                    missing
                ), 0, True
            else:
                yield file.file_path, True, None, None, max(rows) - 1, False

    def consolidate_report_workbooks(self):
        groups = group_duplicates(self.read_report_workbooks())
        return [(*dedup_key, *origin(rows[0])) for dedup_key, rows in groups.items()]

    def stream_consolidate_workbooks(self):
        return list(group_duplicates(self.read_report_workbooks()))

    def merge_summary(self):
        valid_flags = [is_valid for _, is_valid, *_ in self.quarantine_workbooks()]
        rows = self.read_report_workbooks()
        num_ignored = len(self.table("report_files")) - len(valid_flags)
        return [
            (
                valid_flags.count(True),
                valid_flags.count(False),
                num_ignored,
                len(rows),
                len(group_duplicates(rows)),
            )
        ]

    def reorder_names_only(self):
        return [(*row_key, reordered(name)) for row_key, name, _ in self.roster_cells()]

    def append_reordered_workbooks(self):
        for row_key, name, cells in self.roster_cells():
            fields = [
                (header, cell.text) for header, cell in cells if header != "NOM_INVERSE"
            ]
            fields.insert(
                fields.index(("NOM", name.text)) + 1, ("NOM_INVERSE", reordered(name))
            )
            for position, cell in enumerate(fields):
                yield *row_key, position, *cell

    def deliver_roster_workbooks(self):
        for path, _, content in filter(is_workbook, self.table("roster_files")):
            rows = grid(content) or {}
            columns = [
                (col, name)
                for col, name in headers(rows).items()
                if name != "NOM_INVERSE"
            ]
            column_names = [name for _, name in columns]
            if "NOM" not in column_names or {"", ".", ".."} & set(path.split("/")):
                continue
            for row_number, row in rows.items():
                cells = [row.get(col, BLANK) for col, _ in columns]
                name = cells[column_names.index("NOM")]
                inserted_text = "NOM_INVERSE" if row_number == 1 else reordered(name)
                cells.insert(
                    column_names.index("NOM") + 1, Cell(inserted_text, name.kind)
                )
                for position, (text, kind) in enumerate(cells):
                    if text is not None:
                        yield path, f"inverses/{path}", row_number, position, kind, text

    def enrich_roster_workbooks(self):
        return [
            (*row_key, *self.page_fields(name.text))
            for row_key, name, _ in self.roster_cells()
        ]

    def rerun_and_merge_folder(self):
        def round_trip(value):
            if isinstance(value, float):
                return np.format_float_positional(value, trim="-")
            return None if not value or re.fullmatch(MISSING_PATTERN, value) else value

        modified_by_path = {
            file.file_path: file.modified_at for file in self.table("roster_files")
        }
        runs = {
            False: (EarlierPages(self.folder), "01/12/2024"),
            True: (self, "08/01/2025"),
        }
        report_rows = []
        for row_key, name, _ in self.roster_cells():
            page_model, run_date = runs[modified_by_path[row_key[0]] >= JULY]
            display_name, _, dob, _, value, surname_first, *_ = page_model.page_fields(
                name.text
            )
            report_rows.append(
                Filed(
                    *row_key,
                    *map(
                        round_trip, (display_name, dob, run_date, value, surname_first)
                    ),
                )
            )
        return [
            (*dedup_key, len(rows))
            for dedup_key, rows in group_duplicates(report_rows).items()
        ]
