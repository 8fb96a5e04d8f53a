"""Tests for reading and writing workbooks and CSV. All corrupt files are synthetic."""

import re
import sys
import zipfile
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from xml.dom import minidom

import pytest

from rosterlink.plans.delivery import deliver, export_csv, export_workbooks
from rosterlink.schemas import REPORT_HEADERS, ROSTER_HEADERS
from rosterlink.sources import sheet_decoding
from rosterlink.sources.filesystem import in_task
from rosterlink.sources.folders import list_folder
from rosterlink.sources.workbooks import discover_workbooks, read_workbooks
from tests.builders import RawXmlCell, table, workbook
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    fail_on_read,
    list_files_recursive,
    read_first_sheet_cells,
    read_sheet_rows,
)

EDGE_CASE_TEXTS = [
    *(
        " a ",
        "\t",
        '"',
        '""',
        'a"b"',
        "\\",
        '\\"',
        "a,b",
        "\n",
        "a\r\nb",
        "\r",
        "a\rb\n",
    ),
    *(
        "é😀",
        "12.0",
        "<&>]]>",
        "_x0041_",
        "_x005F_x0041\x01",
        "\x00\x1f",
        "\N{BYTE ORDER MARK}x",
    ),
    *("#x", "x" * 20_000),
]


def test_cells_are_decoded_as_strings():
    cases = [
        (" Luc ", " Luc "),
        (12.0, "12"),
        (-0.0, "0"),
        (1e-7, "0.0000001"),
        (1e22, "10000000000000000000000"),
        (RawXmlCell("><v>0.35000000000000003</v>"), "0.35000000000000003"),
        (RawXmlCell("><v>0.10000000000000001</v>"), "0.1"),
        (False, "False"),
        (date(1996, 8, 25), "1996-08-25 00:00:00"),
        (RawXmlCell(' s="1"><v>35302.75</v>'), "1996-08-25 18:00:00"),
        (RawXmlCell(' s="2"><v>2.5</v>'), "2.5"),
        (RawXmlCell(' t="d"><v>1996-08-25T00:00:00Z</v>'), "1996-08-25 00:00:00"),
        (RawXmlCell(' t="str"><f>A1</f><v>formule</v>'), "formule"),
        (
            RawXmlCell(
                ' t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r><rPh><t>x</t></rPh></is>'
            ),
            "ab",
        ),
        (RawXmlCell(' t="e"><v>#REF!</v>'), None),
        ("#N/A N/A", None),
        ("-nan", None),
        ("NA ", "NA "),
    ]
    content = workbook(*([cell] for cell, _ in cases))
    assert read_sheet_rows(content) == [[text] for _, text in cases]


def test_supports_1904_date_system():
    assert read_sheet_rows(workbook([date(1996, 8, 25)], from_1904=True)) == [
        ["1996-08-25 00:00:00"]
    ]


def test_partially_corrupt_file_is_quarantined_and_yields_no_rows(spark):
    files = {
        "good.xlsx": workbook(["NOM"], ["Luc"]),
        "late.xlsx": workbook(["NOM"], ["Noe"], [RawXmlCell(' t="s"><v>999</v>')]),
        "flipped.xlsx": workbook(["NOM"], ["Ana"]).replace(b">Ana<", b">Anna"),
    }
    rows = [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]
    scan = read_workbooks(table(spark, "roster_files", rows), ROSTER_HEADERS)
    assert_rows_equal(scan.rows(), [("good.xlsx", 0, "Luc")])
    quarantine_df = scan.quarantine().select("file_path", "reason")
    assert_rows_equal(
        quarantine_df, [("late.xlsx", "unreadable"), ("flipped.xlsx", "unreadable")]
    )


def test_legacy_xls_decoding_delegates_to_xlrd(monkeypatch):
    # Stub the optional xlrd dependency, including its cell type constants.
    cells = [
        [(1, "NOM"), (0, ""), (2, 12.0), (3, 35302.0), (4, 1), (5, 23), (1, "fin")]
    ]
    rows = [
        [SimpleNamespace(ctype=ctype, value=value) for ctype, value in row]
        for row in cells
    ]
    stub_workbook = SimpleNamespace(
        datemode=0, sheet_by_index=lambda _: SimpleNamespace(get_rows=lambda: rows)
    )
    cell_types = {
        f"XL_CELL_{name}": n
        for n, name in enumerate("TEXT NUMBER DATE BOOLEAN ERROR".split(), 1)
    }
    monkeypatch.setitem(
        sys.modules,
        "xlrd",
        SimpleNamespace(open_workbook=lambda **_: stub_workbook, **cell_types),
    )
    with pytest.raises(ValueError, match="not an xlsx"):
        read_sheet_rows(sheet_decoding.LEGACY_SIGNATURE)
    decoded_rows = read_sheet_rows(sheet_decoding.LEGACY_SIGNATURE, legacy=True)
    assert decoded_rows == [
        ["NOM", None, "12", "1996-08-25 00:00:00", "True", None, "fin"]
    ]

    monkeypatch.setitem(sys.modules, "xlrd", None)
    with pytest.raises(ValueError, match="xlrd"):
        read_sheet_rows(sheet_decoding.LEGACY_SIGNATURE, legacy=True)


def test_directory_scan_includes_hidden_and_empty_files(spark, tmp_path):
    valid_bytes = workbook(["NOM"], ["Luc"])
    files = {
        "_a.XLSX": valid_bytes,
        ".é b/100% [x]/.c:d.xls": valid_bytes,
        "sub/vide.xlsx": b"",
        "x.txt": valid_bytes,
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    (tmp_path / "dossier.xlsx").mkdir()
    xlsx_path, xls_path, empty_path, _ = files

    discovered_df = discover_workbooks(str(tmp_path))
    assert_rows_equal(
        discovered_df,
        [
            (xlsx_path, len(valid_bytes), "zip"),
            (xls_path, len(valid_bytes), "zip"),
            (empty_path, 0, "empty"),
        ],
    )
    rows_df = read_workbooks(str(tmp_path), ROSTER_HEADERS).rows()
    assert_rows_equal(rows_df, [(xlsx_path, 0, "Luc"), (xls_path, 0, "Luc")])
    assert_rows_equal(
        read_workbooks(str(tmp_path / xlsx_path), ROSTER_HEADERS).rows(),
        [(xlsx_path, 0, "Luc")],
    )
    with pytest.raises(FileNotFoundError):
        discover_workbooks(str(tmp_path / "absent"))


def test_unreadable_file_reports_size_and_error(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(valid_bytes := workbook(["NOM"]))
    listing = list_folder(spark, str(tmp_path))
    assert listing.load(first_bytes=4).first().file_bytes == valid_bytes[:4]
    missing_file_df = listing._replace(
        files=listing.files.replace("a.xlsx", "gone.xlsx")
    ).load()
    assert_rows_equal(
        discover_workbooks(missing_file_df),
        [("gone.xlsx", len(valid_bytes), "unreadable")],
    )
    quarantine_df = read_workbooks(missing_file_df, ROSTER_HEADERS).quarantine()
    assert "FileNotFound" in quarantine_df.first().error_text


def test_local_paths_are_not_percent_decoded():
    assert in_task("file:/data/100%25 é")[1] == "/data/100%25 é"


def test_exported_workbook_has_valid_xml_column_widths_and_highlighting(
    spark, tmp_path
):
    rows = [
        {"row_index": 7, "nom": "Léo", "controle": "A verifier"},
        {"row_index": 2, "nom": "Émile 😀", "valeur": "12.0", "controle": "a verifier"},
    ]
    (summary,) = export_workbooks(
        table(spark, "report_rows", rows), str(tmp_path)
    ).collect()
    assert summary[:4] == ("a.xlsx", 2, 1, 9)
    assert read_sheet_rows(Path(summary.output_path).read_bytes()) == [
        list(REPORT_HEADERS.values()),
        ["Émile 😀", None, None, None, "12.0", None, None, "a verifier"],
        ["Léo", *[None] * 6, "A verifier"],
    ]
    with zipfile.ZipFile(summary.output_path) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    assert all(map(minidom.parseString, parts.values()))
    sheet_xml = parts["xl/worksheets/sheet1.xml"]
    assert re.findall(r'width="(\d+)"', sheet_xml) == "9 13 5 6 8 6 13 12".split()
    assert re.findall(r'r="(\w+)" s="1"', sheet_xml) == [
        f"{letter}3" for letter in "ABCDEFGH"
    ]
    assert 'rgb="FFFFFF00"' in parts["xl/styles.xml"]
    assert 'name="Sheet1"' in parts["xl/workbook.xml"]


def test_workbook_export_preserves_text_and_splits_large_reports(
    cluster_like, tmp_path
):
    rows = [{"row_index": 3 * i, "nom": text} for i, text in enumerate(EDGE_CASE_TEXTS)]
    reports_df = table(cluster_like, "report_rows", rows[::-1])
    (summary,) = export_workbooks(
        reports_df, str(tmp_path), rows_per_sheet=10
    ).collect()
    volume_paths = sorted(
        (tmp_path / "workbooks").iterdir(), key=lambda path: path.stem
    )
    assert (len(volume_paths), summary.row_count, summary.output_path) == (
        3,
        len(rows),
        str(volume_paths[0]),
    )
    assert [
        row[0]
        for path in volume_paths
        for row in read_sheet_rows(path.read_bytes())[1:]
    ] == EDGE_CASE_TEXTS
    manifest_df = cluster_like.read.parquet(f"{tmp_path}/manifest")
    actual_df = manifest_df.selectExpr(
        "volume", "row_count", "output_path", "widths[0]"
    )
    assert_rows_equal(
        actual_df, zip(range(3), [10, 10, 1], map(str, volume_paths), [20_002] * 3)
    )


def test_rerun_replaces_output_and_archives_previous_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    df, path = spark.range(5), f"{tmp_path}/table"
    deliver(df, {"id": "ID"}, path, "csv")
    summary = deliver(
        df, {"id": "ID"}, path, "xlsx", workbook_name="é/a.xlsx", rows_per_sheet=2
    )
    volume_names = ["é/a.xlsx", "é/a-00001.xlsx", "é/a-00002.xlsx"]
    assert summary == {"table_workbooks": [f"{path}/{name}" for name in volume_names]}
    assert list_files_recursive(tmp_path / "table") == sorted(volume_names)

    deliver(df, {"id": "ID"}, path, "xlsx")
    with pytest.raises(Exception, match="made-up failure"):
        deliver(fail_on_read(df), {"id": "ID"}, path)
    with pytest.raises(ValueError, match="named"):
        deliver(df, {"id": "ID"}, path, "xlsx", workbook_name="../a.xlsx")
    assert [child.name for child in (tmp_path / "table").iterdir()] == ["table.xlsx"]
    assert (tmp_path / "notes.txt").exists()
    assert len(list(tmp_path.glob("_superseded/table-*"))) == 2


def test_rerun_removes_stale_workbooks(spark, tmp_path):
    for sources in ("ab", "a"):
        reports_df = table(
            spark, "report_rows", [{"source_file": source} for source in sources]
        )
        summary_df = export_workbooks(reports_df, str(tmp_path))
    assert list_files_recursive(tmp_path / "workbooks") == [
        Path(summary_df.first().output_path).name
    ]


def test_workbook_export_prevents_path_traversal_and_overwrites_on_rerun(
    spark, tmp_path
):
    sources = ["../../a.xlsx", "/a.xlsx", "a.xls", "A.xlsx", "", "é" * 300]
    for name in ("avant", "après"):
        rows = [{"source_file": source, "nom": name} for source in sources]
        export_workbooks(table(spark, "report_rows", rows), str(tmp_path))
    output_paths = list((tmp_path / "workbooks").iterdir())
    assert [read_sheet_rows(path.read_bytes())[1][0] for path in output_paths] == [
        "après"
    ] * len(sources)


def test_deliver_writes_numeric_cells_and_overwrites_on_empty_input(spark, tmp_path):
    df = spark.sql("VALUES (8.5e-5), (12D), (double('NaN')) AS t(valeur)")
    deliver(df, {"valeur": "1"}, str(tmp_path), "xlsx")
    (path,) = tmp_path.iterdir()
    cells = [row[1] for row in read_first_sheet_cells(path.read_bytes()).values()]
    assert cells == ["1", 8.5e-5, 12.0, "NaN"]
    deliver(df.where("false"), {"valeur": "VALEUR"}, str(tmp_path), "xlsx")
    assert read_sheet_rows(path.read_bytes()) == [["VALEUR"]]


def test_csv_export_preserves_text_and_row_order(cluster_like, tmp_path):
    export_csv(
        table(cluster_like, "report_rows", [{"nom": "earlier output"}]), str(tmp_path)
    )
    texts = [*EDGE_CASE_TEXTS, "", None]
    rows = [
        {"row_index": i, "nom": text, "controle": text} for i, text in enumerate(texts)
    ]
    exported_df = export_csv(
        table(cluster_like, "report_rows", rows[::-1]), str(tmp_path)
    )
    expected = [(i, text or "", "", text or "") for i, text in enumerate(texts)]
    assert_rows_equal(
        exported_df.select("row_index", "nom", "nom_inverse", "controle"), expected
    )
    csv_rows = read_csv_rows(
        tmp_path / "csv", [*REPORT_HEADERS.values(), "source_file", "row_index"]
    )
    assert [row[0] for row in csv_rows] == [text or "" for text in texts]
