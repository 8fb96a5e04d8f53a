"""Reruns leave exactly one readable version of each output after a simulated crash at any step."""

import zipfile
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest

from rosterlink.plans.consolidation import consolidate_workbooks
from rosterlink.plans.delivery import export_workbooks, publish_reports
from rosterlink.plans.enrichment import Run
from rosterlink.plans.results_folder import (
    OutputInsideInputError,
    enrich_into_folder,
    merge_folder,
)
from rosterlink.queries.settings import SITE
from rosterlink.schemas import CONSOLIDATED_HEADERS, REPORT_HEADERS
from rosterlink.sources import replacement, workbook_sink
from rosterlink.sources.replacement import (
    NOT_CURRENT_MARKER,
    SUPERSEDED_SETTING,
    working_folder,
)
from rosterlink.sources.tables import read_parquet, write_table
from rosterlink.sources.workbooks import read_workbooks
from tests.builders import NOON, files, profile_page, search_page, table, workbook
from tests.model.rules import SITE_ROOT, search_url
from tests.support import (
    assert_rows_equal,
    list_files_recursive,
    read_first_sheet_cells,
    read_sheet_rows,
)

CONSOLIDATED_COLUMNS = list(CONSOLIDATED_HEADERS.values())


class SimulatedCrash(BaseException):
    pass


def crash_at_rename(patch, crash_index, for_good=True):
    """Fail the rename at `crash_index` and, if `for_good`, all later ones to mimic a killed job."""
    original_rename = replacement.rename
    call_counter = count()

    def failing_rename(*args):
        if (
            (call_index := next(call_counter)) == crash_index
            or for_good
            and call_index > crash_index
        ):
            raise SimulatedCrash
        original_rename(*args)

    patch.setattr(replacement, "rename", failing_rename)


def reports(spark, value, sources="a"):
    rows = [
        {"source_file": source, "nom": source, "valeur": value} for source in sources
    ]
    return table(spark, "report_rows", rows)


def read_workbook_values(folder):
    return (
        read_workbooks(str(folder), CONSOLIDATED_HEADERS).rows().select("nom", "valeur")
    )


def test_consolidation_after_rerun_reads_only_current_and_user_workbooks(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    for value in ("99", "1.5"):
        export_workbooks(reports(spark, value), str(output_dir))
    for user_dir in ("_drafts", "_superseded", "_working-copy"):
        (output_dir / user_dir).mkdir(exist_ok=True)
        (output_dir / user_dir / "mine.xlsx").write_bytes(
            workbook(CONSOLIDATED_COLUMNS, [user_dir])
        )
    with working_folder(spark, str(output_dir)) as staging_dir:
        Path(staging_dir.removeprefix("file:"), "half.xlsx").write_bytes(
            workbook(CONSOLIDATED_COLUMNS, ["half"])
        )
        merged = consolidate_workbooks(str(output_dir), f"{tmp_path}/all")
    user_rows = [("_drafts", None), ("_superseded", None), ("_working-copy", None)]
    assert_rows_equal(merged.rows.select("nom", "valeur"), [("a", "1.5"), *user_rows])
    (archived_dir,) = output_dir.glob("_superseded/workbooks-*")
    assert_rows_equal(read_workbook_values(archived_dir), [("a", "99")])


@pytest.mark.parametrize("renames, value", [(0, "old"), (1, "old"), (2, "new")])
def test_export_crash_at_any_rename_leaves_one_version(spark, tmp_path, renames, value):
    export_workbooks(reports(spark, "old"), str(tmp_path))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_rename(patch, renames)
        export_workbooks(reports(spark, "new"), str(tmp_path))
    for folder in (tmp_path, tmp_path / "workbooks"):
        assert_rows_equal(read_workbook_values(folder), [("a", value)])


@pytest.mark.parametrize("renames, rows", [(1, 1), (2, 2)])
def test_next_write_recovers_interrupted_replacement(spark, tmp_path, renames, rows):
    path = f"{tmp_path}/table"
    write_table(spark.range(1), path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_rename(patch, renames)
        write_table(spark.range(2), path)
    write_table(read_parquet(spark, path).union(spark.range(10)), path)
    assert spark.read.parquet(path).count() == rows + 10
    assert sorted(child.name for child in tmp_path.iterdir()) == [
        "_superseded",
        "table",
    ]
    archived_versions = sorted(tmp_path.glob("_superseded/*/table"))
    assert [
        spark.read.parquet(str(version)).count() for version in archived_versions
    ] == [1, 2]


def test_failed_final_rename_rolls_back_to_previous_table(spark, tmp_path, monkeypatch):
    write_table(spark.range(1), f"{tmp_path}/table")
    crash_at_rename(monkeypatch, 2, for_good=False)
    with pytest.raises(SimulatedCrash):
        write_table(spark.range(2), f"{tmp_path}/table")
    assert spark.read.parquet(f"{tmp_path}/table").count() == 1


def test_archive_location_is_configurable(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SUPERSEDED_SETTING, f"{tmp_path}/archive")
    for row_count in (1, 2):
        write_table(session.range(row_count), f"{tmp_path}/out/table")
    assert [child.name for child in (tmp_path / "out").iterdir()] == ["table"]
    assert len(list(tmp_path.glob(f"archive/table-*/{NOT_CURRENT_MARKER}"))) == 1


def test_interrupted_publish_leaves_one_version_of_each_file(
    spark, tmp_path, monkeypatch
):
    def publish(value):
        reports_df = reports(spark, value, "abcdef")
        publish_reports(reports_df, reports_df.select("source_file"), str(tmp_path))

    def failing_replace_file(staged_path, target_path, archive):
        if Path(target_path).name.startswith("d-"):
            raise RuntimeError("made-up failure")
        replacement.replace_file(staged_path, target_path, archive)

    publish("old")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(workbook_sink, "replace_file", failing_replace_file)
        publish("new")
    actual = sorted(read_workbook_values(tmp_path).collect())
    assert [row.nom for row in actual] == list("abcdef") and actual[3].valeur == "old"
    publish("new")
    assert_rows_equal(
        read_workbook_values(tmp_path), [(source, "new") for source in "abcdef"]
    )
    archived_names = {
        read_sheet_rows(path.read_bytes())[1][0]
        for path in tmp_path.rglob("*.superseded")
    }
    assert archived_names == set("abcdef")


def test_rosters_are_enriched_into_a_shared_folder_and_merged(spark, tmp_path):
    folder = tmp_path / "results"

    def enrich(value_millions, run_time, **rosters):
        search_html = search_page(("Luc Marre", "/p/1", f"{value_millions} mio. €"))
        search_pages_df = table(
            spark, "search_pages", [{"url": search_url("marre"), "html": search_html}]
        )
        profile = {"url": f"{SITE_ROOT}/p/1", "html": profile_page("1/2/1996", None)}
        page_dfs = search_pages_df, table(spark, "profile_pages", [profile])
        run_config = Run(f"{tmp_path}/run", run_time)
        return enrich_into_folder(
            files(spark, **rosters), *page_dfs, SITE, run_config, str(folder)
        )

    (folder / "_mine").mkdir(parents=True)
    (folder / "_mine/own.xlsx").write_bytes(
        user_workbook := workbook(CONSOLIDATED_COLUMNS, ["x" * 80])
    )
    luc_roster = workbook(["NOM"], ["Luc Marre"])
    enrich(
        99,
        NOON - timedelta(1),
        stays=luc_roster,
        replaced=luc_roster,
        emptied=luc_roster,
    )
    rerun_rosters = {
        "replaced": workbook(["NOM"], ["Léo"], ["Luc Marre"], ["MARRE Luc"])
    }
    rerun_rosters |= {"emptied": workbook(["NOM"]), "broken": b"made-up junk"}
    result = enrich("1,5", NOON, **rerun_rosters)
    assert (result.figures["files_read"], result.figures["files_failed"]) == (2, 1)

    manifest_row = result.rows.where("workbook = 'replaced.xlsx'").first()
    headers, flagged, matched, _ = read_first_sheet_cells(
        Path(manifest_row.output_path).read_bytes()
    ).values()
    assert list(headers.values()) == list(REPORT_HEADERS.values())
    assert flagged == {1: "Léo", 4: "08/01/2025", 8: "A verifier"} and matched[5] == 1.5
    assert (manifest_row.highlighted_rows, manifest_row.widths[0]) == (
        1,
        len("Luc Marre") + 2,
    )

    def get_file_mtimes():
        return {
            name: (folder / name).stat().st_mtime_ns
            for name in list_files_recursive(folder)
        }

    mtimes_before = get_file_mtimes()
    enrich("1,5", NOON, **rerun_rosters)
    assert (
        get_file_mtimes() == mtimes_before
        and (folder / "_mine/own.xlsx").read_bytes() == user_workbook
    )
    assert len(list(folder.rglob("*.xlsx"))) == 4

    merged = merge_folder(str(folder), f"{tmp_path}/results-final")
    expected = [("Luc Marre", "99", 1), ("Luc Marre", "1.5", 2), ("Léo", None, 1)]
    assert_rows_equal(
        merged.rows.select("nom", "valeur", "copies"), [*expected, ("x" * 80, None, 1)]
    )
    (consolidated_path,) = merged.figures.pop("consolidated_workbooks")
    assert merged.figures == {"files_read": 4, "files_failed": 0, "final_rows": 4}
    assert b'width="50"' in zipfile.ZipFile(consolidated_path).read(
        "xl/worksheets/sheet1.xml"
    )
    with pytest.raises(OutputInsideInputError):
        merge_folder(str(folder), f"{folder}/final")
