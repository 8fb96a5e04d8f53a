"""Tests for batch job outputs, idempotency and failure recovery."""

import json
from datetime import date, datetime, time, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from rosterlink.operators.frames import MissingColumnsError
from rosterlink.plans import consolidation, enrichment, reordering, repair, store
from rosterlink.plans.enrichment import Run
from rosterlink.queries.settings import SITE
from rosterlink.schemas import CONSOLIDATED_HEADERS, REPORT_HEADERS, RESULT_FIELDS
from tests.builders import (
    NOON,
    RawXmlCell,
    catalog,
    files,
    profile_page,
    roster,
    search_page,
    table,
    workbook,
)
from tests.model.rules import SITE_ROOT, search_url
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    fail_on_read,
    list_files_recursive,
    read_first_sheet_cells,
    read_parquet_rows,
    collect_rows,
    read_sheet_rows,
)

REPORT_COLUMNS = list(REPORT_HEADERS.values())
CONSOLIDATED_COLUMNS = list(CONSOLIDATED_HEADERS.values())
OUTCOME_COLUMNS = ["outcome", "error_text"]
TODAY = "08/01/2025"


def read_quarantine_rows(output_dir):
    columns = ["file_path", "reason", "missing_columns", "error_text"]
    return sorted(
        row[:2] for row in read_parquet_rows(output_dir / "quarantine", columns)
    )


def test_enriches_workbooks_from_pages(cluster_like, tmp_path):
    page = search_page(
        ("Émile Varnier", "/p/1", "12,50 mio. €"),
        ("Luc Marre", "/p/2", "-", "Fin de carrière"),
    )
    searches = [
        {"url": search_url(text), "html": page} for text in ("varnier", "marre")
    ]
    profile = profile_page("25 août 1996", "30 juin 2027")
    profiles = [
        {"url": f"{SITE_ROOT}/p/{number}", "html": profile} for number in (1, 2)
    ]
    page_dfs = table(cluster_like, "search_pages", searches), table(
        cluster_like, "profile_pages", profiles
    )
    previous_roster_df = roster(cluster_like, "Luc Marre", "Nom Précédent")
    enrichment.enrich_from_pages(
        previous_roster_df, *page_dfs, SITE, Run(str(tmp_path), NOON - timedelta(1))
    )

    roster_files_df = files(
        cluster_like,
        b=workbook(["NOM"], ["Luc Marre"], ["Léo"]),
        a=workbook(["CLUB", "NOM"], ["FC", "VARNIER Emile"]),
        c=workbook(["Nom"]),
        d=b"made-up junk",
    )
    result = enrichment.enrich_workbooks(
        roster_files_df, *page_dfs, SITE, Run(str(tmp_path), NOON)
    )

    birth_date = "25 août 1996"
    flagged_row = ("Léo", "", "", TODAY, None, "", "", "A verifier")
    assert read_parquet_rows(tmp_path / "report", REPORT_COLUMNS) == [
        (
            "Émile Varnier",
            "Varnier Émile",
            birth_date,
            TODAY,
            12.5,
            "VARNIER Émile",
            "30 juin 2027",
            None,
        ),
        (
            "Luc Marre",
            "Marre Luc",
            birth_date,
            TODAY,
            -1,
            "MARRE Luc",
            "fin de carriere",
            None,
        ),
        flagged_row,
    ]
    review_rows = read_parquet_rows(
        tmp_path / "review",
        [*REPORT_COLUMNS, "source_file", "row_index", *OUTCOME_COLUMNS],
    )
    assert review_rows == [(*flagged_row, "b.xlsx", 1, "short", None)]
    assert read_quarantine_rows(tmp_path) == [
        ("c.xlsx", "missing_columns"),
        ("d.xlsx", "unreadable"),
    ]
    expected_metrics = dict(
        files_read=2, files_failed=2, reduced_names=0, rows=3, matched=2, to_review=1
    )
    assert result.figures == expected_metrics
    assert json.loads((tmp_path / "enrichment.json").read_text()) == result.figures
    stored_df = store.result_store(cluster_like, str(tmp_path)).read()
    refreshed_rows = [(name, NOON) for name in ("Luc Marre", "Léo", "VARNIER Emile")]
    unchanged_row = ("Nom Précédent", NOON - timedelta(1))
    assert_rows_equal(
        stored_df.select("input_name", "resolved_at"), [*refreshed_rows, unchanged_row]
    )


def test_jobs_raise_on_missing_columns(spark, tmp_path):
    invalid_df = roster(spark, "Luc").withColumnRenamed("nom", "Nom")
    output_dir = str(tmp_path)
    pages_df = table(spark, "search_pages", [])
    reports_df = table(spark, "report_rows", [])
    for column, job in (
        (
            "nom",
            lambda: enrichment.enrich_from_catalog(
                invalid_df, catalog(spark), Run(output_dir)
            ),
        ),
        (
            "nom",
            lambda: enrichment.enrich_from_pages(
                invalid_df, pages_df, pages_df, SITE, Run(output_dir)
            ),
        ),
        ("nom", lambda: reordering.add_reordered_name_to_table(invalid_df, output_dir)),
        (
            "nom2",
            lambda: consolidation.consolidate_tables(
                [reports_df, reports_df.drop("nom2")], output_dir
            ),
        ),
    ):
        with pytest.raises(MissingColumnsError, match=f" {column};"):
            job()
    assert not list(tmp_path.iterdir())


def test_restarted_enrichment_reuses_stored_results(spark, tmp_path, monkeypatch):
    roster_df = roster(spark, "Luc Marre", "Noe Martin", "Ana Belmont", None)
    catalog_df = catalog(spark, "Luc Marre", ("Noé Martin", 2), ("Ana Belmont", 3))
    age_seconds = {"Luc Marre": 3600, "Noe Martin": 3601, "Absent Desrosters": 9999}
    rows = [
        {
            "input_name": name,
            "matched_name": "Ancien",
            "resolved_at": NOON - timedelta(seconds=age),
        }
        for name, age in age_seconds.items()
    ]
    stored_df = table(spark, "result_store", rows)
    baseline = enrichment.enrich_incrementally(
        roster_df, catalog_df, stored_df, Run(f"{tmp_path}/whole", NOON)
    )
    expected = [
        ("Ancien", True),
        ("Noé Martin", False),
        ("Ana Belmont", False),
        (None, False),
    ]
    assert_rows_equal(baseline.rows.select("nom", "from_store"), expected)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(enrichment, "deliver", lambda *_, **__: 1 / 0)
        enrichment.enrich_incrementally(
            roster_df, catalog_df, stored_df, Run(f"{tmp_path}/broken", NOON)
        )
    # Use an empty catalog so that any name that is rematched instead of reused goes to review.
    resumed = enrichment.enrich_incrementally(
        roster_df, catalog(spark), stored_df, Run(f"{tmp_path}/broken", NOON)
    )

    assert_rows_equal(resumed.rows, collect_rows(baseline.rows))
    baseline_store, resumed_store = (
        store.result_store(spark, f"{tmp_path}/{run}") for run in ("whole", "broken")
    )
    assert_rows_equal(resumed_store.read(), collect_rows(baseline_store.read()))
    assert baseline_store.read().columns == list(RESULT_FIELDS)
    timestamps = {
        name: NOON - timedelta(seconds=age) for name, age in age_seconds.items()
    }
    timestamps |= {"Noe Martin": NOON, "Ana Belmont": NOON}
    assert_rows_equal(
        baseline_store.read().select("input_name", "resolved_at"), timestamps.items()
    )


def test_merge_log_creates_store_and_is_atomic_and_idempotent(spark, tmp_path):
    def make_log(*name_pairs):
        return table(
            spark,
            "result_log",
            [{"input_name": a, "matched_name": b} for a, b in name_pairs],
        )

    def upsert(log_df):
        return store.merge_log(log_df, str(tmp_path)).select(
            "input_name", "matched_name", "merge_action"
        )

    assert_rows_equal(
        upsert(make_log("ax", "bx")), [("a", "x", "inserted"), ("b", "x", "inserted")]
    )
    with pytest.raises(Exception, match="made-up failure"):
        upsert(fail_on_read(make_log("by", "cy")))
    stored_df = store.result_store(spark, str(tmp_path)).read()
    assert_rows_equal(stored_df.select("input_name", "matched_name"), ["ax", "bx"])
    expected = [("a", "x", "kept"), ("b", "y", "replaced"), ("c", "y", "inserted")]
    assert_rows_equal(upsert(make_log("by", "cy")), expected)
    assert_rows_equal(
        upsert(make_log("by", "cy")).drop("merge_action"), ["ax", "by", "cy"]
    )


def test_consolidates_workbooks_in_first_occurrence_order(cluster_like, tmp_path):
    report_files_df = files(
        cluster_like,
        b=workbook(
            [*CONSOLIDATED_COLUMNS[::-1], "AUTRE"],
            ["X", 1, TODAY, "25 août 1996", "X"],
            [*"X1?", None, "A"],
        ),
        a=workbook(
            CONSOLIDATED_COLUMNS,
            ["Y", "inconnue"],
            ["X", "25/08/1996", TODAY, 1.0, "X"],
        ),
        c=workbook(CONSOLIDATED_COLUMNS[:4]),
        d=b"made-up junk",
    )
    for _ in range(2):
        result = consolidation.consolidate_workbooks(
            report_files_df, str(tmp_path), "csv"
        )
    assert read_csv_rows(tmp_path / "consolidated", CONSOLIDATED_COLUMNS) == [
        ("Y", "", "", "", ""),
        ("X", "25 août 1996", TODAY, "1", "X"),
        ("A", "", "?", "1", "X"),
    ]
    assert read_quarantine_rows(tmp_path) == [
        ("c.xlsx", "missing_columns"),
        ("d.xlsx", "unreadable"),
    ]
    assert result.figures == {"files_read": 2, "files_failed": 2, "final_rows": 3}


def test_consolidate_tables_unions_by_name_and_is_idempotent(spark, tmp_path):
    first_df = table(
        spark, "report_rows", [{"nom": "X", "dob": "1/2/1996"}, {"nom2": "X"}]
    )
    second_df = table(
        spark, "report_rows", [{"source_file": "b", "nom": "X", "dob": "1996-02-01"}]
    )
    result = consolidation.consolidate_tables(
        [first_df, second_df.select(second_df.columns[::-1])], str(tmp_path)
    )
    assert_rows_equal(
        result.rows.select("nom", "dob", "copies"),
        [("X", "1 février 1996", 2), (None, None, 1)],
    )
    rerun_result = consolidation.consolidate_tables([result.rows], str(tmp_path))
    assert result.figures == rerun_result.figures == {"final_rows": 2}


def test_merge_load_inserts_only_new_rows_and_is_safe_to_retry(spark, tmp_path):
    def make_load(*names):
        return table(spark, "report_rows", [{"nom": name} for name in names])

    consolidation.merge_load(make_load("A", None), str(tmp_path), 1)
    with pytest.raises(Exception, match="made-up failure"):
        consolidation.merge_load(fail_on_read(make_load("B")), str(tmp_path), 2)
    assert consolidation.get_loads_table(spark, str(tmp_path)).read().count() == 2
    for _ in range(2):
        merged_df = consolidation.merge_load(
            make_load(None, "", "A", "B"), str(tmp_path), 2
        )
        assert_rows_equal(
            merged_df.select("nom", "load_number"),
            [("A", 1), (None, 1), ("", 2), ("B", 2)],
        )


def test_refresh_history_is_idempotent_on_same_day(spark, tmp_path):
    inputs = roster(spark, "Luc Marre", "Léo", ""), catalog(spark, ("Luc Marre", 3))
    history_df = table(spark, "report_rows", [{"nom": "Léo", "run_date": TODAY}])
    first_run = consolidation.refresh_history(
        *inputs, history_df, Run(str(tmp_path), NOON)
    )
    expected = [
        ("Léo", None, TODAY, None, None),
        ("Luc Marre", None, TODAY, "3", "MARRE Luc"),
        (None, None, TODAY, None, None),
    ]
    assert (
        read_parquet_rows(tmp_path / "consolidated", CONSOLIDATED_COLUMNS) == expected
    )
    assert len(read_parquet_rows(tmp_path / "report", REPORT_COLUMNS)) == 3
    second_run = consolidation.refresh_history(
        *inputs, first_run.rows, Run(str(tmp_path), NOON)
    )
    assert_rows_equal(
        read_parquet_rows(tmp_path / "consolidated", CONSOLIDATED_COLUMNS), expected
    )
    assert second_run.rows.where("is_new").isEmpty()


def test_writes_reordered_names_standalone_or_to_workbook_copies(
    cluster_like, tmp_path
):
    roster_files_df = files(
        cluster_like,
        b=workbook(
            ["NOM_INVERSE", "CLUB", "NOM"],
            ["vieux", "FC", "Jan van Oster"],
            [],
            [1, 2, 3],
        ),
        a=workbook(["NOM", "VU LE"], ["Tavinho", date(2024, 2, 3)]),
        c=workbook(["NOM"]),
        d=workbook(["CLUB"]),
    )
    reordering.reorder_names_only(roster_files_df, f"{tmp_path}/names")
    names = read_parquet_rows(tmp_path / "names/reordered", ["NOM"])
    assert names == [("TAVINHO ",), ("VAN OSTER Jan",), (None,), ("3",)]

    reordering.add_reordered_name_to_workbooks(roster_files_df, str(tmp_path))
    rows_a, rows_b, rows_c = (
        read_sheet_rows(path.read_bytes())
        for path in sorted((tmp_path / "reordered").iterdir())
    )
    assert rows_a == [
        ["NOM", "NOM_INVERSE", "VU LE"],
        ["Tavinho", "TAVINHO ", "2024-02-03 00:00:00"],
    ]
    assert rows_b[:2] == [
        ["CLUB", "NOM", "NOM_INVERSE"],
        ["FC", "Jan van Oster", "VAN OSTER Jan"],
    ]
    assert rows_b[2:] == [[], ["2", "3", "3"]] and rows_c == [["NOM", "NOM_INVERSE"]]
    for output_dir in (tmp_path, tmp_path / "names"):
        assert read_quarantine_rows(output_dir) == [("d.xlsx", "missing_columns")]


def test_workbook_export_preserves_paths_and_cell_types_and_overwrites_on_rerun(
    spark, tmp_path
):
    temporal_cells = [
        RawXmlCell(f' s="1"><v>{serial}</v>') for serial in (35302.75, 0.5, 59)
    ]
    content = workbook(
        ["NOM", 2024, *"ABCDEF"],
        [3, "12.5", 12.5, True, date(2024, 2, 3), *temporal_cells],
    )
    paths = ["é/_a.XLS", "b.xlsx", "b.xlsx/c.xlsx", "../d.xlsx", f"{'e' * 300}.xlsx"]
    roster_files_df = table(
        spark,
        "roster_files",
        [{"file_path": path, "file_bytes": content} for path in paths],
    )
    reordering.export_workbook_copies(roster_files_df, str(tmp_path), "copies")
    assert list_files_recursive(tmp_path / "copies") == sorted(paths[:2])
    assert read_quarantine_rows(tmp_path) == sorted(
        (path, "unusable_path") for path in paths[2:]
    )
    headers, cells = read_first_sheet_cells(
        (tmp_path / "copies/b.xlsx").read_bytes()
    ).values()
    temporal_cells = [
        datetime(2024, 2, 3),
        datetime(1996, 8, 25, 18),
        time(12),
        datetime(1900, 2, 28),
    ]
    assert repr(list(cells.values())) == repr(
        [3.0, 3.0, "12.5", 12.5, True, *temporal_cells]
    )
    assert headers[3] == 2024.0

    rerun_files_df = files(spark, a=content, b=b"made-up junk")
    reordering.export_workbook_copies(
        rerun_files_df, str(tmp_path), "copies", expr("'new-' || source_file")
    )
    assert list_files_recursive(tmp_path / "copies") == ["new-a.xlsx"]
    for input_df, expected_count in (
        (roster_files_df, len(paths)),
        (rerun_files_df, 1),
    ):
        reordering.add_reordered_name_to_workbooks(input_df, str(tmp_path))
        assert len(list_files_recursive(tmp_path / "reordered")) == expected_count


def test_preserves_row_order_across_uneven_part_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    names = [f"n{number}" for number in range(1110)]
    for part, part_names in enumerate((names[:10], names[10:1010], names[1010:])):
        pq.write_table(pa.table({"nom": part_names}), tmp_path / f"in/{part}.parquet")
    reordering.add_reordered_name_to_table(
        spark.read.parquet(f"{tmp_path}/in"), str(tmp_path)
    )
    output_rows = read_parquet_rows(tmp_path / "reordered", ["nom", "nom_inverse"])
    assert [name for name, _ in output_rows] == names


def test_logs_lookup_outcomes_and_reuses_fresh_results(spark, tmp_path):
    page = search_page(("Émile Varnier", "/p/1", "1 K"), ("Luc Marre", "/p/2", "1 K"))
    searches = [
        {"url": search_url(text), "html": page} for text in ("varnier", "marre")
    ]
    page_dfs = table(spark, "search_pages", searches), table(spark, "profile_pages", [])
    stored_df = table(
        spark, "result_store", [{"input_name": "Luc Marre", "matched_name": "Ancien"}]
    )
    roster_df = roster(
        spark, "Emile Varnier", "Luc Marre", None, "a b c d e f g", "a b c d e f g"
    )
    for _ in range(2):
        result = enrichment.enrich_from_pages(
            roster_df, *page_dfs, SITE, Run(str(tmp_path), NOON), stored_df
        )
        log_df = enrichment.write_lookup_summaries(spark, str(tmp_path))

    outcomes = ["no_profile", "reused", "no_name", "no_match", "no_match"]
    assert_rows_equal(log_df.select("row_index", "outcome"), enumerate(outcomes))
    assert result.figures == {
        "reduced_names": 1,
        "rows": 5,
        "matched": 1,
        "to_review": 4,
    }
    failures_df = spark.read.parquet(f"{tmp_path}/failures").select(
        "input_name", "error_text"
    )
    assert failures_df.count() == 4
    assert ("Emile Varnier", f"Profil non capturé : {SITE_ROOT}/p/1") in collect_rows(
        failures_df
    )
    summaries_df = spark.read.parquet(f"{tmp_path}/summaries")
    assert_rows_equal(
        summaries_df.select("processed", "matched", "with_error"), [(5, 1, 4)]
    )
    written_df = store.result_store(spark, str(tmp_path)).read()
    assert_rows_equal(
        written_df.select("input_name"), [("Emile Varnier",), ("a b c d e f g",)]
    )


def test_catalog_from_pages_prefers_most_frequent_homonym_and_requires_profile(
    spark, tmp_path
):
    first = ("Luc Marre", "/p/1", "1 mio.")
    second = ("Luc Marre", "/p/2", "2 mio.")
    retired = "Noé Martin", "/p/3", "-", "Fin de carrière"
    searches = [{"url": "a", "html": search_page(first, second, retired)}]
    searches.append({"url": "b", "html": search_page(second)})
    profiles = [
        {"url": f"{SITE_ROOT}/p/{n}", "html": profile_page(f"{n} mai 1990", None)}
        for n in (1, 2)
    ]
    page_dfs = table(spark, "search_pages", searches), table(
        spark, "profile_pages", profiles
    )
    catalog_df = store.build_catalog(*page_dfs, SITE, str(tmp_path))
    roster_df = roster(spark, "Luc Marre", "Noé Martin")
    report_df = enrichment.enrich_from_catalog(
        roster_df, catalog_df, Run(str(tmp_path))
    ).rows
    assert_rows_equal(
        report_df.select("dob", "controle"), [("2 mai 1990", None), ("", "A verifier")]
    )


def test_repair_uses_value_as_of_run_date_and_leaves_other_rows_unchanged(
    spark, tmp_path
):
    matched_row = {"nom": "Luc Marre", "dob": "1/2/1996"}
    flagged_row = {"nom": "MARRE Luc", "controle": "A verifier"}
    rows = [
        matched_row | {"valeur": "3"},
        flagged_row,
        matched_row | {"valeur": "9"},
        flagged_row,
    ]
    rows = [
        row | {"run_date": f"0{day}/01/2024"} for row, day in zip(rows, (2, 3, 4, 1))
    ]
    player = {"player_name": "Luc Marre", "birth_date": "1 févr. 1996"}
    catalog_df = table(spark, "player_catalog", [player])
    inputs = (
        table(spark, "report_rows", rows),
        catalog_df,
        table(spark, "reviewed_pairs", []),
    )
    assert repair.repair_reports(*inputs, str(tmp_path)).figures == {
        "flagged": 2,
        "repaired": 1,
    }
    before = [(*row[:-1], NOON.replace(tzinfo=None)) for row in collect_rows(inputs[0])]
    after = read_parquet_rows(tmp_path / "repaired", inputs[0].columns)
    assert after[1][2:9] == (
        *player.values(),
        "03/01/2024",
        "3",
        "MARRE Luc",
        None,
        None,
    )
    assert after[:1] + after[2:] == before[:1] + before[2:]
    review_rows = read_parquet_rows(
        tmp_path / "review", [*inputs[0].columns, "link_source"]
    )
    assert review_rows == [(*before[3], "automatic")]
