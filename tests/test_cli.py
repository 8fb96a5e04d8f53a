import json

import pytest

from rosterlink.cli import main
from rosterlink.schemas import CONSOLIDATED_HEADERS
from rosterlink.streaming.consolidation import WorkbookConsolidation
from tests.builders import workbook
from tests.odd_tables import build_edge_case_tables, write_tables
from tests.support import read_sheet_rows

PAGE_ARGS = "--search-pages @search_pages --profile-pages @profile_pages"


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), build_edge_case_tables())


@pytest.fixture
def run(spark, tables, capsys):
    """Provide a CLI runner that expands @name to a table path and returns the printed metrics."""

    def run_cli(command: str):
        main(
            [
                f"{tables}/{arg[1:]}.parquet" if arg[0] == "@" else arg
                for arg in command.split()
            ]
        )
        return json.loads(capsys.readouterr().out or "null")

    return run_cli


def test_enriches_roster_workbook_and_consolidates_report(run, tmp_path):
    (tmp_path / "liste.xls").write_bytes(
        workbook(["NOM"], ["MARTIN Noe"], ["Léo"], ["Noé Martin"])
    )
    enrich_cmd = f"enrich --workbooks {tmp_path}/liste.xls --catalog @player_catalog --format xlsx"
    metrics = run(
        f"{enrich_cmd} --run-time 2025-01-09T01:00+02:00 --output {tmp_path}/day"
    )
    for table in ("report", "review"):
        assert metrics.pop(f"{table}_workbooks") == [
            f"{tmp_path}/day/{table}/{table}.xlsx"
        ]
    assert metrics == {
        "files_read": 1,
        "files_failed": 0,
        "rows": 3,
        "matched": 2,
        "to_review": 1,
    }

    output_args = f"--format xlsx --workbook-name tout.xlsx --output {tmp_path}/all"
    run(f"consolidate --workbooks {tmp_path}/day/report {output_args}")
    (consolidated_path,) = (tmp_path / "all/consolidated").iterdir()
    assert consolidated_path.name == "tout.xlsx"
    assert read_sheet_rows(consolidated_path.read_bytes()) == [
        list(CONSOLIDATED_HEADERS.values()),
        ["Noe Mertin", "29 février 2000", "08/01/2025", "0.75", "MERTIN Noe"],
        ["Léo", None, "08/01/2025"],
    ]


def test_populates_and_merges_results_folder(run, tmp_path):
    (tmp_path / "liste.xlsx").write_bytes(
        workbook(["NOM"], ["Luc Marre"], ["Léo"], ["Léo"])
    )
    folder_arg = f"--folder {tmp_path}/results"
    source_args = f"--workbooks {tmp_path}/liste.xlsx {PAGE_ARGS} --every-ordering"
    assert (
        run(f"enrich-folder {source_args} {folder_arg} --output {tmp_path}/results")[
            "rows"
        ]
        == 3
    )
    metrics = run(
        f"merge-folder {folder_arg} --workbook-name tout.xlsx --output {tmp_path}/all"
    )
    assert metrics.pop("consolidated_workbooks") == [
        f"{tmp_path}/all/consolidated/tout.xlsx"
    ]
    assert metrics == {"files_read": 1, "files_failed": 0, "final_rows": 2}


def test_enrich_reuses_stored_results_until_they_expire(run, tmp_path):
    enrich_cmd = (
        f"enrich --table @rosters --catalog @player_catalog --output {tmp_path}"
    )
    initial_metrics = run(
        f"{enrich_cmd} --results @result_store --run-time 2026-01-01T00:00"
    )
    strict_cmd = f"{enrich_cmd} --results {tmp_path} --threshold 100"
    assert run(f"{strict_cmd} --run-time 2026-01-01T01:00") == initial_metrics
    assert (
        run(f"{strict_cmd} --run-time 2026-01-01T01:01")["matched"]
        < initial_metrics["matched"]
    )


def test_parquet_outputs_are_accepted_as_inputs(spark, run, tmp_path):
    spark.sql("VALUES ('Noe Martin'), ('Léo') AS t(NOM)").write.parquet(
        f"{tmp_path}/names"
    )
    run(
        f"enrich --table {tmp_path}/names --catalog @player_catalog --output {tmp_path}/day"
    )
    run(f"consolidate --table {tmp_path}/day/report --output {tmp_path}/day")
    input_paths = f"{tmp_path}/day/report {tmp_path}/day/consolidated"
    assert run(f"consolidate --table {input_paths} --output {tmp_path}/all") == {
        "final_rows": 2
    }


@pytest.mark.parametrize(
    "line, written",
    [
        ("enrich --table @rosters --results @result_store", "report review"),
        ("consolidate --table @report_rows @report_rows --lenient", "consolidated"),
        ("merge-load --table @report_rows --load 1", "loads"),
        (
            "reorder --table @player_catalog --name-column player_name --format xlsx",
            "reordered",
        ),
        ("upsert --log @result_log --results @result_store", "store"),
        ("upsert --log @result_log --realign", "slips store"),
        (f"build-catalog {PAGE_ARGS}", "catalog"),
        (f"refresh-catalog --catalog @player_catalog {PAGE_ARGS}", "refreshed"),
        (
            f"enrich --table @rosters --results @result_store --max-expanded-tokens 3 {PAGE_ARGS}",
            "failures lookups report review store summaries",
        ),
        ("export --table @report_rows --format csv", "csv"),
    ],
)
def test_commands_write_expected_tables(run, tmp_path, line, written):
    run(f"{line} --output {tmp_path}")
    assert (
        sorted(path.name for path in tmp_path.iterdir() if path.is_dir())
        == written.split()
    )


def test_predict_scores_pairs_with_trained_model(spark, run, tmp_path):
    metrics = run(
        f"train --verdicts @reviewed_pairs --cutoff 2024-10-01 --output {tmp_path}"
    )
    assert {"accuracy", "threshold_accuracy"} <= metrics.keys()
    run(f"predict --model {tmp_path}/model --table @reviewed_pairs --output {tmp_path}")
    assert "match_probability" in spark.read.parquet(f"{tmp_path}/predictions").columns


def test_writes_surnames_and_model_weights(spark, run, tmp_path):
    input_args = (
        "--table @rosters --catalog @player_catalog --verdicts @reviewed_surnames"
    )
    metrics = run(f"surnames {input_args} --output {tmp_path}")
    surnames_df = spark.read.parquet(f"{tmp_path}/surnames")
    assert surnames_df.count() == metrics["names"]
    assert (
        surnames_df.where("decided_by = 'verdict'").count()
        == metrics["judged_names"]
        > 0
    )
    assert spark.read.parquet(f"{tmp_path}/surname_weights").columns == [
        "slot",
        "weight",
    ]


def test_streaming_upsert_row_count_matches_named_query(spark, run, tables, tmp_path):
    spark.read.parquet(f"{tables}/result_log.parquet").write.parquet(
        f"{tmp_path}/inbox"
    )
    run(f"stream upsert --inbox {tmp_path}/inbox --output {tmp_path}")
    run(f"query latest_results --tables {tables} --output {tmp_path}")
    stream_output_df, query_output_df = (
        spark.read.parquet(f"{tmp_path}/{subpath}")
        for subpath in ("store/*", "latest_results")
    )
    assert stream_output_df.count() == query_output_df.count() > 0


def test_stream_consolidates_workbooks_incrementally(spark, run, tmp_path):
    headers = list(CONSOLIDATED_HEADERS.values())
    file_batches = [
        {"a.xlsx": workbook(headers, ["A"]), "notes.txt": b"-"},
        {"_sub/b.XLS": workbook(headers, ["A"], ["B"]), "c.xlsx": b"made-up junk"},
        {
            "_d.xls": workbook(headers, ["D"]),
            "_sub/.e.xls": workbook(headers, ["E"]),
            "f.xls": b"",
        },
        {},
    ]
    (tmp_path / "in/_sub").mkdir(parents=True)
    for files in file_batches:
        for name, content in files.items():
            (tmp_path / "in" / name).write_bytes(content)
        run(f"stream consolidate --workbooks {tmp_path}/in --output {tmp_path}/out")
    job = WorkbookConsolidation(spark, f"{tmp_path}/out")
    assert sorted(row.nom for row in job.table.read().collect()) == ["A", "B", "D", "E"]
    assert sorted(row.file_path for row in job.quarantine.read().collect()) == [
        "c.xlsx",
        "f.xls",
    ]


@pytest.mark.parametrize(
    "line, message",
    [
        ("enrich --table @rosters", "--catalog"),
        ("enrich --table @rosters --search-pages @search_pages", "--profile-pages"),
        (
            "enrich --table @result_log --catalog @player_catalog",
            "Missing column(s) nom;",
        ),
        ("consolidate --workbooks @absent", "No such file or folder"),
    ],
)
def test_invalid_input_exits_with_error_message(run, capsys, tmp_path, line, message):
    with pytest.raises(SystemExit):
        run(f"{line} --output {tmp_path}")
    assert message in capsys.readouterr().err
