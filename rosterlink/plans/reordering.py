"""Jobs that reorder names as "FAMILY Given". Results go to `<output>/reordered` by default."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from rosterlink.functions.names import surname_first
from rosterlink.operators.frames import aggregate, sort_by_input_order
from rosterlink.operators.joins import lookup_join
from rosterlink.operators.names import (
    insert_surname_first,
    insert_surname_first_in_sheets,
)
from rosterlink.plans.delivery import JobResult, deliver, finish_job, quarantine
from rosterlink.schemas import ORIGIN_COLUMNS, ROSTER_HEADERS
from rosterlink.sources.scratch import materialize, materialize_with_counts
from rosterlink.sources.sheet_decoding import CELL_TYPES, TEXT
from rosterlink.sources.tables import sort_by_file_position, write_table
from rosterlink.sources.workbook_sink import (
    is_valid_file_name,
    make_unique_file_name,
    write_workbooks,
)
from rosterlink.sources.workbooks import (
    HEADER_ROW,
    Workbooks,
    read_whole_sheets,
    read_workbooks,
)


def reorder_names_only(
    files: DataFrame | str, output: str, file_format: str = "parquet"
) -> JobResult:
    """Write the reordered names from a folder or file table of rosters as a single NOM column.

    Numeric, date and boolean cells are passed through as text.
    """
    workbooks, file_counts = quarantine(read_workbooks(files, ROSTER_HEADERS), output)
    reordered = when(col("is_name"), surname_first("nom")).otherwise(col("nom"))
    rows = sort_by_input_order(workbooks.rows(f"cell_types[0] = {TEXT} AS is_name"))
    names, counts = materialize_with_counts(
        rows.select(*ORIGIN_COLUMNS, reordered.alias("nom")), rows="true"
    )
    write_metrics = deliver(names, ROSTER_HEADERS, f"{output}/reordered", file_format)
    return finish_job("reordering", output, names, file_counts | counts | write_metrics)


def add_reordered_name_to_table(
    df: DataFrame,
    output: str,
    name_column: str = "nom",
    new_column: str = "nom_inverse",
    file_format: str = "parquet",
) -> JobResult:
    """Write any table with the reordered name inserted after its name column.

    Rows are sorted by the origin columns if present, otherwise by position in the source files.
    """
    df = (
        sort_by_input_order(df)
        if set(ORIGIN_COLUMNS) <= set(df.columns)
        else sort_by_file_position(df)
    )
    result = insert_surname_first(df, name_column, new_column)
    result, counts = materialize_with_counts(result, rows="true")
    headers = {column: column for column in result.columns}
    write_metrics = deliver(result, headers, f"{output}/reordered", file_format)
    return finish_job("reordering", output, result, counts | write_metrics)


def _resolve_output_names(workbooks: Workbooks, name: Column) -> DataFrame:
    """Return (source_file, file_name) for each readable workbook, with null for unusable names.

    Unusable names escape the folder, collide with an earlier file's, or nest under another copy.
    """
    sources = workbooks.records.where(
        f"row_index = {HEADER_ROW} AND error_text IS NULL"
    )
    requested = sources.select("source_file", name.alias("file_name")).where(
        is_valid_file_name(name)
    )
    deduplicated = materialize(
        aggregate(requested, ["file_name"], source_file="min(source_file)")
    )
    parent_paths_sql = (
        "transform(split(file_name, '/'), (_, n) -> substring_index(file_name, '/', n))"
    )
    parent_paths = deduplicated.selectExpr(
        "source_file", f"explode({parent_paths_sql}) AS file_name"
    )
    assigned_names = deduplicated.select("file_name")
    path_conflicts = lookup_join(
        parent_paths, assigned_names, ["file_name"], ["source_file"], "inner"
    )
    valid_names = deduplicated.join(path_conflicts, "source_file", "left_anti")
    return sources.select("source_file").join(valid_names, "source_file", "left")


def _write_copies(
    sheets: DataFrame, file_names: DataFrame, output: str, folder: str
) -> None:
    # Each sheet was read from a single workbook, so it never needs splitting into volumes.
    output_rows = lookup_join(
        sheets, file_names, ["source_file"], ["row_index"], "inner"
    ).selectExpr(
        "source_file AS workbook",
        "file_name",
        "0L AS volume",
        "row_index AS position",
        "false AS highlighted",
        "headers",
        "cells",
        "cell_types",
    )
    write_table(
        write_workbooks(output_rows, f"{output}/{folder}"), f"{output}/manifest"
    )


def add_reordered_name_to_workbooks(files: DataFrame | str, output: str) -> JobResult:
    """Copy each roster workbook, inserting NOM_INVERSE after NOM and preserving other columns.

    Copies keep the source path and cell types; a name is generated if that path is unusable.
    `<output>/manifest` lists the copies. The result has one row per cell, excluding headers.
    """
    workbooks, file_counts = quarantine(read_whole_sheets(files, ["NOM"]), output)
    sheets = insert_surname_first_in_sheets(workbooks.sheets())
    source_file = col("source_file")
    file_names = _resolve_output_names(workbooks, source_file)
    file_names = file_names.withColumn(
        "file_name", coalesce("file_name", make_unique_file_name(source_file))
    )
    _write_copies(sheets, file_names, output, "reordered")
    cells = sheets.selectExpr(
        *ORIGIN_COLUMNS, "posexplode(arrays_zip(headers, cells)) AS (at, cell)"
    )
    columns = "at AS column_pos", "cell.headers AS header", "cell.cells AS cell_text"
    return finish_job(
        "reordering", output, cells.selectExpr(*ORIGIN_COLUMNS, *columns), file_counts
    )


def export_workbook_copies(
    files: DataFrame | str,
    output: str,
    folder: str = "reordered",
    name: Column | None = None,
) -> JobResult:
    """Write copies like `add_reordered_name_to_workbooks`, under exact names, and read them back.

    `name` is an expression over source_file that gives a copy's path in `<output>/<folder>`; it
    defaults to the source path. Files with an unusable output name are quarantined. The result has
    one row per non-null cell of the written files, including headers, with the cell's type.
    """
    workbooks, metrics = read_whole_sheets(files, ["NOM"]).materialized()
    file_names = _resolve_output_names(
        workbooks, col("source_file") if name is None else name
    )
    file_names, unnamed_counts = materialize_with_counts(
        file_names, files_unnamed="file_name IS NULL"
    )
    rejected = file_names.where("file_name IS NULL").selectExpr(
        "source_file",
        "'unusable_path'",
        "NULL",
        "'No copy can have the name chosen for this file'",
    )
    write_table(workbooks.quarantine().union(rejected), f"{output}/quarantine")
    file_names = file_names.where("file_name IS NOT NULL")
    _write_copies(
        insert_surname_first_in_sheets(workbooks.sheets()), file_names, output, folder
    )

    copies = read_whole_sheets(f"{output}/{folder}", ["NOM"]).materialized()[0].sheets()
    copies = copies.withColumnRenamed("source_file", "file_name")
    cells = lookup_join(copies, file_names, ["file_name"], ["row_index"]).selectExpr(
        "*", "posexplode(coalesce(cells, headers)) AS (column_pos, cell_text)"
    )
    cells = cells.where("cell_text IS NOT NULL").select(
        "source_file",
        concat(lit(f"{folder}/"), "file_name").alias("output_file"),
        (col("row_index") + 2).alias("sheet_row"),
        "column_pos",
        lit(list(CELL_TYPES))[expr("int(cell_types[column_pos])")].alias("cell_type"),
        "cell_text",
    )
    return finish_job("reordering", output, cells, metrics | unnamed_counts)
