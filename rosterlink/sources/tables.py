"""Read and write Parquet and CSV tables."""

from collections.abc import Iterable
from contextlib import nullcontext
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct
from pyspark.sql.types import StringType, StructField, StructType

from rosterlink.schemas import ORIGIN_COLUMNS, REPORT_HEADERS, TABLE_SCHEMAS
from rosterlink.sources.filesystem import exists, file_size, warn_if_machine_local
from rosterlink.sources.replacement import resolve_readable_path, replacing

# RFC 4180 quoting with no whitespace trimming. An explicit line separator prevents carriage returns
# inside values from being parsed as line endings.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_DIALECT}

# On-disk bytes per core below which a shuffle is worthwhile, for expressions (light work) and
# parsing (heavy work).
LIGHT_WORK_BYTES = 2 * 1024 * 1024
HEAVY_WORK_BYTES = 64 * 1024 * 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table from `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        resolve_readable_path(spark, f"{folder}/{name}.parquet")
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, even if its replacement was interrupted."""
    return spark.read.parquet(resolve_readable_path(spark, path))


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet table of roster or report rows, including job outputs.

    Report headers are mapped to column names. If either origin column is missing, both are
    populated from the file path and row index.
    """
    df = read_parquet(spark, path)
    if not set(ORIGIN_COLUMNS) <= set(df.columns):
        origin_exprs = (col("_metadata.file_path"), col("_metadata.row_index"))
        df = df.withColumns(dict(zip(ORIGIN_COLUMNS, origin_exprs)))
    column_by_header = {header: column for column, header in REPORT_HEADERS.items()}
    return df.toDF(*(column_by_header.get(column, column) for column in df.columns))


def sort_by_file_position(df: DataFrame) -> DataFrame:
    """Sort a file scan by file path and row position. Other DataFrames are returned unchanged.

    Without this sort, Spark scans the largest files first.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df
    metadata_fields = df.select(metadata).schema[0].dataType.names
    row_index = (
        metadata["row_index"]
        if "row_index" in metadata_fields
        else monotonically_increasing_id()
    )
    sort_key = struct(metadata["file_path"], metadata["file_block_start"], row_index)
    return (
        df.withColumn("_stored_at", sort_key).orderBy("_stored_at").drop("_stored_at")
    )


def text_schema(columns: Iterable[str]) -> StructType:
    return StructType([StructField(column, StringType()) for column in columns])


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by `write_table`. Columns match by position; null strings become empty."""
    return (
        spark.read.schema(schema)
        .options(**CSV_DIALECT)
        .csv(resolve_readable_path(spark, path))
        .fillna("")
    )


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write `df` in its current row order, using `replacing` if a table already exists."""
    spark = df.sparkSession
    warn_if_machine_local(spark, path)
    table_exists = exists(spark, resolve_readable_path(spark, path))
    with replacing(spark, path) if table_exists else nullcontext(path) as folder:
        df.write.save(folder, file_format, "append", **_FORMAT_OPTIONS[file_format])


def write_with_counts(
    df: DataFrame, path: str, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write Parquet with `write_table`; return the written rows and a count per SQL condition."""
    observation = Observation()
    count_exprs = (
        expr(f"count_if({sql}) AS {name}") for name, sql in conditions.items()
    )
    write_table(df.observe(observation, *count_exprs), path)
    return df.sparkSession.read.schema(df.schema).parquet(path), dict(observation.get)


def repartition_if_needed(
    df: DataFrame, min_bytes_per_core: int = LIGHT_WORK_BYTES
) -> DataFrame:
    """Repartition across all cores before expensive per-row work.

    Only shuffles inputs whose files are too few and too small for the scan to use every core.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not 0 < len(files) < num_cores:
        return df
    total_bytes = sum(file_size(spark, unquote(path)) for path in files)
    return (
        df.repartition(num_cores)
        if total_bytes < num_cores * min_bytes_per_core
        else df
    )
