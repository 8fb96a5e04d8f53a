"""Write DataFrames to directories of xlsx workbooks, in parallel on executors."""

import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    forall,
    format_string,
    left,
    lit,
    octet_length,
    regexp_replace,
    right,
    sha2,
    split,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.schemas import COLUMN_PADDING
from rosterlink.session import compute_partitions
from rosterlink.sources.filesystem import (
    in_task,
    make_folder,
    qualify_path,
    warn_if_machine_local,
)
from rosterlink.sources.replacement import (
    replace_file,
    replacing,
    new_archive_path,
    working_folder,
)
from rosterlink.sources.scratch import materialize
from rosterlink.sources.sheet_decoding import MAX_SHEET_ROWS, TEXT
from rosterlink.sources.sheet_encoding import encode_sheets, write_sheet

MAX_DATA_ROWS = MAX_SHEET_ROWS - 1

_VOLUME_KEY = ["workbook", "volume"]
_CONTENT_COLUMNS = ["cells", "cell_types", "highlighted"]
_BUFFER_BYTES = 256 * 1024
_BYTES_PER_CELL = 8
_MAX_NAME_BYTES, _MAX_PATH_BYTES = 255, 3000
_MANIFEST_SCHEMA = pa.schema(
    {
        "workbook": pa.string(),
        "volume": pa.int64(),
        "row_count": pa.int64(),
        "highlighted_rows": pa.int64(),
        "widths": pa.list_(pa.int32()),
        "output_path": pa.string(),
    }
)


def is_valid_file_name(name: Column) -> Column:
    """Return whether `name` is a valid relative file path with no directory traversal."""

    def is_valid_segment(segment: Column) -> Column:
        return octet_length(segment).between(1, _MAX_NAME_BYTES) & ~segment.isin(
            ".", ".."
        )

    is_within_limit = octet_length(name) <= _MAX_PATH_BYTES
    return (
        is_within_limit
        & ~name.contains("\0")
        & forall(split(name, "/"), is_valid_segment)
    )


def make_unique_file_name(source: Column) -> Column:
    """Build a valid, readable file name from any source, with a hash suffix to avoid collisions."""
    stem = regexp_replace(regexp_replace(source, r"\.\w*\z", ""), r"(?U)[^\w-]+", "_")
    digest = left(sha2(source, 256), lit(24))
    return format_string("%s-%s.xlsx", btrim(right(stem, lit(48)), lit("_")), digest)


def _is_volume_start(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return a mask of the rows whose volume key differs from the previous row's."""
    ranks = (pc.rank(rows[key], tiebreaker="dense").to_numpy() for key in _VOLUME_KEY)
    return np.logical_or.reduce(
        [np.append(True, rank[1:] != rank[:-1]) for rank in ranks]
    )


def _rebatch_by_volume(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches so that no volume is split across them. Input must be sorted by volume."""
    buffered = []
    for batch in filter(len, batches):
        with_previous = pa.Table.from_batches(
            [last[-1:] for last in buffered[-1:]] + [batch]
        )
        split_index = np.flatnonzero(_is_volume_start(with_previous))[-1] - bool(
            buffered
        )
        if split_index >= 0 and (split_index or buffered):
            yield pa.Table.from_batches([*buffered, batch[:split_index]])
            buffered, batch = [], batch[split_index:]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_sheets(
    rows: pa.Table, headers: Sequence[str] | None
) -> tuple[list[dict], pa.Table]:
    """Return each volume's metadata, taken from its first row, and a table ordered by `sheet`.

    Each sheet has a header row, followed by its rows with non-null cells in `position` order.
    """
    is_first = _is_volume_start(rows)
    volumes = rows.drop_columns(_CONTENT_COLUMNS).filter(is_first).to_pylist()
    indexed = rows.append_column("sheet", pa.array(np.cumsum(is_first) - 1))
    content = indexed.select([*_CONTENT_COLUMNS, "sheet"])
    has_cells = rows["cells"].is_valid()

    placeholders = (
        content.select(["sheet", "cell_types"]).filter(pc.invert(has_cells)).drop_null()
    )
    type_overrides = {
        row["sheet"]: row["cell_types"] for row in reversed(placeholders.to_pylist())
    }
    header_rows = [headers or volume["headers"] for volume in volumes]
    types = [
        type_overrides.get(sheet, [TEXT] * len(row))
        for sheet, row in enumerate(header_rows)
    ]
    header_data = [header_rows, types, [False] * len(volumes), np.arange(len(volumes))]
    combined = pa.concat_tables([pa.table(header_data, schema=content.schema), content])

    indices = (
        pc.sort_indices(indexed, [("position", "ascending")])
        .to_numpy()
        .astype(np.int64)
    )
    order = np.append(
        np.arange(len(volumes)), indices[has_cells.to_numpy()[indices]] + len(volumes)
    )
    sheet_order = np.argsort(combined["sheet"].to_numpy()[order], kind="stable")
    return volumes, combined.take(order[sheet_order])


def _iter_sheet_stats(sheets: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield each sheet's highlight mask, max text length per column and estimated cell bytes."""
    texts = pc.list_flatten(sheets["cells"])
    last_row_indices = np.flatnonzero(np.diff(sheets["sheet"].to_numpy()))
    cell_offsets = np.cumsum(pc.list_value_length(sheets["cells"]).to_numpy())[
        last_row_indices
    ]
    for highlighted, lengths, sizes in zip(
        np.split(sheets["highlighted"].to_numpy(), last_row_indices + 1),
        np.split(pc.utf8_length(texts).fill_null(0).to_numpy(), cell_offsets),
        np.split(pc.binary_length(texts).fill_null(0).to_numpy(), cell_offsets),
    ):
        max_lengths = lengths.reshape(len(highlighted), -1).max(axis=0)
        yield highlighted, max_lengths, int(sizes.sum()) + _BYTES_PER_CELL * len(sizes)


def _write_volumes(
    sheets: DataFrame,
    folder: str,
    headers: Sequence[str] | None,
    max_width: int | None,
    temp_dir: str,
    commit_file: Callable[[str, str], None],
) -> DataFrame:
    """Write each volume to `temp_dir`, call `commit_file(path, name)`, and return a manifest."""
    spark = sheets.sparkSession
    warn_if_machine_local(spark, folder)
    output_dir = qualify_path(spark, folder).removeprefix("file:")

    def write_volume(meta: dict, chunks: Iterator[pa.Buffer], stats: tuple) -> dict:
        highlighted, max_lengths, cell_bytes = stats
        padded = max_lengths.clip(meta.get("longest") or 0) + COLUMN_PADDING
        widths = padded.clip(0, max_width).tolist()
        stem, suffix = posixpath.splitext(meta["file_name"])
        name = (
            f"{stem}-{meta['volume']:05d}{suffix}"
            if meta["volume"]
            else meta["file_name"]
        )
        temp_path = f"{temp_dir}/{uuid.uuid4().hex}"
        filesystem, path = in_task(temp_path)
        with filesystem.open_output_stream(path, buffer_size=_BUFFER_BYTES) as stream:
            write_sheet(stream, widths, chunks, cell_bytes)
        commit_file(temp_path, name)
        return meta | {
            "row_count": len(highlighted) - 1,
            "highlighted_rows": int(highlighted.sum()),
            "widths": widths,
            "output_path": f"{output_dir}/{name}",
        }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_volume(batches):
            metadata, table = _build_sheets(rows, headers)
            manifest = map(
                write_volume, metadata, encode_sheets(table), _iter_sheet_stats(table)
            )
            yield pa.RecordBatch.from_pylist(list(manifest), _MANIFEST_SCHEMA)

    volumes = sheets.repartition(
        compute_partitions(spark), *_VOLUME_KEY
    ).sortWithinPartitions(_VOLUME_KEY)
    return materialize(
        volumes.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def write_workbooks(
    sheets: DataFrame,
    folder: str,
    headers: Sequence[str] | None = None,
    max_width: int | None = None,
) -> DataFrame:
    """Overwrite `folder` with one file per `workbook` and `volume`, and return a manifest.

    Each row of `sheets` needs its workbook's valid `file_name` (later volumes get a numeric
    suffix), `position`, `cells` as strings, `cell_types` and a `highlighted` flag. A volume must
    not exceed `MAX_DATA_ROWS`. The optional `longest` column holds the maximum text lengths across
    all volumes. A `headers` column is required unless shared `headers` are passed. A placeholder
    row with null cells ensures that its sheet is written, and may specify the header cell types.

    Files are staged and then committed together by `replacing` the previous directory, so it never
    contains output from another run or a failed task.
    """

    def stage_file(temp_path: str, name: str) -> None:
        (filesystem, src), (_, dest) = in_task(temp_path), in_task(
            f"{staging_dir}/{name}"
        )
        filesystem.create_dir(posixpath.dirname(dest))
        filesystem.move(src, dest)

    with replacing(sheets.sparkSession, folder) as staging_dir:
        make_folder(sheets.sparkSession, staging_dir)
        return _write_volumes(
            sheets,
            folder,
            headers,
            max_width,
            posixpath.dirname(staging_dir),
            stage_file,
        )


def upsert_workbooks(
    sheets: DataFrame, folder: str, headers: Sequence[str]
) -> DataFrame:
    """Like `write_workbooks`, but upsert into a directory shared with previous runs and users.

    Each workbook replaces the file of the same name via `replace_file`. Other files are untouched.
    """
    spark = sheets.sparkSession
    output_dir = qualify_path(spark, folder)
    archive_path = new_archive_path(spark, folder, "workbooks")

    def publish_file(temp_path: str, name: str) -> None:
        replace_file(temp_path, f"{output_dir}/{name}", archive_path)

    with working_folder(spark, folder) as temp_dir:
        return _write_volumes(sheets, folder, headers, None, temp_dir, publish_file)
