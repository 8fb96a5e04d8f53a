"""Build a globally sorted index of archived captures using an external merge sort.

Each task sorts its input into a run, and the runs are written to shared scratch storage. The runs
are then range-partitioned, and one task per key range merges its segments of all runs with a loser
tree. Range boundaries use the full sort key, so a skewed URL, even one with a third of all
captures, is spread across many partitions.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    when,
)
from pyspark.sql.types import StructType

from rosterlink.llm.texts import expand_segments
from rosterlink.operators.frames import aggregate
from rosterlink.sources.scratch import materialize, materialize_with_counts

CAPTURES_PER_RANGE = 200_000

_SORT_COLUMNS = ("url_key", "timestamp", "serial", "archive", "offset")
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
_RANGE_BOUNDARY_SCHEMA = (
    "shard int, ahead long, open_key string, open_visits long, open_digest string"
)


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style sort key, such as `org,example,m)/a?x=1&y=2`.

    Lowercases the URL, reverses the host and sorts the query parameters. Strips the scheme, user
    info, `www`, ports 80 and 443, trailing slash and fragment.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        when(query == "", "").otherwise("?"),
        array_join(sort_array(split(query, "&")), "&"),
    )


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree (Knuth, TAOCP 5.4.1), using one comparison per level.

    Each internal node stores the run that lost its comparison. When the winner advances to its
    next item, only the comparisons on its path to the root are replayed.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    losers: list[int | None] = [None] * len(iterators)

    def replay_path(run_idx: int) -> int | None:
        node = (run_idx + len(iterators)) // 2
        while node:
            other_idx = losers[node]
            if other_idx is None:
                losers[node] = run_idx
                return None
            if (
                heads[run_idx] is None
                or heads[other_idx] is not None
                and heads[other_idx] < heads[run_idx]
            ):
                losers[node], run_idx = run_idx, other_idx
            node //= 2
        return run_idx

    winner = None
    for run_idx in range(len(iterators)):
        winner = replay_path(run_idx)
    while iterators and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        winner = replay_path(winner)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition's concatenated sorted runs and number each URL's captures within it."""
    if not (buffered := list(batches)):
        return
    table = pa.Table.from_batches(buffered)
    keys = list(
        zip(*(table[name].to_pylist() for name in _SORT_COLUMNS), range(len(table)))
    )
    run_boundaries = [i for i in range(1, len(keys)) if keys[i] < keys[i - 1]]
    runs = [keys[start:end] for start, end in pairwise([0, *run_boundaries, len(keys)])]
    table = table.take([key[-1] for key in merge_runs(runs)])

    url_run_ends = pc.run_end_encode(
        table["url_key"].combine_chunks()
    ).run_ends.to_numpy()
    position, (_, visit_idx) = np.arange(len(table)), expand_segments(
        np.diff(url_run_ends, prepend=0)
    )
    previous_digest = table["payload_digest"].take(
        pa.array(position - 1, mask=visit_idx == 0)
    )
    table = table.append_column("position", [position]).append_column(
        "visit", [visit_idx + 1]
    )
    yield from table.append_column("previous_digest", previous_digest).to_batches()


def _compute_boundary_state(merged: DataFrame) -> DataFrame:
    """Return each partition's global row offset and the URL state carried over from earlier ones."""
    last_capture_expr = "max_by(struct(url_key, visit, payload_digest), position)"
    shard_stats = aggregate(merged, ["shard"], size="count(*)", last=last_capture_expr)
    boundaries = []
    row_offset = 0
    url_state = (None, 0, None)
    for shard, size, (key, visits, digest) in sorted(shard_stats.collect()):
        boundaries.append((shard, row_offset, *url_state))
        prior_visits = url_state[1] if key == url_state[0] else 0
        row_offset = row_offset + size
        url_state = (key, prior_visits + visits, digest)
    return merged.sparkSession.createDataFrame(boundaries, _RANGE_BOUNDARY_SCHEMA)


def build_capture_histories(
    records: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Sort `read_records` output globally by `url_key` and `timestamp`, dropping the payloads.

    `position` is the 0-based global row number and `visit` is the 1-based capture number per URL.
    `changed` is true for a URL's first visit and whenever the payload differs from the previous
    one. Timestamp ties are broken by page ID (nulls first), then by archive and offset, so
    duplicate rows become consecutive visits. Partitions and the rows within them follow the same
    order. Empty input returns no rows.
    """
    keyed = records.drop("payload").withColumns(
        {
            "url_key": url_key(col("url")),
            "timestamp": regexp_replace("date", r"\D", ""),
            "serial": coalesce("page_id", lit(-(2**63))),
        }
    )
    runs, counts = materialize_with_counts(
        keyed.sortWithinPartitions(*_SORT_COLUMNS), captures="true"
    )
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, -(-counts["captures"] // captures_per_range))
    schema = StructType([*runs.schema]).add("position", "long").add("visit", "long")
    merged = materialize(
        runs.repartitionByRange(num_partitions, *_SORT_COLUMNS)
        .mapInArrow(_merge_range, schema.add("previous_digest", "string"))
        .withColumn("shard", spark_partition_id())
    )
    is_continuation = "url_key <=> open_key"
    previous_digest = (
        f"IF(visit = 1 AND {is_continuation}, open_digest, previous_digest)"
    )
    return merged.join(broadcast(_compute_boundary_state(merged)), "shard").selectExpr(
        *(name for name in runs.columns if name != "serial"),
        "ahead + position AS position",
        f"visit + IF({is_continuation}, open_visits, 0) AS visit",
        f"NOT payload_digest <=> {previous_digest} AS changed",
    )


def write_cdxj(histories: DataFrame, path: str) -> None:
    """Write `build_capture_histories` output as CDXJ to a new directory.

    The part files form a single sorted index when read in filename order.
    """
    json_expr = "to_json(struct(url, payload_digest AS digest, length, offset, archive AS filename))"
    histories.selectExpr(f"concat_ws(' ', url_key, timestamp, {json_expr})").write.text(
        path
    )
