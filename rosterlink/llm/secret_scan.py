"""Incremental secret scanning of all file versions, scanning identical content once per rule.

Each version's text is a blob, addressed by its SHA-256. A ledger on shared storage records the rule
versions applied to each blob and their findings. A run scans only the (blob, rule version) pairs
missing from the ledger, then joins all findings back to every location of the blob. Duplicate
content therefore needs no extra scan, and changing a rule reruns only that rule.
"""

import hashlib
import re
import uuid
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    element_at,
    lit,
    sha2,
    struct,
    unhex,
)

from rosterlink.llm.corpus import deduplicate_by_marks, make_text_udf, sanitize_text
from rosterlink.operators.frames import aggregate, quoted
from rosterlink.operators.joins import lookup_join
from rosterlink.sources.filesystem import list_child_names, exists
from rosterlink.sources.scratch import new_scratch_path, materialize


class Rule(NamedTuple):
    """Secret detection rule that finds leftmost non-overlapping `pattern` matches in ASCII mode.

    A match is dropped if its `group` is shorter than `min_length`. `trigger` is an RE2 prefilter
    used only for performance; it must match every text that contains a finding.
    """

    kind: str
    pattern: str
    trigger: str = ""
    min_length: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        """Version id hashed from the definition, so editing a rule invalidates earlier scans."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        trigger="(?i)passw|secret|token|api_?key",
        min_length=8,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", trigger="AKIA", min_length=16),
    Rule("hex", "[0-9a-f]{32,}", trigger="[0-9a-f]{32}"),
)
STANDARD_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]{1,40}-----)?",
        trigger="PRIVATE KEY",
    ),
    Rule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+", trigger=r"\.eyJ"
    ),
    Rule(
        "url_password",
        r"(?<=://)[^\s:/@]{1,64}:[^\s/@]{3,128}(?=@)",
        trigger=r"://[^/@ ]+@",
    ),
)

_SLICE_BYTES = 8 * 1024 * 1024
_FINDING_TYPE = pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
_FINDINGS_DDL = "array<struct<rule: string, start: long, end: long>>"


class ScanLedger:
    """Append-only log of (blob_id, rules, findings). Stores offsets only, never secret values.

    Each run appends segments, which become visible once fully written. Concurrent runs may scan a
    blob twice, which does not affect the findings.
    """

    SCHEMA = f"blob_id binary, rules array<string>, findings {_FINDINGS_DDL}"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def read(self) -> DataFrame:
        segment_paths = (
            f"{self._folder}/{name}"
            for name in list_child_names(self._spark, self._folder)
        )
        committed_paths = [
            path for path in segment_paths if exists(self._spark, f"{path}/_SUCCESS")
        ]
        return self._spark.read.schema(self.SCHEMA).parquet(*committed_paths)

    def append(self, df: DataFrame) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self._folder}/segment-{uuid.uuid4().hex}")


class ScanResult(NamedTuple):
    """Findings and the number of blobs scanned in this run for each kind of secret."""

    findings: DataFrame
    scanned: dict[str, int]


def _find_secrets(rules: Sequence[Rule], texts: pa.Array) -> pa.Array:
    findings: list[list[tuple]] = [[] for _ in range(len(texts))]
    for rule in rules:
        version = rule.version
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.trigger)
        ).to_pylist():
            findings[row_idx] += [
                (version, *span) for span in rule.spans(texts[row_idx].as_py())
            ]
    return pa.array(findings, pa.list_(_FINDING_TYPE))


def _scan_pending_blobs(
    contents: DataFrame, locations: DataFrame, ledger: ScanLedger, rules: Sequence[Rule]
) -> dict[str, int]:
    """Scan one copy of each blob with its pending rules, in one pass per distinct rule set."""
    scan_history = aggregate(
        ledger.read(), ["blob_id"], seen="flatten(collect_list(rules))"
    )
    blobs = aggregate(locations, ["place.blob_id"], place="min(place)").join(
        scan_history, "blob_id", "left"
    )
    missing_rules = array_except(
        lit([rule.version for rule in rules]), coalesce("seen", array())
    )
    pending_blobs = materialize(
        blobs.select("place", missing_rules.alias("rules")).where("size(rules) > 0")
    )

    scan_counts = {rule.kind: 0 for rule in rules}
    for rule_versions, count in pending_blobs.groupBy("rules").count().collect():
        pending_rules = [rule for rule in rules if rule.version in rule_versions]
        needs_scan = col("rules").eqNullSafe(lit(rule_versions))
        scan_flags = locations.join(pending_blobs, "place", "left").select(
            "place", needs_scan
        )
        findings = make_text_udf(
            partial(_find_secrets, pending_rules), _FINDINGS_DDL, _SLICE_BYTES
        )("text")
        ledger.append(
            deduplicate_by_marks(contents, col("place"), scan_flags).select(
                "place.blob_id",
                lit(rule_versions).alias("rules"),
                findings.alias("findings"),
            )
        )
        for rule in pending_rules:
            scan_counts[rule.kind] += count
    return scan_counts


def scan_secrets(
    file_versions: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    ledger: ScanLedger | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> ScanResult:
    """Scan the full `text` of every row in `file_versions`, reporting (*keys, blob_id, spans).

    `keys` are the columns that locate a version, such as path and commit. `spans` are (kind, start,
    end) in code points, end-exclusive, sorted by start and then rule order; spans of different
    kinds may overlap. Null text is treated as empty and has no spans. Null keys and duplicate rows
    are reported normally, and empty input returns no rows. Keys that collide with an output column
    are prefixed with `key_`. If `ledger` is omitted, one is created in the shared scratch folder.
    """
    spark = file_versions.sparkSession
    ledger = ledger or ScanLedger(spark, new_scratch_path(spark, "blob-ledger"))
    blob_id = unhex(sha2(sanitize_text(), 256)).alias("blob_id")
    location = struct(struct(*map(quoted, keys)).alias("keys"), blob_id).alias("place")
    contents = file_versions.select(location, sanitize_text())
    locations = materialize(contents.select("place"))
    scan_counts = _scan_pending_blobs(contents, locations, ledger, rules)

    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule")
    ).cast("int")
    kind = element_at(lit([rule.kind for rule in rules]), rule_position)
    current_findings = (
        ledger.read().selectExpr("blob_id", "inline(findings)").where(rule_position > 0)
    )
    spans_by_blob = aggregate(
        current_findings.withColumns({"rank": rule_position, "kind": kind}),
        ["blob_id"],
        spans="transform(sort_array(collect_set(struct(start, rank, end, kind))), "
        "found -> named_struct('kind', found.kind, 'start', found.start, 'end', found.end))",
    )
    findings = lookup_join(
        locations.select("place.*"), spans_by_blob, ["blob_id"], ["keys"]
    )
    output_exprs = {
        "blob_id": "lower(hex(blob_id))",
        "spans": "coalesce(spans, array())",
    }
    key_names = (f"key_{key}" if key.lower() in output_exprs else key for key in keys)
    return ScanResult(
        findings.selectExpr("keys.*", *output_exprs.values()).toDF(
            *key_names, *output_exprs
        ),
        scan_counts,
    )
