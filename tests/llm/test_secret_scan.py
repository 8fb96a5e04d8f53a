"""All credentials in these tests are fake and grant no access."""

import random
import re

import pyarrow as pa

from rosterlink.llm.secret_scan import BASE_RULES, ScanLedger, scan_secrets
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_df,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_rows

ASSIGNED = "token = 'made-up-1'"
ACCESS = "AKIA" + "MADEUP" * 2
HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *(ASSIGNED, ACCESS, HEX, HEX[:15], "AKIA", "Api_Key", "PASSWD", "ſecret", "toKen"),
    *("apikey", "=", '": "', " ", "😀", "\n", "short", "ABCDEFGH"),
]


def brute_force(text):
    assign_pattern = """(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": (
            m for m in re.finditer(assign_pattern, text, re.I | re.A) if len(m[2]) >= 8
        ),
        "access": (m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16),
        "hex": (m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32),
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_location(scan):
    rows = collect_rows(scan.findings.drop("blob_id"))
    return [
        (*location, [tuple(span.values()) for span in spans])
        for *location, spans in rows
    ]


def test_spans_match_reference_regexes(cluster_like):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=n % 9))) for n in range(800)]
    rows += [
        *EDGE_CASE_ROWS,
        (905, HEX),
        (None, ACCESS),
        (906, f"{LONG_TEXT} {ACCESS}"),
    ]
    scan = scan_secrets(with_clashing_columns(documents(cluster_like, rows)))
    assert_rows_equal(
        collect_spans_by_location(scan),
        [(doc_id, brute_force(text or "")) for doc_id, text in rows],
    )
    assert set(scan.scanned.values()) == {len({text or "" for _, text in rows})}


def test_default_rules_extend_base_rules(spark):
    private_key = (
        "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----"
    )
    texts = [
        private_key,
        "eyJmadeup00.eyJmadeup00.sig",
        f"db://user:{HEX}@host.example",
    ]
    expected = [
        [("private_key", 0, len(private_key))],
        [("web_token", 0, 27)],
        [("url_password", 5, 42), ("hex", 10, 42)],
    ]
    scan = scan_secrets(documents(spark, enumerate(texts)))
    assert_rows_equal(collect_spans_by_location(scan), enumerate(expected))


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    def run_scan(rows, rules=BASE_RULES):
        history_df = create_df(
            spark, rows, path=pa.string(), commit=pa.int64(), text=pa.string()
        )
        return scan_secrets(
            history_df, ["path", "commit"], ScanLedger(spark, str(tmp_path)), rules
        )

    history = [("a", 1, ASSIGNED), ("a", 2, "cleaned"), ("b", 2, ASSIGNED)]
    assert run_scan(history).scanned == {"assign": 2, "access": 2, "hex": 2}
    (tmp_path / "segment-of-a-stopped-run").mkdir()
    (tmp_path / "segment-of-a-stopped-run/part.parquet").write_bytes(b"made-up junk")
    assert run_scan(history).scanned == {"assign": 0, "access": 0, "hex": 0}

    history += [("c", 3, ASSIGNED), ("d", 3, HEX)]
    incremental_scan = run_scan(history)
    assign_spans = [("assign", 0, 18)]
    assert incremental_scan.scanned == {"assign": 1, "access": 1, "hex": 1}
    expected = [
        ("a", 1, assign_spans),
        ("a", 2, []),
        ("b", 2, assign_spans),
        ("c", 3, assign_spans),
    ]
    assert_rows_equal(
        collect_spans_by_location(incremental_scan),
        [*expected, ("d", 3, [("hex", 0, 32)])],
    )

    revised_rules = BASE_RULES[0]._replace(min_length=20), BASE_RULES[2]
    stricter_scan = run_scan([*history, ("e", 4, "new")], revised_rules)
    assert stricter_scan.scanned == {"assign": 4, "hex": 1}
    assert [row for row in collect_spans_by_location(stricter_scan) if row[2]] == [
        ("d", 3, [("hex", 0, 32)])
    ]


def test_empty_input_returns_no_findings(spark):
    assert scan_secrets(documents(spark, [])).findings.isEmpty()


def test_renames_key_columns_that_collide_with_output_columns(spark):
    versions_df = spark.sql("SELECT 1 AS spans, 2 AS blob_id, 'nothing here' AS text")
    findings_df = scan_secrets(versions_df, ["spans", "blob_id"]).findings
    assert findings_df.columns == ["key_spans", "key_blob_id", "blob_id", "spans"]
