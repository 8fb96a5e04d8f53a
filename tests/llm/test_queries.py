"""Test the built-in queries and the corpus pipeline on generated and empty tables."""

import hashlib
import html
import os
import re
import struct
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rosterlink.llm import queries, statements
from rosterlink.llm.__main__ import main
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.llm.test_archives import digest
from tests.llm.test_secret_scan import brute_force as secret_spans
from tests.support import assert_rows_equal, collect_rows

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
QUERIES = (corpus_pipeline.run, *queries.QUERIES)


@pytest.fixture(scope="module")
def folder(data_folder):
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="module")
def tables(folder):
    return {name: pq.read_table(f"{folder}/{name}.parquet") for name in TABLES}


@pytest.fixture(scope="module")
def result(spark, folder, tables, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, table in tables.items():
        pq.write_table(table.slice(0, 0), empty_dir / f"{name}.parquet")
    with ThreadPoolExecutor(6) as pool:
        futures = {
            (query, dataset): pool.submit(
                lambda q, path: q(spark, path).toArrow(), query, path
            )
            for query in QUERIES
            for dataset, path in (("generated", folder), ("empty", str(empty_dir)))
        }
    return lambda query, dataset="generated": futures[query, dataset].result()


def run_in_duckdb(statement, tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows_and_preserves_columns(result, query):
    assert len(result(query, "empty")) == 0 < len(result(query))
    assert result(query, "empty").column_names == result(query).column_names


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicates, statements.EXACT_DUPLICATES),
        (queries.near_duplicates, statements.NEAR_DUPLICATES),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (queries.ranked_search, statements.RANKED_SEARCH),
    ],
    ids=["exact", "near", "contamination", "search"],
)
def test_query_matches_reference_sql(result, tables, query, statement):
    actual = result(query)
    expected = run_in_duckdb(statement, tables)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_rows(expected))


@pytest.mark.parametrize(
    "query, table, truth, guess, fold, accuracy",
    [
        (queries.language_id, "documents", "lang", "lang_pred", (2, 4), 0.98),
        (queries.quality_scores, "labels", "quality", "predicted", (0, 5), 0.98),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (0, 5), 0.96),
    ],
)
def test_held_out_accuracy(result, tables, query, table, truth, guess, fold, accuracy):
    doc_ids = tables["documents"]["doc_id"].to_pylist()
    held_out = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % fold[1] == fold[0]) for doc_id in doc_ids
    ]
    assert_rows_equal(result(query).select(["doc_id", "held_out"]), held_out)
    labeled_rows = (
        result(query).join(tables[table], "doc_id", join_type="inner").to_pylist()
    )
    is_correct = [row[truth] == row[guess] for row in labeled_rows if row["held_out"]]
    assert sum(is_correct) >= accuracy * len(is_correct)


def test_archives_every_page_and_extracts_article_text(result, tables):
    rows = collect_rows(tables["pages"])
    expected_index = [
        (page_id, len(page.encode()), digest(page)) for page_id, _, page in rows
    ]
    assert_rows_equal(result(queries.archive_index).select(range(3)), expected_index)

    def extract_article(page: str) -> str:
        article_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected_articles = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in rows
    ]
    assert_rows_equal(result(queries.page_main_text), expected_articles)


def test_chunk_checksums_match_token_ids_even_without_ranks_file(
    spark, result, tables, tmp_path
):
    filename = f"{queries.TOKENIZER}.json"
    (tmp_path / filename).symlink_to(f"{os.environ['TOKENIZER_DIR']}/{filename}")
    tokenizer = Tokenizer.from_file(str(tmp_path / filename))
    docs = tables["documents"]
    encodings = tokenizer.encode_batch(
        docs["text"].to_pylist(), add_special_tokens=False
    )
    token_ids = {
        doc_id: [*encoding.ids, 2]
        for doc_id, encoding in zip(docs["doc_id"].to_pylist(), encodings)
    }
    layout_without_ranks = queries.build_packed_layout(
        spark.createDataFrame(docs[:20]), str(tmp_path)
    ).toArrow()
    for chunk in (
        result(queries.sequence_packing).to_pylist() + layout_without_ranks.to_pylist()
    ):
        chunk_tokens = token_ids[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        assert chunk["ids_crc32"] == zlib.crc32(
            struct.pack(f"<{chunk['length']}I", *chunk_tokens)
        )


def test_secret_counts_and_hashes_match_reference(result, tables):
    expected = []
    for doc_id, text, *_ in collect_rows(tables["documents"]):
        kinds = [kind for kind, _, _ in secret_spans(text)]
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in secret_spans(text)
        )
        counts = map(kinds.count, ("assign", "access", "hex"))
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows_equal(result(queries.secret_findings).drop_columns("spans"), expected)


def test_cli_runs_query(result, folder, tmp_path):
    main(["page_main_text", "--tables", folder, "--output", str(tmp_path)])
    assert_rows_equal(
        pq.read_table(tmp_path / "page_main_text"),
        collect_rows(result(queries.page_main_text)),
    )


def test_pipeline_applies_filters_sequentially_before_packing(result, tables):
    scores = result(queries.toxicity_scores)
    retained_ids = {row["doc_id"] for row in scores.to_pylist() if not row["predicted"]}
    for statement, predicate in (
        (statements.EXACT_DUPLICATES, lambda row: row["kept"]),
        (statements.NEAR_DUPLICATES, lambda row: row["kept"]),
        (statements.BENCHMARK_CONTAMINATION, lambda row: not row["contaminated"]),
    ):
        docs = tables["documents"]
        docs = docs.filter(
            [doc_id in retained_ids for doc_id in docs["doc_id"].to_pylist()]
        )
        stage_rows = run_in_duckdb(statement, tables | {"documents": docs}).to_pylist()
        retained_ids = {row["doc_id"] for row in stage_rows if predicate(row)}
        assert len(retained_ids) < len(docs) < len(scores)
    assert set(result(corpus_pipeline.run)["doc_id"].to_pylist()) == retained_ids


def test_stages_handle_edge_case_rows_and_extra_columns(spark, folder):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(spark, docs, folder).checkpoint()
    assert_rows_equal(
        docs.where("piece = 0")["doc_id",],
        [(n,) for n in (900, 902, 903, 904, 905, None)],
    )
