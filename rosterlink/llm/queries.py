"""Predefined queries over the standard corpus tables. Each query takes (spark, sf_dir).

`sf_dir` contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding), each stored as
`<name>.parquet`.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from rosterlink.llm import (
    bpe,
    capture_index,
    decontamination,
    exact_dedup,
    language,
    main_text,
    near_dedup,
    packing,
    quality,
    search,
    secret_scan,
    toxicity,
    warc,
    whitening,
)
from rosterlink.llm.tokens import Vocabulary
from rosterlink.llm.training import clean_binary_labels, in_fold
from rosterlink.queries.settings import RUN_TIME
from rosterlink.sources.scratch import new_scratch_path, materialize
from rosterlink.sources.tables import repartition_if_needed

# Folds held out from training, as (fold, number of folds).
LANGUAGE_HOLDOUT_FOLD = (2, 4)
LABEL_HOLDOUT_FOLD = (0, 5)
QUALITY_THRESHOLD = 0.3
TOKENIZER = "byte_bpe_50k"
END_OF_DOCUMENT = 2
WORD_TOKENIZER = "word_bpe_49k.json"
GRID_SCALE, GRID_OFFSET = 64, 1_000_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_REPARTITION_BELOW_BYTES_PER_CORE = 8 * 1024 * 1024


def read_corpus_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table. Rows are large, so default to small Arrow batches if not configured."""
    spark.conf.set(_BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, "8m"))
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def _read_texts(
    spark: SparkSession, sf_dir: str, table_name: str = "documents"
) -> DataFrame:
    return repartition_if_needed(
        read_corpus_table(spark, sf_dir, table_name), _REPARTITION_BELOW_BYTES_PER_CORE
    )


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, sf_dir, "labels")
    return clean_binary_labels(labels.where(~in_fold(*LABEL_HOLDOUT_FOLD)), label_col)


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(*LABEL_HOLDOUT_FOLD).alias("held_out"), "score", predicted
    )


def fit_standard_toxicity_model(
    spark: SparkSession, sf_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the holdout fold."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return toxicity.fit_toxicity_model(
        docs, _read_training_labels(spark, sf_dir, "toxic")
    )


def build_packed_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in a packed sequence, replacing its token ids with a checksum.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable. Only the tokenizer's JSON
    file is required; an optional `.tiktoken` ranks file next to it produces the same ids faster.
    """
    base_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    ranks_path = base_path.with_suffix(".tiktoken")
    vocabulary = Vocabulary.read(
        base_path.with_suffix(".json"), ranks_path if ranks_path.exists() else None
    )
    pieces = packing.split_into_pieces(docs, vocabulary, END_OF_DOCUMENT)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a network trained without the holdout fold."""
    is_held_out = in_fold(*LANGUAGE_HOLDOUT_FOLD)
    train_df = read_corpus_table(spark, sf_dir, "documents").where(~is_held_out)
    model = language.fit_language_model(train_df)
    predictions = language.identify_languages(_read_texts(spark, sf_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    return build_packed_layout(_read_texts(spark, sf_dir))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it passes the filter."""
    statistics = materialize(
        quality.compute_document_statistics(_read_texts(spark, sf_dir))
    )
    model = quality.fit_quality_model(
        statistics, _read_training_labels(spark, sf_dir, "quality")
    )
    return _to_predictions(quality.score_quality(statistics, model), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    scores = toxicity.score_toxicity(
        _read_texts(spark, sf_dir), fit_standard_toxicity_model(spark, sf_dir)
    )
    return _to_predictions(scores, toxicity.THRESHOLD)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(_read_texts(spark, sf_dir)).drop("row_key")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents linked by at least 75% Jaccard similarity over five-word shingles."""
    return near_dedup.find_near_duplicates(_read_texts(spark, sf_dir)).drop("row_key")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.find_contamination(
        _read_texts(spark, sf_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def archive_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to WARC with deduplicated payloads, then read and index them by URL and time."""
    pages = _read_texts(spark, sf_dir, "pages")
    archives = warc.write_archives(pages, new_scratch_path(spark, "archives"), RUN_TIME)
    records = warc.read_records(archives, with_payloads=False)
    return capture_index.build_capture_histories(records).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "timestamp", "position", "visit", "changed"),
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule findings."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.scan_secrets(
        read_corpus_table(spark, sf_dir, "documents")
    ).findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and markup."""
    labeller = main_text.fit_labeller_from_markup(
        read_corpus_table(spark, sf_dir, "pages")
    )
    extracted = main_text.extract_main_text(
        _read_texts(spark, sf_dir, "pages"), labeller
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def ranked_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 documents and their scores for each benchmark item."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return search.rank_documents(_read_texts(spark, sf_dir), benchmark)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten each valid embedding on the top 16 principal components, one row per component."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    vectors = whitening.quantize_embeddings(embeddings, GRID_SCALE, GRID_OFFSET)
    model = whitening.fit_whitening(vectors)
    explained_variance = lit(model.explained.tolist()).cast("array<double>")
    exploded_df = whitening.whiten(vectors, model).selectExpr(
        "*", "posexplode(whitened) AS (at, value)"
    )
    return exploded_df.select(
        "vec_id",
        (col("at") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "deviation",
        col("value").alias("whitened"),
        get(explained_variance, "at").alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec(Path(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return bpe.decode_ids(
        bpe.encode_texts(_read_texts(spark, sf_dir), codec), codec
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


QUERIES = (
    language_id,
    sequence_packing,
    quality_scores,
    toxicity_scores,
    exact_duplicates,
    near_duplicates,
    benchmark_contamination,
    archive_index,
    secret_findings,
    page_main_text,
    ranked_search,
    whitened_embeddings,
    token_round_trips,
)
