"""Low-quality test documents are synthetic, built by deliberately corrupting generated text."""

import random

import numpy as np
import pytest

from rosterlink.llm.quality import (
    STATISTICS,
    Gaussian,
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal, collect_rows

WORDLESS_DOC_IDS = {
    doc_id for doc_id, text in EDGE_CASE_ROWS if not (text or "").encode().split()
}


def generate_example(rng: random.Random, is_good: bool) -> str:
    size = rng.randint(30, 400)
    if is_good:
        return generate_text(rng, size, rng.choice(["aa", "bb", "cc"]))
    tokens = words(rng, size)
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(tokens[:5] * size),
            "### ".join(tokens),
        ]
    )


@pytest.fixture(scope="module")
def statistics(spark):
    rng = random.Random(1)
    rows = [(n, generate_example(rng, n % 4 > 0)) for n in range(400)] + EDGE_CASE_ROWS
    return compute_document_statistics(
        with_clashing_columns(documents(spark, rows))
    ).checkpoint()


@pytest.fixture(scope="module")
def model(spark, statistics):
    return fit_quality_model(
        statistics, labels(spark, [(n, int(n % 4 > 0)) for n in range(200)])
    )


def test_statistics_are_independent_of_adjacent_documents(spark):
    docs = documents(
        spark, [(0, "a"), (1, "a a a a Bbbbb 1!\nx\nx"), (2, "x")]
    ).coalesce(1)
    actual = dict(
        zip(
            STATISTICS,
            compute_document_statistics(docs).orderBy("doc_id").collect()[1][1],
        )
    )
    ratios = {
        "capitals": 1 / 20,
        "short_words": 7 / 8,
        "doubled_words": 4 / 8,
        "symbols": 0,
    }
    ratios |= {
        "commonest_word": 3 / 8,
        "repeated_phrases": 1 / 8,
        "repeated_lines": 1 / 3,
    }
    for name, ratio in ratios.items():
        assert actual[name] == pytest.approx(
            np.log((ratio + 0.01) / (1.01 - ratio))
        ), name
    assert actual["word_length"] == pytest.approx(np.log1p(13 / 8))


def test_factorized_log_density_matches_direct_formula():
    rng = np.random.default_rng(0)
    mean = rng.random(4)
    points = rng.random((5, 4))
    covariance = np.cov(rng.random((4, 9)))
    distances = [(x - mean) @ np.linalg.inv(covariance) @ (x - mean) for x in points]
    expected = (
        np.log(0.3) - (np.linalg.slogdet(covariance)[1] + np.array(distances)) / 2
    )
    assert Gaussian.of(mean, covariance, 0.3).log_density(points) == pytest.approx(
        expected
    )


def test_class_means_use_all_labeled_rows(statistics, model):
    poor_features = [
        values
        for _, values in collect_rows(
            statistics.where("doc_id < 200 AND doc_id % 4 = 0")
        )
    ]
    assert model.poor.mean == pytest.approx(np.mean(poor_features, axis=0))


def test_scores_match_reference_regularized_discriminant(statistics, model):
    doc_ids, points = zip(
        *collect_rows(statistics.where("doc_id IS NOT NULL").orderBy("doc_id"))
    )
    points, is_good = np.array(points), np.arange(200) % 4 > 0
    classes = points[:200][~is_good], points[:200][is_good]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in classes) / 200
    )
    diagonal_cov = np.diag(points[:200].var(axis=0) + 0.01)

    def log_density(samples: np.ndarray) -> np.ndarray:
        covariance = (
            0.9 * (np.cov(samples.T, bias=True) + pooled_cov) / 2 + 0.1 * diagonal_cov
        )
        distances = [
            x @ np.linalg.solve(covariance, x) for x in points - samples.mean(axis=0)
        ]
        return (
            np.log(len(samples) + 1)
            - (np.linalg.slogdet(covariance)[1] + np.array(distances)) / 2
        )

    log_poor, log_good = map(log_density, classes)
    log_odds = model.good.log_density(points) - model.poor.log_density(points)
    assert log_odds == pytest.approx(log_good - log_poor, rel=1e-4)
    scores = dict(collect_rows(score_quality(statistics, model)))
    expected = np.exp(log_good - np.logaddexp(log_poor, log_good)) * (
        points[:, STATISTICS.index("words")] > 0
    )
    assert [scores[doc_id] for doc_id in doc_ids] == pytest.approx(expected, abs=1e-5)


def test_classifies_held_out_documents(statistics, model):
    scores = collect_rows(
        score_quality(statistics.where("doc_id BETWEEN 200 AND 399"), model)
    )
    assert sum((score >= 0.3) == (doc_id % 4 > 0) for doc_id, score in scores) >= 198


def test_edge_case_rows_get_valid_probabilities(statistics, model):
    scores = collect_rows(
        score_quality(statistics.where("doc_id >= 900 OR doc_id IS NULL"), model)
    )
    assert_rows_equal(
        [(n, 0 <= score <= 1) for n, score in scores],
        [(n, True) for n, _ in EDGE_CASE_ROWS],
    )
    assert {score for n, score in scores if n in WORDLESS_DOC_IDS} == {0}


@pytest.mark.parametrize("known, share", [([], 0.5), ([(1, 1), (2, 1), (3, 1)], 0.8)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, statistics, known, share
):
    model = fit_quality_model(statistics, labels(spark, known))
    scores = collect_rows(score_quality(statistics, model))
    assert {
        (doc_id in WORDLESS_DOC_IDS, round(score, 9)) for doc_id, score in scores
    } == {(False, share), (True, 0)}


def test_empty_input_returns_no_scores(spark):
    empty_df = compute_document_statistics(documents(spark, []))
    assert score_quality(
        empty_df, fit_quality_model(empty_df, labels(spark, [(1, 1)]))
    ).isEmpty()
