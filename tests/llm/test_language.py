import random

import numpy as np
import pyarrow as pa
import pytest

from rosterlink.llm import gru, language
from rosterlink.llm.gru import BOUNDARY_SYMBOL, Network
from rosterlink.llm.language import (
    fit_language_model,
    identify_languages,
    detect_language_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_query_plan, collect_rows


def build_corpus(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), [8, 3, 1], k=count)
    return [
        (doc_id, generate_text(rng, rng.randint(3, 80), lang), lang)
        for doc_id, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(800, "no language", None), (801, None, "zz"), (802, "123", "zz")]
    docs_df = with_clashing_columns(
        documents(spark, build_corpus(1, 150) + invalid_rows)
    )
    return fit_language_model(docs_df, updates=80)


def reference_forward_pass(network: Network, text: bytes) -> np.ndarray:
    """Run a standard bidirectional GRU on one text and return probabilities by (label, position)."""
    logits = np.tile(network.bias.astype(float), (len(text), 1))
    for w_input, w_recurrent, w_output, direction in zip(*network[:3], (1, -1)):
        state = np.zeros(w_input.shape[-1])
        for pos in range(len(text))[::direction]:
            input_proj = w_input[:, text[pos]]
            hidden_proj = state @ w_recurrent
            reset_gate, update_gate = 1 / (
                1 + np.exp(-input_proj[:2] - hidden_proj[:2])
            )
            state = update_gate * state + (1 - update_gate) * np.tanh(
                input_proj[2] + reset_gate * hidden_proj[2]
            )
            logits[pos] += w_output @ state
    return np.exp(logits.T) / np.exp(logits).sum(axis=1)


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = Network(*(array.astype(float) for array in Network.random(3, 2, rng)))
    windows = rng.integers(4, size=(6, 3))
    targets = rng.integers(2, size=(6, 3))
    windows[3, 1] = BOUNDARY_SYMBOL

    def compute_loss() -> float:
        predictions = [next(network.probabilities(symbols)) for symbols in windows.T]
        target_probs = np.array(
            [
                probs[labels, np.arange(6)]
                for probs, labels in zip(predictions, targets.T)
            ]
        ).T
        return -np.log(target_probs[windows != BOUNDARY_SYMBOL]).mean()

    for weights, gradient in zip(network, network.gradients(windows, targets)):
        for index in np.ndindex(
            weights[:, :, :4].shape if weights.ndim == 4 else weights.shape
        ):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_prediction_uses_bidirectional_context_within_text_boundaries():
    network = Network.random(4, 2, np.random.default_rng(0))

    def predict_middle(*symbols: int) -> float:
        return next(network.probabilities(np.array(symbols)))[0, 1]

    assert predict_middle(9, 2, 3) != predict_middle(1, 2, 3) != predict_middle(1, 2, 9)
    assert predict_middle(1, 2, 3, BOUNDARY_SYMBOL, 9) == pytest.approx(
        predict_middle(1, 2, 3)
    )


@pytest.mark.parametrize("lanes, logits", [(5, 2_000), (1_024, 10**7)])
@pytest.mark.parametrize("memory", [0, 6])
def test_hidden_state_propagates_through_long_text(monkeypatch, lanes, logits, memory):
    monkeypatch.setattr(gru, "_LANES", lanes)
    monkeypatch.setattr(gru, "_LOGITS_AT_ONCE", logits)
    network = Network.random(4, 3, np.random.default_rng(1))
    network.inputs[:, 1, :BOUNDARY_SYMBOL] += memory
    text = generate_text(random.Random(4), 300, "cc").encode()
    actual = np.hstack(list(network.probabilities(np.array(list(text)))))
    assert np.allclose(actual, reference_forward_pass(network, text), atol=2e-5)


def test_document_probabilities_are_mean_pooled_over_bytes(model):
    rng = random.Random(5)
    texts = [
        generate_text(rng, 200, "aa") + generate_text(rng, 300, "bb"),
        "",
        "ка",
        generate_text(rng, 9, "cc"),
    ]
    for text, pooled in zip(texts, model.pooled(pa.array(texts))):
        expected = (
            reference_forward_pass(model.network, text.encode()).mean(axis=1)
            if text
            else 0
        )
        assert np.allclose(pooled, expected, atol=1e-5)


def test_sample_contains_whole_texts_within_limits(spark):
    rows = build_corpus(1, 150)
    docs_df = documents(spark, rows + rows[:1] * 50)
    texts = {row[1] for row in rows}
    assert sorted(
        language._sample_documents(docs_df, 1_000, 10**6)["text"].to_pylist()
    ) == sorted(texts)
    small_sample = language._sample_documents(docs_df, 1_000, 3)
    assert (
        small_sample["label"].to_pylist() == ["aa", "bb", "cc"]
        and set(small_sample["text"].to_pylist()) < texts
    )


def test_identifies_language_of_held_out_documents(spark, model):
    rows = build_corpus(2, 200)
    predictions = sorted(
        collect_rows(identify_languages(documents(spark, rows).drop("lang"), model))
    )
    assert model.languages == ("aa", "bb", "cc")
    assert (
        sum(prediction[1] == row[2] for prediction, row in zip(predictions, rows))
        >= 197
    )
    assert all(1 / 3 <= score <= 1 for *_, score in predictions)


def test_prediction_uses_full_text_and_spans_cover_every_byte(spark, model):
    rng = random.Random(3)
    prefix = generate_text(rng, 2_000, "aa")
    suffix = " " + generate_text(rng, 6_000, "cc")
    docs_df = documents(spark, [(1, prefix + suffix), (2, None), (3, "")])
    assert (
        identify_languages(docs_df, model).where("doc_id = 1").first().lang_pred == "cc"
    )
    spans = sorted(collect_rows(detect_language_spans(docs_df, model)))
    assert [span[1] for span in spans] == [0, *(span[2] for span in spans[:-1])]
    assert spans[-1][::2] == (1, len((prefix + suffix).encode()))
    assert sum(
        end - start for _, start, end, lang in spans if lang == "aa"
    ) == pytest.approx(len(prefix), 0.05)


def test_handles_edge_case_rows(spark, model):
    result_df = identify_languages(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), model
    )
    rows_without_letters = [(doc_id, "und", False) for doc_id in range(900, 904)]
    expected = rows_without_letters + [
        (doc_id, "aa", True) for doc_id in (904, 905, 905, None)
    ]
    assert_rows_equal(
        result_df.selectExpr("doc_id", "lang_pred", "score > 0"), expected
    )


def test_untrained_model_predicts_undetermined(spark):
    untrained = fit_language_model(documents(spark, []))
    assert collect_rows(
        identify_languages(documents(spark, [(1, "ka")]), untrained)
    ) == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), untrained).isEmpty()


def test_inference_runs_once_per_text_without_shuffle(spark, model):
    docs_df = spark.range(1).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_query_plan(identify_languages(docs_df, model))
    assert plan.count("in_slices") == 1 and "Exchange" not in plan
