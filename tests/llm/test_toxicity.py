"""The insults and surrounding text in these tests use synthetic words."""

import random
import re
import string
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from rosterlink.llm import toxicity
from rosterlink.llm.subwords import LENGTHS, NEUTRAL_SUBWORDS, Bags, hash_subwords
from rosterlink.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal, collect_rows

INSULTS = ["grobnitz", "flurdwick", "zibbleprat", "dolpy", "vumph"]
MISSPELT = ["GROBNITZZ", "flurdwik", "zibblepratt", "gr0bnitz"]


def generate_example(rng: random.Random, insults: list[str]) -> str:
    tokens = words(rng, rng.randint(10, 300), rng.choice(["aa", "bb"]))
    for _ in range(2 + len(tokens) // 30 if insults else 0):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
    return " ".join(tokens)


def build_corpus(seed: int, insults: list[str]) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, generate_example(rng, insults if n % 5 == 0 else [])) for n in range(300)
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = with_clashing_columns(
        documents(spark, build_corpus(1, INSULTS) + EDGE_CASE_ROWS)
    )
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (900, 0),
        (905, 0),
        (777, 1),
    ]
    return fit_toxicity_model(docs, labels(spark, label_rows))


def get_subword_indices(text: str, **options) -> np.ndarray:
    return np.concatenate(
        [indices for _, indices in hash_subwords(pa.array([text]), **options)]
    )


def test_hashes_character_ngrams_of_each_word():
    texts = ["Été, a-b", "", "été abcdefgh"]
    padded_words = [
        (0, "<été>"),
        (0, "<a>"),
        (0, "<b>"),
        (2, "<été>"),
        (2, "<abcdefgh>"),
    ]
    ngrams = [
        (doc_index, word[start : start + n])
        for n in LENGTHS
        for doc_index, word in padded_words
        for start in range(len(word) - n + 1)
    ]
    ((doc_indices, subword_indices),) = hash_subwords(pa.array(texts))
    assert doc_indices.tolist() == [doc_index for doc_index, _ in ngrams]
    ngram_index_pairs = {
        (ngram, index) for (_, ngram), index in zip(ngrams, subword_indices)
    }
    assert (
        len(ngram_index_pairs)
        == len(set(subword_indices))
        == len({ngram for _, ngram in ngrams})
    )


def test_chunking_long_text_preserves_subwords():
    text = generate_example(random.Random(4), ["Éléphant", "x" * 90])
    assert sorted(get_subword_indices(text, limit=20)) == sorted(
        get_subword_indices(text)
    )
    assert (
        max(len(indices) for _, indices in hash_subwords(pa.array([text]), limit=20))
        < 500
    )
    single, repeated = (
        Bags.of(pa.array([f"{text} " * repeats])) for repeats in (1, 1_000)
    )
    assert np.allclose(
        single.share / single.share.sum(), repeated.share / repeated.share.sum()
    )


def test_every_training_subword_has_nonzero_embedding(model):
    indices = get_subword_indices(
        " ".join(text for _, text in build_corpus(1, INSULTS))
    )
    assert model.embeddings[:, indices].any(axis=0).all()


def test_score_matches_softmax_classifier_on_mean_embedding(spark, model):
    def reference_score(text: str) -> float:
        vectors = [
            model.embeddings[:, index]
            for word in text.split()
            for index in get_subword_indices(word)
        ]
        mean = np.sum(vectors, axis=0, dtype=float) / (len(vectors) + NEUTRAL_SUBWORDS)
        clean, toxic = np.exp(model.weights @ mean + model.bias)
        return toxic / (clean + toxic)

    rows = build_corpus(3, MISSPELT)[:11]
    scores = dict(collect_rows(score_toxicity(documents(spark, rows), model)))
    assert scores == pytest.approx(
        {doc_id: reference_score(text) for doc_id, text in rows}, rel=1e-3
    )


def test_embedding_and_softmax_gradients_match_finite_differences():
    bags, targets = Bags.of(pa.array(["abc abd " * 99, "abd x " * 50, ""])), np.array(
        [1, 0, 0]
    )
    unique_indices, inverse_indices = np.unique(bags.row, return_inverse=True)
    bags, rng = bags._replace(row=inverse_indices), np.random.default_rng(0)
    model = toxicity.ToxicityModel(
        *(rng.normal(size=shape) for shape in ((3, len(unique_indices)), (2, 3), 2))
    )

    def compute_loss() -> float:
        mean_embeddings = np.array(
            [bags.average(column) for column in model.embeddings]
        )
        exp_logits = np.exp(model.weights @ mean_embeddings + model.bias[:, None])
        return -np.log(
            exp_logits[targets, np.arange(3)] / exp_logits.sum(axis=0)
        ).mean()

    for weights, gradient in zip(model, model.gradients(bags, targets)):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


@pytest.mark.parametrize("insults", [INSULTS, MISSPELT])
def test_detects_held_out_insults_and_unseen_misspellings(spark, model, insults):
    scores = collect_rows(
        score_toxicity(documents(spark, build_corpus(2, insults)), model)
    )
    assert sum(score >= 0.5 for doc_id, score in scores if doc_id % 5 == 0) >= 57
    assert sum(score >= 0.5 for doc_id, score in scores if doc_id % 5) <= 2


@pytest.mark.parametrize("edit", ["replaced", "doubled", "dropped"])
def test_detects_insults_with_single_character_edits(spark, model, edit):
    rng = random.Random(edit)

    def apply_edit(match: re.Match) -> str:
        word = match[0]
        index = rng.randrange(len(match[0]))
        other_char = rng.choice(string.ascii_lowercase.replace(word[index], ""))
        replacement = {
            "replaced": other_char,
            "doubled": word[index] * 2,
            "dropped": "",
        }[edit]
        return word[:index] + replacement + word[index + 1 :]

    rows = [
        (doc_id, re.sub("|".join(INSULTS), apply_edit, text))
        for doc_id, text in build_corpus(2, INSULTS)[::5]
    ]
    assert drop_toxic(documents(spark, rows), model).count() <= 0.1 * len(rows)


def test_averages_models_across_shards(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_TEXTS_PER_SHARD", 100)
    monkeypatch.setattr(toxicity, "_LEAST_PER_CLASS", 30)
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    averaged_model = fit_toxicity_model(
        documents(spark, build_corpus(1, INSULTS)), labels_df, updates=60
    )
    clean_df = drop_toxic(documents(spark, build_corpus(2, INSULTS)), averaged_model)
    assert_rows_equal(clean_df.select("doc_id"), [(n,) for n in range(300) if n % 5])


def test_unseen_words_sharing_one_syllable_with_an_insult_are_not_flagged(spark, model):
    docs = documents(spark, [(1, "green fields"), (2, "a flat brick floor")])
    assert drop_toxic(docs, model).count() == 2


def test_keeps_edge_case_rows_and_detects_insults_at_end_of_long_text(spark, model):
    long_toxic_text = " ".join(words(random.Random(3), 20_000) + INSULTS * 700)
    clean_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    docs = clean_df.union(
        with_clashing_columns(
            documents(spark, [(1, long_toxic_text), (None, "grobnitz")])
        )
    )
    assert_rows_equal(drop_toxic(docs, model), collect_rows(clean_df))
    assert (
        score_toxicity(docs, model).where("score BETWEEN 0 AND 1").count()
        == len(EDGE_CASE_ROWS) + 2
    )


@pytest.mark.parametrize("known", [[], [(905, 0)]])
def test_drops_no_rows_without_toxic_training_examples(spark, known):
    docs = documents(spark, EDGE_CASE_ROWS)
    untrained_model = fit_toxicity_model(docs, labels(spark, known))
    assert drop_toxic(docs, untrained_model).count() == len(EDGE_CASE_ROWS)
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()


def test_sample_respects_max_documents_with_duplicate_ids(spark, monkeypatch):
    sharding_spy = Mock(wraps=toxicity._in_shards)
    monkeypatch.setattr(toxicity, "_in_shards", sharding_spy)
    docs = documents(
        spark, [(int(n % 5 == 0), text) for n, text in build_corpus(1, INSULTS)]
    )
    fit_toxicity_model(
        docs, labels(spark, [(0, 0), (1, 1)]), max_documents=40, updates=1
    )
    assert 20 <= sharding_spy.call_args.args[0].count() <= 40
