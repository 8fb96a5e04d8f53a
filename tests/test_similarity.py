import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlink.functions import kernels
from rosterlink.operators.scoring import SCORES, score_names
from tests.builders import random_word, add_typos
from tests.model import rules
from tests.support import collect_rows

SHORT_TEXTS = st.text("abc", min_size=1, max_size=40)


def reference_lcs_length(a, b):
    row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row, row = row, [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def compute_scores(spark, pairs):
    df = spark.createDataFrame(pa.table(list(zip(*pairs)), ["a", "b"]))
    return collect_rows(score_names(df, "a", "b").select(*SCORES, "score"))


@settings(max_examples=100)
@given(st.lists(st.tuples(SHORT_TEXTS, SHORT_TEXTS), min_size=1, max_size=8))
def test_ratios_match_reference_lcs(pairs):
    left, right = map(pa.array, zip(*pairs))
    expected = [200 * reference_lcs_length(a, b) / (len(a) + len(b)) for a, b in pairs]
    assert kernels.ratios(left, right).to_pylist() == expected
    assert [rules.similarity_ratio(*pair) for pair in pairs] == expected
    assert kernels.window_ratios(left, right).to_pylist() == [
        rules.partial_score(*p) for p in pairs
    ]


def test_known_scores(spark):
    cases = {
        ("varnier emile", "emile varnier"): (100, 70, 100),
        ("emile varnier", "emile varnier junior"): (78.79, 100, 100),
        ("emile varnier", "emile paul varnier"): (83.87, 81.82, 100),
        ("ruben costa", "ruben costanza"): (88, 100, 88),
        ("sren lindqvist", "soren lindqvist"): (96.55, 96.30, 96.55),
        ("noe marin", "noe merin"): (88.89, 88.89, 88.89),
        ("emile varnier", "emile dubois"): (40, 66.67, 58.82),
        ("emile varnier", "mil"): (37.5, 100, 37.5),
    }
    for actual, expected in zip(
        compute_scores(spark, list(cases)), cases.values(), strict=True
    ):
        assert actual == pytest.approx((*expected, max(expected)), abs=0.005)


def test_score_at_threshold_is_exact(spark):
    assert compute_scores(spark, [("noe martin", "noe mertin")]) == [(90, 90, 90, 90)]


def test_null_names_score_null_and_blank_keys_score_zero(spark):
    pairs = [(None, "a"), ("", None), ("", ""), ("- -", "a - b"), ("Иван", "Иван")]
    assert compute_scores(spark, pairs) == [(None,) * 4] * 2 + [(0, 0, 0, 0)] * 3


def test_scores_are_symmetric_and_exact_at_any_length(spark):
    rng = random.Random(1)
    word_counts = [rng.choice([1, 2, 2, 3, 5, 12]) for _ in range(400)] + [45, 50]
    names = [
        "\N{EM SPACE}".join(random_word(rng) for _ in range(count))
        for count in word_counts
    ]
    pairs = [(name, add_typos(rng, name)) for name in names] + list(
        zip(names, names[1:])
    )
    expected = [rules.similarity_scores(*pair) for pair in pairs]
    assert compute_scores(spark, pairs + [pair[::-1] for pair in pairs]) == expected * 2


def test_strings_within_max_edit_distance_share_a_masked_hash():
    rng = random.Random(2)
    for edits in range(kernels.MAX_MASKED_EDITS + 1):
        texts = [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz09 ", k=30))
            for _ in range(200)
        ]
        deleted_indices = [set(rng.sample(range(30), edits)) for _ in texts]
        edited_texts = [
            "".join(c for i, c in enumerate(t) if i not in deleted)
            for t, deleted in zip(texts, deleted_indices)
        ]
        hashes = kernels.masked_hashes(
            pa.array(texts), pa.array([edits] * 200)
        ).to_pylist()
        max_edits = pa.array([kernels.MAX_MASKED_EDITS] * 200)
        edited_hashes = kernels.masked_hashes(
            pa.array(edited_texts), max_edits
        ).to_pylist()
        assert all(
            set(original) & set(edited)
            for original, edited in zip(hashes, edited_hashes)
        )
