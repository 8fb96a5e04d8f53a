import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array

from rosterlink.functions import names
from rosterlink.functions.text import WHITESPACE, strip, tokens
from rosterlink.functions.variants import search_variants
from rosterlink.operators.frames import MissingColumnsError
from rosterlink.operators.names import insert_surname_first
from tests.builders import evaluate
from tests.model import rules
from tests.support import batches_of

RAW_NAME_TEXTS = st.text(
    st.sampled_from(
        [*"aabBCz09-.'éÉæÆǽøßǅИ😀", "\N{COMBINING ACUTE ACCENT}", *" \t\xa0"]
    )
)


def variants(name):
    return search_variants(name, tokens(name))


def test_match_keys(spark):
    expected = {
        "Émile Varnier": "emile varnier",
        "Jean-Luc N'Dalé": "jean luc ndale",
        "Søren Kjær": "sren kjaer",
        "  A.  B ": "a  b",
        "-Ana-": " ana ",
        "Иван Петров": "",
        None: None,
    }
    assert evaluate(spark, names.match_key, list(expected)) == list(expected.values())


def test_normalizes_every_character_by_canonical_decomposition(spark):
    code_points = [
        code_point for code_point in range(0x30000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "x".join(map(chr, code_points[start : start + 500]))
        for start in range(0, len(code_points), 500)
    ]
    assert evaluate(spark, names.match_key, texts) == list(map(rules.key, texts))
    assert evaluate(spark, tokens, texts) == list(map(str.split, texts))


def test_strip_handles_all_whitespace_characters(spark):
    assert evaluate(spark, strip, [f"{WHITESPACE}à b{WHITESPACE}"]) == ["à b"]


def test_is_too_short_counts_code_points_after_stripping(spark):
    assert evaluate(spark, names.is_too_short, [" Léo Ba ", "Léo Bal", "😀" * 6]) == [
        True,
        False,
        True,
    ]


def test_name_reordering_formats(spark):
    expected = {
        "Émile Varnier": ["VARNIER Émile", "Varnier Émile", "Émile Varnier"],
        "Jan van Oster": ["VAN OSTER Jan", "Oster van Jan", "Jan van Oster"],
        "Luc DE MARRE": ["DE MARRE Luc", "MARRE DE Luc", "DE Luc MARRE"],
        "Paul J. Roux": ["J. ROUX Paul", "Roux J. Paul", "J. Paul Roux"],
        "Ana  Straße": ["STRASSE Ana", "Straße Ana", "Ana  Straße"],
        "TAVINHO": ["TAVINHO ", "TAVINHO", "TAVINHO "],
        " ": [None, "", " "],
        None: [None, "", None],
    }

    def apply_formatters(name):
        formatters = (names.surname_first, names.reversed_tokens, names.capitals_first)
        return array(*(formatter(name) for formatter in formatters))

    assert evaluate(spark, apply_formatters, list(expected)) == list(expected.values())


def test_generates_variants_in_expected_order(spark):
    assert evaluate(spark, variants, ["a a", "É b", "a b c", ""]) == [
        ["a a", "a"],
        ["É b", "É", "b", "b É", "e b", "e", "b e"],
        "a b c,a,b,c,a b,b a,a c,c a,b c,c b,a c b,b a c,b c a,c a b,c b a".split(","),
        [""],
    ]


def test_names_over_six_tokens_expand_to_single_tokens_and_pairs_only(spark):
    six_token_variants, seven_token_variants = evaluate(
        spark, variants, ["a b c d e f", "a b c d e f g"]
    )
    assert (len(six_token_variants), len(seven_token_variants)) == (1956, 1 + 7 + 7 * 6)


@pytest.mark.parametrize(
    "function, rule",
    [
        (names.match_key, rules.key),
        (names.surname_first, rules.surname_first),
        (names.reversed_tokens, rules.backwards),
        (names.capitals_first, rules.capitals_first),
        (variants, rules.variants),
    ],
)
@given(texts=batches_of(RAW_NAME_TEXTS))
def test_name_functions_match_reference_model_on_arbitrary_text(
    spark, function, rule, texts
):
    assert evaluate(spark, function, texts) == list(map(rule, texts))


def test_reordered_column_replaces_stale_column_and_follows_name_column(spark):
    input_df = spark.sql(
        "SELECT 'old' AS NOM_INVERSE, 1 AS `a.b`, 'Luc Marre' AS NOM, 2 AS `c-d`"
    )
    result_df = insert_surname_first(input_df, "NOM", "NOM_INVERSE")
    assert result_df.columns == ["a.b", "NOM", "NOM_INVERSE", "c-d"]
    assert tuple(result_df.first()) == (1, "Luc Marre", "MARRE Luc", 2)
    with pytest.raises(MissingColumnsError, match="Missing column.* nom;"):
        insert_surname_first(input_df)
