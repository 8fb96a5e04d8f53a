"""Similarity scores between match keys, from 0 to 100.

All scores build on one ratio: 200 times the length of the longest common subsequence, divided by
the combined length. They are symmetric and unrounded, null if a key is null and 0 if it has no
tokens. Spark prepares the texts, and only the alignment runs in NumPy.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    arrow_udf,
    length,
    sort_array,
)
from pyspark.sql.types import DoubleType

from rosterlink.functions import kernels
from rosterlink.functions.text import ColumnOrName, tokens


def sorted_words(key: ColumnOrName) -> Column:
    """Return the key's tokens in alphabetical order, as input for the token-based scores."""
    return sort_array(tokens(key))


def sorted_text(key: ColumnOrName) -> Column:
    """Join the key's `sorted_words` with single spaces."""
    return array_join(sorted_words(key), " ")


def ratio(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the similarity ratio of two strings without preprocessing."""
    return arrow_udf(kernels.ratios, DoubleType())(left, right)


def sort_score(words: ColumnOrName, other_words: ColumnOrName) -> Column:
    """Compute the token sort ratio, which ignores word order."""
    return ratio(array_join(words, " "), array_join(other_words, " "))


def partial_score(key: ColumnOrName, other_key: ColumnOrName) -> Column:
    """Score the shorter key against its best-matching window in the longer; substrings score 100."""
    return arrow_udf(kernels.window_ratios, DoubleType())(key, other_key)


def unshared_text(words: ColumnOrName, other_words: ColumnOrName) -> Column:
    """Return the distinct words missing from `other_words`, joined with single spaces."""
    return array_join(array_except(words, other_words), " ")


def set_score(words: ColumnOrName, other_words: ColumnOrName) -> Column:
    """Compute the token set ratio, which ignores extra or repeated words; subsets score 100."""
    shared_text = array_join(array_intersect(words, other_words), " ")
    return arrow_udf(kernels.stem_ratios, DoubleType())(
        length(shared_text),
        unshared_text(words, other_words),
        unshared_text(other_words, words),
    )
