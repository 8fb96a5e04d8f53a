"""A cheap prefilter that prunes most name pairs before scoring, with no false negatives.

Each key is summarized once as a few 64-bit masks. A join then needs only bit counts to detect pairs
for which none of the three scores can reach the threshold. With the threshold as a fraction t, two
strings can reach it only if at most (1 - t) of their combined characters are unaligned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import ArrayType, LongType

from rosterlink.functions import kernels
from rosterlink.operators.frames import compute_once
from rosterlink.operators.scoring import with_words

# Prevents floating-point error from rejecting pairs that meet a bound exactly.
_EPSILON = 1e-9


def max_unaligned_fraction(threshold: float) -> float:
    """Return the fraction of two strings' total length that may be unaligned at `threshold`."""
    return 1 - threshold / 100 + _EPSILON


def _max_unaligned_fraction_of_longer(threshold: float) -> float:
    """Return the fraction of the longer string that may be unaligned at `threshold`."""
    tolerance = max_unaligned_fraction(threshold)
    return 2 * tolerance / (1 + tolerance)


def fingerprint(key: str) -> Column:
    """Encode the key as an array of longs: a letter bitmask followed by bigram bitmasks."""
    return arrow_udf(kernels.fingerprints, ArrayType(LongType()))(key)


def with_summary(names: DataFrame, key: str, threshold: float) -> DataFrame:
    """Add the summary columns used by `could_match`, prefixed with the key column's name."""
    words_column = f"{key}_words"
    tokenized = with_words(names, key)

    def token_mask_sql(tokens_sql: str) -> str:
        bits = "shiftleft(1L, hash(word)) | shiftleft(1L, hash(word) >> 6)"
        return f"aggregate({tokens_sql}, 0L, (seen, word) -> seen | {bits})"

    max_unaligned_chars = (
        f"{_max_unaligned_fraction_of_longer(threshold)}D * length({key})"
    )
    required_tokens = (
        f"filter({words_column}, word -> length(word) + 1 > {max_unaligned_chars})"
    )
    duplicate_length = f"length(concat_ws('', {words_column})) - length(concat_ws('', array_distinct({words_column})))"
    summary = {
        "size": f"length({key})",
        "repeated": duplicate_length,
        "tokens": token_mask_sql(words_column),
        "essential": token_mask_sql(required_tokens),
        "letters": "_bits[0]",
        **{f"bigrams{i}": f"_bits[{i + 1}]" for i in range(kernels.BIGRAM_WORDS)},
    }
    # In a plain projection these would become plan constraints, and Spark 4.1 can fail to propagate
    # a constraint containing a lambda through a union.
    columns = {f"{key}_{name}": expr(sql) for name, sql in summary.items()}
    return compute_once(
        tokenized.withColumn("_bits", fingerprint(key)), **columns
    ).drop("_bits")


def could_match(left: str, right: str, threshold: float) -> Column:
    """Return a predicate that is false only if two summarized keys cannot reach the threshold."""
    tolerance = max_unaligned_fraction(threshold)
    longer_tolerance = _max_unaligned_fraction_of_longer(threshold)

    # Compare full names in any token order: a letter found in only one name must be unaligned.
    full_name_condition = f"""
        bit_count({left}_letters ^ {right}_letters)
        <= {tolerance}D * ({left}_size + {right}_size) + {left}_repeated + {right}_repeated"""

    # Compare one name with the token intersection: only very short tokens may be missing.
    def token_subset_condition(a: str, b: str) -> str:
        return f"""
            ({a}_essential & ~{b}_tokens) = 0
            AND bit_count({a}_letters & ~{b}_letters) <= {longer_tolerance}D * {a}_size + {a}_repeated"""

    # Compare the shorter name with a substring of the longer. The shorter name loses two bigrams
    # per unaligned character of its own, and one per unaligned character in the substring.
    def substring_condition(a: str, b: str) -> str:
        missing_bigrams = " + ".join(
            f"bit_count({a}_bigrams{i} & ~{b}_bigrams{i})"
            for i in range(kernels.BIGRAM_WORDS)
        )
        return f"""
            {a}_size <= {b}_size
            AND bit_count({a}_letters & ~{b}_letters) <= {longer_tolerance}D * {a}_size
            AND {missing_bigrams} <= {max(2 * longer_tolerance, 3 * tolerance)}D * {a}_size"""

    conditions = [full_name_condition]
    for a, b in ((left, right), (right, left)):
        conditions += [token_subset_condition(a, b), substring_condition(a, b)]
    return expr(" OR ".join(f"({condition})" for condition in conditions))
