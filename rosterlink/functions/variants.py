"""Generate the search variants of a name."""

import json
from itertools import combinations, permutations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat,
    concat_ws,
    flatten,
    from_json,
    get,
    lit,
    regexp_extract_all,
    split,
    transform,
    when,
)

from rosterlink.functions.names import match_key
from rosterlink.functions.text import ColumnOrName, as_column

# Six tokens already produce 1,956 permutations; longer names use only single tokens and pairs.
MAX_FULLY_EXPANDED = 6

# A name matching this pattern equals its match key, as does every permutation of its tokens.
_NORMALIZED_KEY_PATTERN = r"^(?! )[a-z0-9 ]++(?<! )\z"


def _encode_index_permutations(count: int) -> str:
    """Encode every permutation of every subset of `count` token indices, such as "0 1 01 10"."""
    positions = "".join(map(str, range(count)))
    subsets = (
        subset for size in range(count) for subset in combinations(positions, size + 1)
    )
    return " ".join(
        "".join(perm) for subset in subsets for perm in permutations(subset)
    )


def _subset_permutations(words: Column, max_tokens: int) -> Column:
    lookup_json = json.dumps(
        [_encode_index_permutations(count) for count in range(max_tokens + 1)]
    )
    encoded_permutations = get(
        from_json(lit(lookup_json), "array<string>"), F.size(words)
    )
    return transform(
        regexp_extract_all(encoded_permutations, lit(r"\d+"), 0),
        lambda perm: array_join(
            transform(split(perm, ""), lambda index: get(words, index.cast("int"))), " "
        ),
    )


def _singles_and_pairs(words: Column) -> Column:
    def pair_with_later_words(word: Column, index: Column) -> Column:
        ordered_pairs = transform(
            F.slice(words, index + 2, F.size(words)),
            lambda other: array(
                concat_ws(" ", word, other), concat_ws(" ", other, word)
            ),
        )
        return flatten(ordered_pairs)

    return concat(words, flatten(transform(words, pair_with_later_words)))


def exceeds_expansion_limit(
    words: ColumnOrName, max_tokens: int = MAX_FULLY_EXPANDED
) -> Column:
    """Check whether a name has too many tokens to be fully expanded."""
    return F.size(words) > max_tokens


def search_variants(
    name: ColumnOrName, words: ColumnOrName, max_tokens: int = MAX_FULLY_EXPANDED
) -> Column:
    """Return the distinct search strings, in order, given a name and a column of its tokens.

    The name comes first, then each permutation of each subset of its tokens, smallest subsets first,
    then the match keys of all these: "É b" gives "É b", "É", "b", "b É", "e b", "e" and "b e".
    Names with more than `max_tokens` tokens use only single tokens and pairs.
    """
    if not 2 <= max_tokens <= 8:
        raise ValueError(
            "From 2 to 8 tokens can be expanded in full; 9 have a million orderings"
        )
    words = as_column(words)
    limited_variants = when(
        exceeds_expansion_limit(words, max_tokens), _singles_and_pairs(words)
    )
    token_variants = limited_variants.otherwise(_subset_permutations(words, max_tokens))
    raw_variants = concat(array(name), token_variants)
    all_variants = concat(raw_variants, transform(raw_variants, match_key))
    return array_distinct(
        when(as_column(name).rlike(_NORMALIZED_KEY_PATTERN), raw_variants).otherwise(
            all_variants
        )
    )
