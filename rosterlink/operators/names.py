"""Match keys, token orderings and search variants for roster names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode, when

from rosterlink.functions.names import (
    capitals_first,
    is_too_short,
    match_key,
    reversed_tokens,
    surname_first,
)
from rosterlink.functions.text import has_token, tokens
from rosterlink.functions.variants import (
    MAX_FULLY_EXPANDED,
    exceeds_expansion_limit,
    search_variants,
)
from rosterlink.operators.frames import aggregate, compute_once, quoted, require_columns
from rosterlink.schemas import ORIGIN_COLUMNS
from rosterlink.sources.sheet_decoding import TEXT


def with_match_key(df: DataFrame) -> DataFrame:
    """Add the match_key of nom and a too_short flag for names too short to search."""
    return compute_once(df, match_key=match_key("nom"), too_short=is_too_short("nom"))


def get_distinct_names(roster: DataFrame) -> DataFrame:
    """Return one row per distinct raw name: nom, match_key, too_short and roster_rows.

    Matching runs on this output, so duplicate names add no matching cost.
    """
    named_rows = require_columns(roster, ["nom"]).where("nom IS NOT NULL")
    name_counts = aggregate(named_rows, ["nom"], roster_rows="count(*)")
    return with_match_key(name_counts).select(
        "nom", "match_key", "too_short", "roster_rows"
    )


def filter_searchable(names: DataFrame) -> DataFrame:
    """Filter `get_distinct_names` output to names long enough to look up, with a non-blank key."""
    return names.where(~col("too_short") & has_token("match_key"))


def build_name_order_forms(roster: DataFrame) -> DataFrame:
    """Return each row's name in surname-first, reversed and capitalized-token-first order."""
    return roster.select(
        *ORIGIN_COLUMNS,
        "nom",
        surname_first("nom").alias("surname_first"),
        reversed_tokens("nom").alias("reversed_tokens"),
        capitals_first("nom").alias("capitals_first"),
    )


def insert_surname_first(
    df: DataFrame, name_column: str = "nom", new_column: str = "nom_inverse"
) -> DataFrame:
    """Insert the "FAMILY Given" form after `name_column`, replacing any existing `new_column`."""
    require_columns(df, [name_column])
    retained_columns = [
        column for column in df.columns if column.lower() != new_column.lower()
    ]
    columns = [col(quoted(column)) for column in retained_columns]
    reordered = surname_first(quoted(name_column)).alias(new_column)
    columns.insert(retained_columns.index(name_column) + 1, reordered)
    return df.select(*columns)


def insert_surname_first_in_sheets(sheets: DataFrame) -> DataFrame:
    """Like `insert_surname_first`, for rows with their own `headers`, `cells` and `cell_types`.

    A NOM cell that holds a number, date or boolean is copied unchanged.
    """
    indexed = sheets.selectExpr(
        "*",
        "int(array_position(headers, 'NOM')) - 1 AS name_at",
        "filter(sequence(0, size(headers) - 1), i -> headers[i] <> 'NOM_INVERSE') AS kept",
    )
    name = expr("cells[name_at]")
    reordered = when(
        expr("cell_types[name_at]") == TEXT, surname_first(name)
    ).otherwise(name)

    def build_insert_expr(array_column: str, value: str) -> str:
        position = "int(array_position(kept, name_at)) + 1"
        return f"array_insert(transform(kept, i -> {array_column}[i]), {position}, {value})"

    return indexed.withColumn("reordered", reordered).selectExpr(
        *ORIGIN_COLUMNS,
        build_insert_expr("headers", "'NOM_INVERSE'") + " AS headers",
        f"if(cells IS NULL, NULL, {build_insert_expr('cells', 'reordered')}) AS cells",
        build_insert_expr("cell_types", "cell_types[name_at]") + " AS cell_types",
    )


def expand_variants(
    names: DataFrame, column: str = "nom", max_tokens: int = MAX_FULLY_EXPANDED
) -> DataFrame:
    """Explode a column into its search variants, adding variant_pos, variant_text and reduced."""
    variants = search_variants(column, "_words", max_tokens)
    return compute_once(names, _words=tokens(column)).select(
        *names.columns,
        posexplode(variants).alias("variant_pos", "variant_text"),
        exceeds_expansion_limit("_words", max_tokens).alias("reduced"),
    )
