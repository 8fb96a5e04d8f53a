"""Small test corpora. All words and languages are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ka ki ku mo na ri to se ya wa".split(),
    "bb": "sch ung ber ein keit ä zu ge st pf".split(),
    "cc": "ция ов на ли ст про же ть ко да".split(),
}
# Names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "score kept key body token row_key keep_id component_id n_shingles label found of piece "
    "length offset sequence_id spans place blob_id content page best statistics a.b "
    "term terms shard item block rank ids whitened"
).split()


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, lang: str = "aa") -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=count)
    return "".join(
        word + sep for word, sep in zip(words(rng, count, lang), separators)
    ).strip()


def create_df(spark, rows, **types: pa.DataType):
    """Create a DataFrame with three partitions to expose reliance on row order or co-location."""
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(table).repartition(3)


def documents(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def pages(spark, rows):
    return create_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def benchmark(spark, rows):
    return create_df(spark, rows, item_id=pa.int64(), text=pa.string())


def labels(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


def with_clashing_columns(df):
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


LONG_TEXT = generate_text(random.Random(0), 120_000)
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "12 + 3 😀"),
    (904, LONG_TEXT),
    (905, "kaki mona rito"),
    (905, "kaki mona rito"),
    (None, "seya wakaki tori naku momo sese"),
]
