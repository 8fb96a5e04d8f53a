"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The four
filter stages read only `doc_id` and `text`, and preserve all input columns regardless of their
names. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterlink.llm.decontamination import drop_contaminated
from rosterlink.llm.exact_dedup import drop_exact_duplicates
from rosterlink.llm.near_dedup import drop_near_duplicates
from rosterlink.llm.queries import (
    build_packed_layout,
    read_corpus_table,
    fit_standard_toxicity_model,
)
from rosterlink.llm.toxicity import drop_toxic
from rosterlink.sources.filesystem import own_folder
from rosterlink.sources.scratch import new_scratch_path, get_scratch_root
from rosterlink.sources.tables import repartition_if_needed


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`.

    Classification uses only the text, treating null as empty, so duplicate rows get the same result.
    If the training data has no toxic examples, no rows are dropped.
    """
    return drop_toxic(
        repartition_if_needed(docs), fit_standard_toxicity_model(spark, sf_dir)
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the lowest id (nulls last).

    Null and empty texts count as duplicates of each other, as do identical rows.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and deduplicate identical rows.

    Texts without words never match and are kept. Null ids are kept if their cluster has no other id.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`.

    Null and empty texts are kept, null ids have no effect, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences, including duplicate rows and null ids.

    A null or empty text contributes only its end token.
    """
    return build_packed_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared scratch directory.

    Only the final table is retained; intermediate outputs are deleted when the run ends.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with own_folder(spark, get_scratch_root(spark), "corpus-stages") as staging_dir:
        paths = [f"{staging_dir}/{name}" for name, _ in STAGES[:-1]] + [
            new_scratch_path(spark, "sequences")
        ]
        for (_, stage), path in zip(STAGES, paths):
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
