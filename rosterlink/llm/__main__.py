"""CLI entry point: `python -m rosterlink.llm <query> --tables <folder> --output <folder>`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rosterlink.llm.queries import QUERIES
from rosterlink.session import build_session
from rosterlink.sources.tables import write_table


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a predefined query over a folder of corpus tables and write the result as Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="rosterlink.llm", description=main.__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--tables", required=True, help="folder that holds each <table>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder to write the result into"
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    write_table(
        queries_by_name[options.query](spark, options.tables),
        f"{options.output}/{options.query}",
    )


if __name__ == "__main__":
    main()
