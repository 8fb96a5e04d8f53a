import os
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, settings

from rosterlink.queries.index import get_queries_by_name
from rosterlink.session import build_session
from tests.model import Model
from tests.odd_tables import build_edge_case_tables, write_tables

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A large, fractional UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """A session that mimics large-table plans: no auto broadcast joins or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


class Dataset:
    """A directory of tables with its brute-force reference model and cached query results."""

    def __init__(self, session, folder: str, pool: ThreadPoolExecutor):
        self.session = session
        self.folder = folder
        self.pool = pool
        self.model = Model(folder)

    @cache
    def start(self, name: str) -> Future:
        return self.pool.submit(
            lambda: get_queries_by_name()[name](self.session, self.folder).toArrow()
        )

    def result(self, name: str) -> pa.Table:
        return self.start(name).result()


@pytest.fixture(scope="session")
def data_folder():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def datasets(request, spark, cluster_like, data_folder, tmp_path_factory):
    """Generated, edge-case and empty datasets. The selected tests' queries run in a thread pool."""
    with ThreadPoolExecutor(6) as pool:
        edge_case_dir = write_tables(
            tmp_path_factory.mktemp("odd"), build_edge_case_tables()
        )
        empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
        by_kind = {
            "generated": Dataset(spark, f"{data_folder}/sf0.01", pool),
            "odd": Dataset(cluster_like, edge_case_dir, pool),
            "empty": Dataset(spark, empty_dir, pool),
        }
        for item in request.session.items:
            parameters = getattr(getattr(item, "callspec", None), "params", {})
            if {"kind", "query"} <= parameters.keys():
                by_kind[parameters["kind"]].start(parameters["query"])
        yield by_kind
        pool.shutdown(cancel_futures=True)
