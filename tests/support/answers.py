"""Helpers for running catalog queries concurrently.

On tiny datasets a query spends most of its time waiting between stages, so all queries needed by
the selected tests are started together, each in its own session.
"""

from collections.abc import Iterable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from threading import Lock

import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from kithstar.plans.catalog import all_queries
from tests.support import brute_force
from tests.support.datasets import read_table_rows

# PySpark's first `foreachBatch` setup is not thread-safe, so streaming queries run one at a time.
_STREAM_LOCK = Lock()


@dataclass(frozen=True)
class QueryResult:
    """A query's collected result and its source dataset."""

    name: str
    data_dir: str
    frame: DataFrame
    rows: list[Row]

    @property
    def columns(self) -> list[str]:
        return self.frame.columns

    def collect(self) -> list[Row]:
        return self.rows

    def links(self) -> brute_force.Graph:
        return brute_force.build_link_graph(read_table_rows(self.data_dir, "adjacency"))

    def friends(self) -> brute_force.Graph:
        return brute_force.build_friend_graph(
            read_table_rows(self.data_dir, "adjacency")
        )


def parametrize_queries(
    names: str | Iterable[str], *datasets: str
) -> pytest.MarkDecorator:
    """Run a test once per query and dataset, with the result as its `answer` fixture."""
    names = [names] if isinstance(names, str) else names
    cases = [(name, dataset) for name in names for dataset in datasets]
    return pytest.mark.parametrize("answer", cases, indirect=True, ids="-".join)


def run_query(
    spark: SparkSession, name: str, data_dir: str, settings: Mapping[str, str]
) -> QueryResult:
    """Run a query to completion in a new session with the given settings."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    with _STREAM_LOCK if name.startswith("stream_") else nullcontext():
        df = all_queries()[name](session, data_dir)
    return QueryResult(name, data_dir, df, df.collect())
