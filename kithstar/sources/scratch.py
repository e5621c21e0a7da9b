"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a result out and reading it back truncates its lineage, protects it against executor loss
and gives the optimizer an actual size instead of an estimate. Each application uses its own
directory, which is deleted when the application exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from threading import Thread
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kithstar.session import broadcast_rows, is_local
from kithstar.sources.filesystem import resolve

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_METRICS_TIMEOUT_SECONDS = 30
_MAX_BROADCAST_BYTES = 64 << 20

_app_scratch_dirs: dict[str, str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temp dir."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file:{Path(tempfile.gettempdir()).resolve()}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up when the application or enclosing `scratch_scope` exits."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _app_scratch_dirs:
        fs, app_dir = resolve(spark, f"{get_shared_dir(spark)}/kithstar-{uuid4().hex}")
        fs.mkdirs(app_dir)
        fs.deleteOnExit(app_dir)
        _app_scratch_dirs[app_id] = app_dir.toString()
    return f"{_scoped_scratch_dir.get() or _app_scratch_dirs[app_id]}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Useful for long-running applications."""
    scope_dir = scratch_path(spark, "scope")
    token = _scoped_scratch_dir.set(scope_dir)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        _remove_scratch(spark, scope_dir)


@dataclass(frozen=True)
class ScratchTable:
    """A scratch table created by `save`, with the metrics collected during the write."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]
    _path: str

    @cached_property
    def join_side(self) -> DataFrame:
        """The table, with a broadcast hint if its row count and size on disk are small enough."""
        fs, hadoop_path = resolve(self.frame.sparkSession, self._path)
        if fs.getContentSummary(hadoop_path).getLength() > _MAX_BROADCAST_BYTES:
            return self.frame
        return broadcast_if_small(self.frame, self.rows)

    def free(self) -> None:
        """Delete the table's files. The table must not be read afterwards."""
        _remove_scratch(self.frame.sparkSession, self._path)


def broadcast_if_small(frame: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `max_rows` is within the broadcast limit."""
    return (
        F.broadcast(frame) if max_rows <= broadcast_rows(frame.sparkSession) else frame
    )


def save(
    frame: DataFrame, replacing: ScratchTable | None = None, **metrics: Column
) -> ScratchTable:
    """Materialize the DataFrame, collecting its row count and the given metrics in the same pass.

    In a loop, pass the previous table as `replacing` to delete it once the new one is written.
    """
    observation = Observation()
    aggregates = [
        F.expr("count(1) AS rows"),
        *(m.alias(name) for name, m in metrics.items()),
    ]
    saved_df, path = _parquet_round_trip(frame.observe(observation, *aggregates))
    metric_values = _observed(observation) or saved_df.agg(*aggregates).first().asDict()
    if replacing is not None:
        replacing.free()
    return ScratchTable(saved_df, metric_values.pop("rows"), metric_values, path)


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize the DataFrame for reuse, reading it back with `spark` if provided."""
    return _parquet_round_trip(frame, spark)[0]


def materialize_bucketed(frame: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Materialize the DataFrame as a bucketed table so that joins on `keys` do not shuffle it.

    Spark only supports bucketed writes through the catalog, so the table is registered briefly.
    """
    spark = frame.sparkSession
    table_name = f"kithstar_{uuid4().hex}"
    writer = (
        frame.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    )
    writer.saveAsTable(table_name, "parquet", path=scratch_path(spark, "buckets"))
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def read_scratch_tables(tables: list[ScratchTable]) -> DataFrame:
    """Read scratch tables that share a schema in a single scan."""
    first_df = tables[0].frame
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(t._path for t in tables)
    )


def _observed(observation: Observation) -> dict[str, Any] | None:
    """Return the observed metrics, or None on timeout: an overloaded listener bus drops events."""
    metrics = {}
    fetch_thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    fetch_thread.start()
    fetch_thread.join(_METRICS_TIMEOUT_SECONDS)
    return None if fetch_thread.is_alive() else metrics


def _remove_scratch(spark: SparkSession, path: str) -> None:
    """Recursively delete a path, which must have come from `scratch_path` in this run."""
    fs, hadoop_path = resolve(spark, path)
    fs.delete(hadoop_path, True)


def _parquet_round_trip(
    frame: DataFrame, spark: SparkSession | None = None
) -> tuple[DataFrame, str]:
    spark = spark or frame.sparkSession
    path = scratch_path(spark, "table")
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return spark.read.schema(frame.schema).parquet(path), path
