"""Keyed Parquet tables with atomic upserts and deletes.

Each table is hash-partitioned by key into buckets, and each bucket is a plain Parquet directory.
A lookup reads only the buckets containing its keys, and a merge rewrites only the affected buckets.
Rows that cannot match any change are copied without a shuffle.

A commit writes new directories, then publishes a marker in `_commits` that maps each bucket to its
directory. Directories not listed in a marker are never read, so an interrupted commit leaves either
the old tables or the new ones. If two writers commit the same version, the second fails. Files in a
store are never overwritten or deleted.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithstar.functions.numbers import hash_bucket
from kithstar.session import get_num_store_buckets
from kithstar.sources.filesystem import create_marker, list_names, read_text
from kithstar.sources.scratch import save
from kithstar.sources.sieve import sieve

REMOVED_COL = "removed"

_MAX_PUSHDOWN_KEYS = 1000

# Maps each non-empty bucket, such as "bucket=3", to the commit directory that contains it.
_BucketDirs = dict[str, str]


@dataclass(frozen=True)
class TableSpec:
    """The schema and non-null primary key columns of a stored table."""

    schema: str
    keys: Sequence[str]


class KeyedStore:
    """A snapshot of the tables in a directory, taken on open, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, path: str, tables: Mapping[str, TableSpec]):
        self._spark = spark
        self._path = path
        self._tables = tables
        num_buckets = get_num_store_buckets(spark)
        self._state = {"version": -1, "buckets": num_buckets, "folders": {}}
        if markers := [
            name for name in list_names(spark, f"{path}/_commits") if name.isdigit()
        ]:
            self._state = json.loads(read_text(spark, f"{path}/_commits/{markers[-1]}"))
        if "folders" not in self._state:
            raise ValueError(
                f"{path} has an earlier layout; fill a new store in its place"
            )

    @property
    def version(self) -> int:
        """The latest commit version, or -1 if there are no commits."""
        return self._state["version"]

    @property
    def is_empty(self) -> bool:
        """Whether nothing has been committed yet."""
        return self.version < 0

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the result."""
        return self._rows(name, self._folders(name))

    def lookup(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in `keys_df`.

        Only the buckets for those keys are read. `keys_df` is evaluated more than once.
        """
        if not (folders := self._folders(name)):
            return self.read(name)
        keys_df = self._conform(name, keys_df, self._tables[name].keys)
        bucket_ids, key_filter = get_buckets_and_key_filter(keys_df, self._bucket(name))
        pruned_df = self._rows(name, _select_buckets(folders, bucket_ids)).filter(
            key_filter
        )
        candidates_df, _ = sieve(pruned_df, keys_df, keys_df.columns)
        return candidates_df.join(keys_df, keys_df.columns, "left_semi")

    def preview(self, name: str, changes: DataFrame) -> DataFrame:
        """Return the result of merging the changes into a table, without committing."""
        conformed_df = self._conform_changes(name, changes)
        return _merge_changes(self.read(name), conformed_df, self._tables[name].keys)

    def replace(
        self, contents: Mapping[str, DataFrame], version: int | None = None
    ) -> None:
        """Replace the contents of every table in a single commit."""
        self._commit(contents, version, {})

    def merge(
        self, changes: Mapping[str, DataFrame], version: int | None = None
    ) -> None:
        """Merge changes into every table in a single commit. Expects at most one change per key.

        Each row is an upsert, or a delete if its `removed` column is true.
        """
        self._commit(changes, version, self._state["folders"])

    def superseded_folders(self) -> list[str]:
        """List directories the current snapshot no longer uses, for a retention job to delete."""
        live_dirs = {
            folder
            for bucket_dirs in self._state["folders"].values()
            for folder in bucket_dirs.values()
        }
        unused = (
            name
            for name in list_names(self._spark, self._path)
            if name not in live_dirs
        )
        return [
            f"{self._path}/{name}"
            for name in unused
            if "0" < name < _format_version(self.version + 1)
        ]

    def _commit(
        self,
        changes: Mapping[str, DataFrame],
        version: int | None,
        before: Mapping[str, _BucketDirs],
    ) -> None:
        if version is not None and version <= self.version:
            raise ValueError(f"{self._path} is already at version {self.version}")
        version = self.version + 1 if version is None else version
        folders = {
            name: self._rewrite(name, before.get(name, {}), changes[name], version)
            for name in self._tables
        }
        state = self._state | {"version": version, "folders": folders}
        create_marker(
            self._spark,
            f"{self._path}/_commits/{_format_version(version)}",
            json.dumps(state),
        )
        self._state = state

    def _rewrite(
        self, name: str, folders: _BucketDirs, changes: DataFrame, version: int
    ) -> _BucketDirs:
        changes = self._conform_changes(name, changes)
        if not folders:
            output_df = self._gathered(
                name, changes.filter(~F.col(REMOVED_COL)).drop(REMOVED_COL)
            )
            return self._write(name, output_df, version)
        staged = save(changes, buckets=F.collect_set(self._bucket(name)))
        affected_buckets = _select_buckets(folders, staged.metrics["buckets"])
        existing_df = self._rows(name, affected_buckets)
        keys = self._tables[name].keys
        if len(affected_buckets) > 1:
            candidates_df, unchanged_df = sieve(existing_df, staged.frame, keys)
            merged_df = self._gathered(
                name, _merge_changes(candidates_df, staged.frame, keys)
            )
            output_df = merged_df.unionByName(
                unchanged_df.withColumn("bucket", self._bucket(name))
            )
        else:
            # Rebalance the whole bucket so that single-key updates do not fragment its file.
            output_df = self._gathered(
                name, _merge_changes(existing_df, staged.frame, keys)
            )
        written_buckets = self._write(name, output_df, version)
        staged.free()
        return {
            bucket: folders[bucket]
            for bucket in folders
            if bucket not in affected_buckets
        } | written_buckets

    def _gathered(self, name: str, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", self._bucket(name)).hint("rebalance", "bucket")

    def _write(self, name: str, rows: DataFrame, version: int) -> _BucketDirs:
        commit_dir = f"{_format_version(version)}-{uuid4().hex}"
        sorted_df = rows.sortWithinPartitions("bucket", *self._tables[name].keys)
        sorted_df.write.parquet(
            f"{self._path}/{commit_dir}/{name}", partitionBy="bucket"
        )
        written_names = list_names(self._spark, f"{self._path}/{commit_dir}/{name}")
        return {
            bucket: commit_dir
            for bucket in written_names
            if bucket.startswith("bucket=")
        }

    def _rows(self, name: str, folders: _BucketDirs) -> DataFrame:
        schema = self._tables[name].schema
        if not folders:
            return create_empty_df(self._spark, schema)
        paths = (
            f"{self._path}/{folder}/{name}/{bucket}"
            for bucket, folder in folders.items()
        )
        return self._spark.read.schema(schema).parquet(*paths)

    def _folders(self, name: str) -> _BucketDirs:
        return self._state["folders"].get(name, {})

    def _bucket(self, name: str) -> Column:
        return hash_bucket(self._state["buckets"], *self._tables[name].keys)

    def _conform(self, name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        schema = StructType.fromDDL(self._tables[name].schema).add(
            REMOVED_COL, "boolean"
        )
        return df.select(
            *(F.col(column).cast(schema[column].dataType) for column in columns)
        )

    def _conform_changes(self, name: str, changes: DataFrame) -> DataFrame:
        if REMOVED_COL not in changes.columns:
            changes = changes.withColumn(REMOVED_COL, F.lit(False))
        columns = StructType.fromDDL(self._tables[name].schema).names
        return self._conform(name, changes, [*columns, REMOVED_COL])


def get_buckets_and_key_filter(
    keys_df: DataFrame, bucket_expr: Column
) -> tuple[list[int], Column]:
    """Return the keys' bucket IDs and, for small key sets, a filter on the first key column.

    Pushing this filter down lets Parquet skip most of each sorted file.
    """
    first_key_col = keys_df.columns[0]
    key_rows = (
        keys_df.select(first_key_col, bucket_expr)
        .distinct()
        .take(_MAX_PUSHDOWN_KEYS + 1)
    )
    if len(key_rows) > _MAX_PUSHDOWN_KEYS:
        return keys_df.agg(F.collect_set(bucket_expr)).first()[0], F.lit(True)
    return list({bucket_id for _, bucket_id in key_rows}), F.col(first_key_col).isin(
        [key for key, _ in key_rows]
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty and can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def _format_version(version: int) -> str:
    return f"{version:012d}"


def _select_buckets(folders: _BucketDirs, numbers: Sequence[int]) -> _BucketDirs:
    buckets = (f"bucket={bucket_id}" for bucket_id in sorted(numbers))
    return {bucket: folders[bucket] for bucket in buckets if bucket in folders}


def _merge_changes(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    unchanged_df = rows.join(changes.select(*keys), list(keys), "left_anti").select(
        *rows.columns
    )
    return unchanged_df.unionByName(
        changes.filter(~F.col(REMOVED_COL)).select(*rows.columns)
    )
