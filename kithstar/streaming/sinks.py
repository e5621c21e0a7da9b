"""Exactly-once streaming sinks and a handle for managing running jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from kithstar.functions.times import utc_date
from kithstar.session import apply_defaults, is_local
from kithstar.sources.filesystem import exists
from kithstar.sources.scratch import materialize, scratch_scope
from kithstar.sources.store import REMOVED_COL, create_empty_df

# State is unbounded without a watermark, so keep it on disk rather than on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This check guards against a watermark dropping late rows between two stateful operators.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


@dataclass(frozen=True)
class ResultTable:
    """A streaming result table, stored as a Parquet changelog in the output subdirectory `name`.

    Each batch appends its changed rows under `batch=N`, with `removed` set for deletes. The row
    from the latest batch is the current record for a key. If one of the keys is a date or
    timestamp, `dated_by` names it, and the rows are partitioned by its UTC `day`.
    """

    name: str
    schema: str
    keys: Sequence[str]
    dated_by: str | None = None


@dataclass(frozen=True)
class StreamJob:
    """A handle to a job's streaming queries. `result` reads the output written so far."""

    queries: list[StreamingQuery]
    result: Callable[[], DataFrame]

    def alongside(self, side_job: "StreamJob") -> "StreamJob":
        """Combine this job with one that writes a side output, keeping this job's result."""
        return StreamJob([*self.queries, *side_job.queries], self.result)

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the result. If one fails, stop them all."""
        try:
            running = self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        """Stop the queries. Restarting with the same output path resumes from the checkpoint."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class OutputConfig:
    """A job's output path and trigger interval.

    With an `interval` such as "1 minute", the job runs until it is stopped. Without one, it
    processes all available data and terminates.
    """

    path: str
    interval: str | None = None

    def append(
        self, df: DataFrame, name: str, file_format: str = "parquet"
    ) -> StreamJob:
        """Append a stream to the directory `name` using Spark's transactional file sink."""
        spark = df.sparkSession
        output_dir = self._folder_to_append_to(spark, name)
        writer = df.writeStream.format(file_format).option("path", output_dir)
        query = self._start(spark, writer, name)
        return StreamJob(
            [query], lambda: spark.read.load(output_dir, file_format, df.schema)
        )

    def append_batches(
        self,
        df: DataFrame,
        name: str,
        schema: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> StreamJob:
        """Append each transformed batch under `name`. A replay overwrites its own partition."""
        spark = df.sparkSession
        output_dir = self._folder_to_append_to(spark, name)

        def write(batch_df: DataFrame, batch_id: int) -> None:
            transform(batch_df).write.parquet(
                f"{output_dir}/batch={batch_id}", mode="overwrite"
            )

        def read_result() -> DataFrame:
            if not exists(spark, output_dir):
                return create_empty_df(spark, schema)
            return spark.read.schema(schema).parquet(output_dir).drop("batch")

        return StreamJob([self._for_each_batch(df, name, "append", write)], read_result)

    def revise(
        self,
        changes_df: DataFrame,
        table: ResultTable,
        transform: Callable[
            [DataFrame, int], DataFrame
        ] = lambda batch_df, batch_id: batch_df,
    ) -> StreamJob:
        """Upsert each batch's changed rows by appending them to the table's changelog.

        `transform` converts a batch to the table's rows if it is not already in that form.
        """
        spark = changes_df.sparkSession
        self._folder_to_append_to(spark, table.name)

        def write(batch_df: DataFrame, batch_id: int) -> None:
            self.write_batch(transform(batch_df, batch_id), table, batch_id)

        query = self._for_each_batch(changes_df, table.name, "update", write)
        return StreamJob([query], lambda: self.read(spark, table))

    def write_batch(self, df: DataFrame, table: ResultTable, batch_id: int) -> None:
        """Write a batch's changed rows, unless an earlier attempt already committed them.

        An interrupted attempt can only leave a subset of the same rows, which reads deduplicate.
        """
        batch_dir = f"{self.path}/{table.name}/batch={batch_id}"
        if exists(df.sparkSession, f"{batch_dir}/_SUCCESS"):
            return
        if REMOVED_COL not in df.columns:
            df = df.withColumn(REMOVED_COL, F.lit(False))
        df = df.select(*StructType.fromDDL(table.schema).names, REMOVED_COL)
        partition_cols = []
        if table.dated_by:
            is_date = dict(df.dtypes)[table.dated_by] == "date"
            day = F.col(table.dated_by) if is_date else utc_date(table.dated_by)
            df = df.withColumn("day", day)
            partition_cols = ["day"]
        df.hint("rebalance", *partition_cols).write.parquet(
            batch_dir, mode="append", partitionBy=partition_cols
        )

    def read_batch(
        self, spark: SparkSession, table: ResultTable, batch_id: int
    ) -> DataFrame:
        """Return a batch's changed rows with the `removed` flag, or no rows if it has not run."""
        df = self._rows(spark, f"{table.name}/batch={batch_id}", table.schema)
        return df.dropDuplicates(list(table.keys))

    def read(
        self, spark: SparkSession, table: ResultTable, since: date | None = None
    ) -> DataFrame:
        """Return the current snapshot. If partitioned by day, skip partitions before `since`."""
        history_df = self._rows(
            spark, table.name, f"{table.schema}, batch bigint, day date"
        )
        if since:
            history_df = history_df.filter(F.col("day") >= since)
        columns = StructType.fromDDL(table.schema).names
        values = F.struct(
            REMOVED_COL, *(column for column in columns if column not in table.keys)
        )
        latest_df = history_df.groupBy(*table.keys).agg(
            F.max_by(values, "batch").alias("last")
        )
        return (
            latest_df.select(*table.keys, "last.*")
            .filter(~F.col(REMOVED_COL))
            .select(columns)
        )

    def _rows(self, spark: SparkSession, subdir: str, schema: str) -> DataFrame:
        path = f"{self.path}/{subdir}"
        schema = f"{schema}, {REMOVED_COL} boolean"
        if not exists(spark, path):
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(path)

    def _checkpoint(self, name: str) -> str:
        return f"{self.path}/checkpoints/{name}"

    def _folder_to_append_to(self, spark: SparkSession, name: str) -> str:
        """Return the output directory, raising if it exists but its checkpoint is missing.

        Without the checkpoint, a query would mistake new batches for ones already written.
        """
        output_dir = f"{self.path}/{name}"
        if exists(spark, output_dir) and not exists(spark, self._checkpoint(name)):
            raise ValueError(
                f"{output_dir} was filled by a query whose checkpoint is gone"
            )
        return output_dir

    def _for_each_batch(
        self,
        df: DataFrame,
        name: str,
        mode: str,
        write: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        spark = df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Always compute the batch, exactly once, because doing so commits the stream's state.
            # Read it back in the caller's session, where AQE splits skewed partitions.
            with scratch_scope(spark):
                write(materialize(batch_df, spark), batch_id)

        return self._start(
            spark, df.writeStream.outputMode(mode).foreachBatch(process_batch), name
        )

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self._checkpoint(name))
        with _state_store_defaults(spark):
            return writer.trigger(**trigger).start()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    defaults = dict(_STATE_STORE_CONF)
    if is_local(spark):
        # State partitions are never coalesced, and the default 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
