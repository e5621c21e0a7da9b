"""Dataset I/O. Each table is a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from kithstar import schemas
from kithstar.sources.filesystem import exists
from kithstar.sources.scratch import scratch_path

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several dataset tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write the DataFrame to `path` as Parquet and read it back."""
    df.write.parquet(path, mode=mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream the Parquet files in a directory using the named table's schema."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a dataset table, reading its files in place."""
    if not exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(table_path(data_dir, name))
    # The file source accepts a single file only if the path is a glob pattern.
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", name)


def unpack_export(spark: SparkSession, data_dir: str, name: str) -> str:
    """Write a text export stored as a table of lines to text files and return their directory."""
    export_dir = scratch_path(spark, name)
    read_table(spark, data_dir, name).write.text(export_dir)
    return export_dir
