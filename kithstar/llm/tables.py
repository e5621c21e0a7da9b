"""Read the corpus tables in a dataset directory.

documents      doc_id bigint, text string, lang string, source string, n_chars bigint
labels         doc_id bigint, quality int (1 is good), toxic int
pages          page_id bigint, url string, html string
conversations  conv_id bigint, turn bigint, role string, text string
embeddings     vec_id bigint, embedding array<float>
"""

from pyspark.sql import DataFrame, SparkSession

from kithstar.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns in its files."""
    return spark.read.parquet(table_path(data_dir, name))
