"""Shared schemas and helpers for the corpus tests."""

import random
import re

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.compare import get_physical_plan

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate space-separated random words from the given alphabet."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def spark_hash(*values: str | int | bytes | None) -> int:
    """Compute Spark's xxhash64 of strings and bigints. Pass int column values as four bytes."""
    state = 42
    for value in values:
        if isinstance(value, int):
            value = value.to_bytes(8, "little", signed=True)
        if isinstance(value, str):
            value = value.encode()
        if value is not None:
            state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def with_placeholder_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, with the name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in names))


def uses_python_udf(df: DataFrame) -> bool:
    return re.search("Python|Pandas|Arrow", get_physical_plan(df)) is not None
