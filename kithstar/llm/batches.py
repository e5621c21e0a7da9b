"""Helpers for passing texts to Python UDFs in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kithstar.llm.columns import null_to_empty
from kithstar.session import apply_defaults

# Vectorised text processing needs tens of bytes of working memory per input byte in a slice.
SLICE_BYTES = 1 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size for wide rows, unless the session already configures a limit."""
    apply_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"})


def map_texts(
    spark: SparkSession,
    text: Column | str,
    return_type: str,
    func: Callable[[Iterator[list[bytes]]], Iterator[pa.Array]],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute one value per text with `func`, which maps each slice of a task's texts to an array.

    Texts are passed unsplit as UTF-8 bytes, with nulls treated as empty. A slice is emitted once it
    reaches `slice_bytes`, so memory use scales with the longest text, not the partition size.
    """
    limit_arrow_batches(spark)

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(_iter_text_slices(batches, slice_bytes))

    return process_batches(null_to_empty(text).cast("binary"))


def _iter_text_slices(
    batches: Iterable[pa.Array], slice_bytes: int
) -> Iterator[list[bytes]]:
    for batch in batches:
        texts, n_bytes = [], 0
        for text in batch.to_pylist():
            texts.append(text)
            n_bytes += len(text)
            if n_bytes >= slice_bytes:
                yield texts
                texts, n_bytes = [], 0
        if texts:
            yield texts
