"""Checkpoints that let a long-running job resume after an interruption.

Each attempt at a step writes to its own directory. A small manifest, written last, points to the
successful attempt, so a partially written table is never read and no cleanup is needed.
"""

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kithstar.sources.filesystem import (
    create_marker,
    exists,
    read_text,
    validate_no_path_overlap,
    resolve,
)
from kithstar.sources.scratch import scratch_scope
from kithstar.sources.tables import write_table


class PipelineRun:
    """Checkpointed steps for one input table, stored in `run_dir` with `<step>.json` manifests.

    The input is identified by its path, size and modification time. Checkpoints from a different
    input are rejected. Use a new directory after changing code or parameters.
    """

    def __init__(self, spark: SparkSession, input_path: str, run_dir: str) -> None:
        validate_no_path_overlap(spark, [], [input_path, run_dir])
        fs, resolved_path = resolve(spark, input_path)
        self._spark, self._folder = spark, run_dir
        self._input = {
            "path": resolved_path.toString(),
            "bytes": fs.getContentSummary(resolved_path).getLength(),
            "changed": fs.getFileStatus(resolved_path).getModificationTime(),
        }

    def step(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the step's output, computing it only if no earlier attempt completed."""
        manifest_path = f"{self._folder}/{name}.json"
        if not exists(self._spark, manifest_path):
            table_name = f"{name}-{uuid4().hex[:8]}"
            with scratch_scope(self._spark):
                row_count = write_table(
                    compute(), f"{self._folder}/{table_name}"
                ).count()
            manifest = {"table": table_name, "rows": row_count, "input": self._input}
            create_marker(self._spark, manifest_path, json.dumps(manifest))

        manifest = json.loads(read_text(self._spark, manifest_path))
        if manifest["input"] != self._input:
            raise ValueError(
                f"{manifest_path} was made from another input: {manifest['input']}"
            )
        return self._spark.read.parquet(f"{self._folder}/{manifest['table']}")
