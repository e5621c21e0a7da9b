"""Collect shuffle metrics for a block of code from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

_TAG = "kithstar.traffic"


@dataclass
class ShuffleMetrics:
    """Total shuffle rows and bytes written, and the maximum rows written by a single task."""

    rows: int = 0
    bytes: int = 0
    widest_task: int = 0


@contextmanager
def traffic(spark: SparkSession, folder: Path) -> Iterator[ShuffleMetrics]:
    """Measure shuffle writes of the jobs this thread runs in the block. Metrics are set on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    run_id = uuid4().hex
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        run_id,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    spark.sparkContext.setLocalProperty(_TAG, run_id)
    metrics = ShuffleMetrics()
    try:
        yield metrics
    finally:
        spark.sparkContext.setLocalProperty(_TAG, None)
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()

    stage_ids = set()
    for event in map(json.loads, (folder / run_id).read_bytes().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            if event.get("Properties", {}).get(_TAG) == run_id:
                stage_ids.add(event["Stage Info"]["Stage ID"])
        elif event.get("Stage ID") in stage_ids and "Task Metrics" in event:
            write_metrics = event["Task Metrics"]["Shuffle Write Metrics"]
            metrics.rows += write_metrics["Shuffle Records Written"]
            metrics.bytes += write_metrics["Shuffle Bytes Written"]
            metrics.widest_task = max(
                metrics.widest_task, write_metrics["Shuffle Records Written"]
            )
    assert stage_ids, "no stage was logged"
