"""Collect per-stage output, shuffle and memory metrics from an event log scoped to the jobs under test."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class Stage:
    written_rows: int = 0
    shuffled_rows: int = 0
    task_memory: int = 0
    task_heap: int = 0


@contextmanager
def _capture_event_log(spark: SparkSession, log_path: Path) -> Iterator[None]:
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_path.name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_path.parent.as_uri()),
        conf,
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[Stage]]:
    """Yield a list that is populated on exit with metrics for every stage that ran in the block."""
    stages, stages_by_id = [], defaultdict(Stage)
    with TemporaryDirectory() as log_dir:
        with _capture_event_log(spark, log_path := Path(log_dir, "events")):
            yield stages
        events = [json.loads(line) for line in log_path.read_bytes().splitlines()]
    for event in events:
        if task_metrics := event.get("Task Metrics"):
            stage = stages_by_id[event["Stage ID"]]
            stage.written_rows += task_metrics["Output Metrics"]["Records Written"]
            stage.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            stage.task_memory = max(
                stage.task_memory, task_metrics["Peak Execution Memory"]
            )
            stage.task_heap = max(
                stage.task_heap, task_metrics["Peak On Heap Execution Memory"]
            )
    stages += stages_by_id.values()
