"""Spark session utilities: session creation, checkpointing, scratch directories and concurrent job execution."""

from __future__ import annotations

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rekindle.errors import ConfigError
from rekindle.sources.location import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Four years of monthly partitions. Each open Parquet writer uses a few megabytes on top of its compressed rows.
_MAX_FILE_WRITERS_PER_TASK = 48
_unsorted_writes = Counter()
_unsorted_writes_lock = threading.Lock()

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run generates a few hundred classes and reuses many of them; Spark caches only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each job uses one session, so an isolated class loader would only add network lookups during code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # The plan description is regenerated for listeners after every stage, and the verbose format is slow to render.
    "spark.sql.ui.explainMode": "simple",
    # A feature build task runs over a dozen sorts and aggregations, each allocating a full memory page up front (up
    # to 64 MB by default). With the limit of 8,192 pages per task, this page size still allows 64 GB.
    "spark.buffer.pageSize": "8m",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI and tests. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("rekindle").config(
        map={**_SESSION_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so that partitioned writes skip the per-task sort.

    A task that exceeds the writer limit falls back to sorting its remaining rows. The setting is session-wide, so it
    is reference-counted and unset when the last overlapping write ends. An existing session setting is preserved.
    """
    with _unsorted_writes_lock:
        if (
            is_managed := spark in _unsorted_writes
            or spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None
        ):
            spark.conf.set(MAX_FILE_WRITERS_KEY, _MAX_FILE_WRITERS_PER_TASK)
            _unsorted_writes[spark] += 1
    try:
        yield
    finally:
        if is_managed:
            with _unsorted_writes_lock:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(MAX_FILE_WRITERS_KEY)


def _named_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )


def _create_temp_folder(parent: Location) -> str:
    folder = parent / f"rekindle-{uuid.uuid4().hex}"
    folder.make_temporary_folder()
    return folder.path


def set_default_checkpoint_dir(parent: Location) -> None:
    """Set a checkpoint directory under `parent` if none is configured. All executors must have access to `parent`."""
    if not _named_folder(parent.spark):
        parent.spark.sparkContext.setCheckpointDir(_create_temp_folder(parent))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(create_scratch_folder(df.sparkSession))
    return df.checkpoint()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique temporary directory under the checkpoint directory. It is deleted on application exit."""
    if not (checkpoint_dir := _named_folder(spark)):
        raise ConfigError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _create_temp_folder(Location(spark, checkpoint_dir))


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before any error is raised, so a failed job leaves no writes running in the background.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of parameters or fitted values. Arrow embeds it in the plan, so no Python worker starts."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
