"""Helpers for starting streaming queries and reading their output tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from rekindle.errors import MissingInputError
from rekindle.session import create_local_df
from rekindle.sources.location import Location
from rekindle.sources.schemas import SOURCE_SCHEMAS
from rekindle.streaming.upserts import UpsertTable

# Late rows are never dropped, so state grows with the number of members. Keep it on disk rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Per-type sentinels that never occur in source data. Spark uses them instead of null for columns missing from a file.
_MISSING_COLUMN_SENTINELS = {
    "string": "'(this file has no such column)'",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "double": "-1.23456789E300D",
    "decimal(18,2)": "-9876543210987654.32",
    "date": "DATE '8765-04-03'",
    "timestamp_ntz": "TIMESTAMP_NTZ '8765-04-03 02:01:00'",
}


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None,
    options: Mapping[str, str],
) -> DataFrame:
    """Stream Parquet files with a declared schema. A file with a missing column fails its batch before it is stored."""
    sentinels = {
        field: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in StructType.fromDDL(schema)
    }
    fields = [
        StructField(field.name, field.dataType, True, {"EXISTS_DEFAULT": sql})
        for field, sql in sentinels.items()
    ]
    reader = spark.readStream.schema(StructType(fields)).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    missing = F.concat_ws(
        ", ",
        *(
            F.when(F.expr(f"{field.name} = {sql}"), field.name)
            for field, sql in sentinels.items()
        ),
    )
    message = F.concat("_metadata.file_path", F.lit(" lacks the columns "), missing)
    return reader.parquet(path).filter(F.assert_true(missing == "", message).isNull())


def read_source_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source table from the Parquet files in `folder` and its subfolders."""
    return stream_parquet(
        spark,
        folder,
        SOURCE_SCHEMAS[table],
        files_per_batch,
        {"recursiveFileLookup": "true"},
    )


def with_checkpoint_and_trigger(
    writer: DataStreamWriter, folder: Location, every: str | None
) -> DataStreamWriter:
    """Checkpoint under `folder` and trigger at the interval `every`, or with `availableNow` if none is given."""
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", (folder / "progress").path)


@contextmanager
def _override_state_settings(
    spark: SparkSession, num_partitions: int | None
) -> Iterator[None]:
    """Temporarily apply state store settings. A query copies them at startup, so the session can then be restored."""
    settings = {
        name: value
        for name, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    if num_partitions:
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StreamingTable:
    """A streaming aggregation and its output table, both stored under `folder`.

    The aggregate is held in Spark's state store. Each micro-batch applies `before_store` to the updated rows and
    upserts the result; `after_load` is applied on read. Restarting with the same folder resumes from the checkpoint.
    """

    aggregate: DataFrame
    keys: tuple[str, ...]
    folder: Location
    before_store: Callable[[DataFrame], DataFrame] = _identity
    after_load: Callable[[DataFrame], DataFrame] = _identity

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(self.folder / "table", self.keys)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(self.before_store(batch_df), batch_id)

    def start(
        self, every: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with the trigger interval `every` (e.g. '5 minutes'), or `availableNow` if none is given.

        `state_partitions` is fixed permanently on the first start and defaults to the session's shuffle partition
        count. Every micro-batch commits each partition, so using more partitions than cluster cores only adds latency.
        """
        writer = self.aggregate.writeStream.outputMode("update").foreachBatch(
            self._store
        )
        with _override_state_settings(self.folder.spark, state_partitions):
            return with_checkpoint_and_trigger(writer, self.folder, every).start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(state_partitions=state_partitions).awaitTermination()

    def _stored(self) -> DataFrame:
        return self.after_load(self._table.read())

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch, or return an empty DataFrame if there is none."""
        try:
            return self._stored()
        except MissingInputError:
            empty_df = create_local_df(
                self.folder.spark, [], self.aggregate.schema.toDDL()
            )
            return self.after_load(self.before_store(empty_df))


@dataclass(frozen=True, kw_only=True)
class StreamingTotals(StreamingTable):
    """A small `StreamingTable` of running totals, incremented in each micro-batch by the output of `before_store`.

    Each batch starts from the totals of the preceding batches, so replays are idempotent. The result of applying
    `after_load` to the totals is also stored, keyed by `summary_keys`.
    """

    summary_keys: tuple[str, ...]

    @property
    def _summary(self) -> UpsertTable:
        return UpsertTable(self.folder / "summary", self.summary_keys)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        amounts_df = self.before_store(batch_df)
        with suppress(MissingInputError):
            amounts_df = amounts_df.unionByName(self._table.read(before=batch_id))
        sum_exprs = (
            F.sum(name).alias(name)
            for name in amounts_df.columns
            if name not in self.keys
        )
        self._table.upsert(amounts_df.groupBy(*self.keys).agg(*sum_exprs), batch_id)
        self._summary.upsert(super()._stored(), batch_id)

    def _stored(self) -> DataFrame:
        return self._summary.read()
