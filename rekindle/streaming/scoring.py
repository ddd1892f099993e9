"""Score each month's features as soon as they are committed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rekindle.operators.features import FEATURE_TYPES
from rekindle.operators.rows import with_pushdown_barrier, union_by_name
from rekindle.session import create_local_df
from rekindle.sources.location import Location
from rekindle.sources.monthly_table import MonthlyTable
from rekindle.sources.workspace import Workspace
from rekindle.streaming.jobs import stream_parquet, with_checkpoint_and_trigger

_FEATURE_SCHEMA = ", ".join(
    ["id string", *(f"{name} {dtype}" for name, dtype in FEATURE_TYPES.items())]
)
_SCORE_COLUMNS = (
    "period",
    "id",
    "score",
    "band",
    "priority_score",
    "priority",
    "model_version",
)


class StreamingScorer:
    """Scores a workspace's feature stream with a fixed model version and writes the scores to `table` under `folder`.

    A month is always scored in full, once its write is committed. The scores record the feature revision they were
    computed from. Rebuilding a month therefore overwrites its scores and drops members who are no longer in it, while
    replaying a micro-batch after a restart is a no-op.
    """

    def __init__(
        self,
        workspace: Workspace,
        version: str,
        folder: Location,
        files_per_batch: int | None = None,
    ):
        self._model = workspace.models.load(version)
        self._features = workspace.features
        self._folder = folder
        self.table = MonthlyTable(folder / "table", keep=workspace.keep_revisions)
        # Interrupted writes leave corrupt files, and expired revisions get deleted. Neither is ever scored.
        options = {"ignoreCorruptFiles": "true", "ignoreMissingFiles": "true"}
        options |= {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
        partition_glob = f"{self._features.folder}/period=*"
        stream_df = stream_parquet(
            folder.spark, partition_glob, _FEATURE_SCHEMA, files_per_batch, options
        )
        # Parse the period from the path, because Spark cannot discover partitions that do not exist yet.
        period, path_name = (
            F.regexp_extract("_metadata.file_path", ".*/period=([0-9]{6})/([^/]+)", n)
            for n in (1, 2)
        )
        tagged_df = stream_df.select(
            "*", period.alias("period"), path_name.alias("home")
        )
        # Without a barrier, a union makes the optimizer repeat the missing-column check for every alias combination.
        self._arrivals = with_pushdown_barrier(tagged_df, tagged_df.columns)

    def _score(self, batch_df: DataFrame) -> None:
        for month in self._features.months():
            partition = self._features.revisions(month)
            current_revision = partition.head().revisions[0]
            path_names = [path.name for path in partition.paths(current_revision)]
            origin = {"version": self._model.version, "features": path_names}
            if self.table.has(month, origin):
                continue
            streamed_df = batch_df.filter(
                (F.col("period") == str(month)) & F.col("home").isin(path_names)
            )
            stored_df = self._features.labelled(month, partition.rows(current_revision))
            # If this batch has only part of the month, use the stored revision instead of waiting for later batches.
            features_df = (
                streamed_df if streamed_df.count() == stored_df.count() else stored_df
            )
            self.table.replace(
                month, self._model.apply(features_df).select(*_SCORE_COLUMNS), origin
            )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval `every` (e.g. '5 minutes'), or `availableNow` if none is given.

        A month is committed some time after its files arrive, so every trigger runs a batch even without new files.
        """
        heartbeat_df = (
            self._folder.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        stream_df = union_by_name(
            [
                self._arrivals,
                heartbeat_df.select(F.lit(None).cast("string").alias("period")),
            ]
        )
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self._score(batch_df)
        )
        return with_checkpoint_and_trigger(writer, self._folder, every).start()

    def catch_up(self) -> None:
        """Score all committed features, then stop."""
        self.start().awaitTermination()

    def read(self) -> DataFrame:
        """Read the scores for all months, or return an empty DataFrame if none has been scored."""
        if self.table.months():
            return self.table.read_all()
        empty_df = create_local_df(
            self._folder.spark, [], self._arrivals.schema.toDDL()
        )
        return self._model.apply(empty_df).select(*_SCORE_COLUMNS)
