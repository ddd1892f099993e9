"""Upsert streaming results into a table stored as plain Parquet."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rekindle.errors import MissingInputError
from rekindle.sources.files import is_finished, archive_output, write_parquet
from rekindle.sources.location import Location


class _Segment(NamedTuple):
    """A directory holding the latest rows per key for batches `first` through `last`."""

    first: int
    last: int
    folder: Location


class UpsertTable:
    """A table where each batch replaces all rows for its keys, at a cost proportional to the batch size.

    Each batch is written to its own directory, and reads resolve each key to the latest batch containing it.
    Writes are idempotent: a batch that Spark replays after a failure overwrites the same directory. Compaction
    is tiered: every `compact_every` segments at one level are merged into a single segment at the next. Write
    and read amplification are therefore logarithmic in the number of batches.
    """

    def __init__(self, folder: Location, keys: Sequence[str], compact_every: int = 20):
        self.folder = folder
        self.keys = list(keys)
        self.compact_every = max(2, compact_every)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.withColumn("batch", F.lit(batch_id).cast("long"))
        write_parquet(batch_df, self.folder / f"changes-{batch_id}", replace=True)
        span = 1
        while (batch_id + 1) % (span * self.compact_every) == 0:
            span *= self.compact_every
        if span > 1:
            self._compact(batch_id + 1 - span, batch_id)

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the current snapshot, or the previous one if `before` is the latest batch ID."""
        return self._newest_rows(
            _drop_superseded_segments(self._finished(before))
        ).drop("batch")

    def _compact(self, first_batch: int, last_batch: int) -> None:
        # Segments superseded by an earlier compaction were retained until now for readers that had already listed them.
        prior_segments = self._finished(before=last_batch)
        for segment in set(prior_segments) - set(
            _drop_superseded_segments(prior_segments)
        ):
            archive_output(segment.folder)
        compacted_dir = self.folder / (
            f"compacted-{last_batch}-from-{first_batch}"
            if first_batch
            else f"compacted-{last_batch}"
        )
        if not is_finished(compacted_dir):
            segments = [
                segment
                for segment in _drop_superseded_segments(self._finished())
                if segment.last >= first_batch
            ]
            write_parquet(self._newest_rows(segments), compacted_dir, replace=True)

    def _finished(self, before: float = math.inf) -> list[_Segment]:
        segments = []
        for name in self.folder.children():
            if match := re.fullmatch(
                "(changes|compacted)-([0-9]+)(?:-from-([0-9]+))?", name
            ):
                kind, last, first = match.groups("0")
                segments.append(
                    _Segment(
                        int(last if kind == "changes" else first),
                        int(last),
                        self.folder / name,
                    )
                )
        return [
            segment
            for segment in segments
            if segment.last < before and is_finished(segment.folder)
        ]

    def _newest_rows(self, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            raise MissingInputError(f"{self.folder} has no finished batch yet")
        versions_df = self.folder.spark.read.parquet(
            *(segment.folder.path for segment in segments)
        )
        recency_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        )
        return versions_df.withColumn("age", recency_rank).filter("age = 1").drop("age")


def _drop_superseded_segments(segments: Sequence[_Segment]) -> list[_Segment]:
    """Return the segments whose batch range is not contained in another segment's range."""
    return [
        a
        for a in segments
        if not any(
            b is not a and b.first <= a.first and a.last <= b.last for b in segments
        )
    ]
