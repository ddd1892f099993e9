"""Versioned output folders that are overwritten atomically, without renaming directories.

```
period=202607/_revision=<time>-<random>/part-*.parquet    each write goes to a new folder
              _commits=log/00000003.json                  the latest commit lists the retained revisions
```

A write becomes visible when its commit file is created, so readers see either all of the old rows or all of the new
ones, even if the write is interrupted. This also holds on object stores, where renaming a folder copies every file.

Reading such a table as plain Parquet would mix revisions. The commit folder is named like a partition of a different
column so that Spark rejects that read.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from rekindle.errors import ConcurrentWriteError, ConfigError, MissingInputError
from rekindle.operators.rows import union_by_name
from rekindle.sources.files import list_stale_outputs, is_finished, write_parquet
from rekindle.sources.location import Location

log = logging.getLogger(__name__)

REVISION_COLUMN = "_revision"
COMMIT_FOLDER = "_commits=log"
DEFAULT_KEPT_REVISIONS = 1

# Lineage metadata that identifies a write, such as its run date and the rules it used.
Origin = Mapping[str, Any]


def as_stored(origin: Origin | None) -> Origin | None:
    """Round-trip an origin through JSON so that it matches one read from a commit."""
    return json.loads(json.dumps(origin, default=str))


class Revision(NamedTuple):
    """Revision metadata: the folder `name` and the DDL schema (`columns`), which lets reads skip schema inference."""

    name: str
    columns: str | None = None
    origin: Origin | None = None


# Files written directly to the folder by an external writer. They are current until the first commit replaces them.
UNVERSIONED = Revision("")


class Commit(NamedTuple):
    """The current revision and the retained previous ones, newest first. A revision's index is its age."""

    number: int
    revisions: list[Revision]


class StagedRevision(NamedTuple):
    """A written but uncommitted revision and the commit it is based on."""

    revision: Revision
    base: Commit


class VersionedFolder:
    """A versioned output, such as a monthly partition, that retains the latest `keep` previous revisions.

    A read is pinned to one revision's files, so it stays valid across overwrites while that revision is retained. Each
    commit deletes the expired and abandoned staged revisions written by this process. Those from earlier runs are no
    longer readable, but this class never deletes them; `leftovers` lists them.
    """

    def __init__(self, folder: Location, keep: int = DEFAULT_KEPT_REVISIONS):
        self.folder, self.keep = folder, keep
        self._commits = folder / COMMIT_FOLDER

    def head(self) -> Commit:
        """Return the latest commit, which has no revisions if no write has completed."""
        if commit_files := self._commits.children("*.json"):
            entries = json.loads((self._commits / commit_files[-1]).read_text())
            return Commit(
                int(commit_files[-1].removesuffix(".json")),
                [Revision(**entry) for entry in entries],
            )
        return Commit(0, [UNVERSIONED] if is_finished(self.folder) else [])

    def paths(self, revision: Revision) -> list[Location]:
        """Return the folder or files to scan for a revision."""
        return [self.folder / revision.name] if revision.name else self.folder.parts()

    def rows(self, revision: Revision) -> DataFrame:
        reader = self.folder.spark.read
        if revision.columns:
            reader = reader.schema(revision.columns)
        return reader.parquet(*(part.path for part in self.paths(revision)))

    def read(self, age: int = 0) -> DataFrame:
        """Read the current revision, or the one from `age` overwrites ago. Raise if it has expired."""
        return self.rows(self._of_age(self.head(), age))

    def changes(self, age: int = 1) -> DataFrame:
        """Return the distinct rows added or removed since the revision at `age`, with a signed `net_copies` count."""
        head = self.head()
        old_df = self.rows(self._of_age(head, age))
        new_df = self.rows(head.revisions[0])
        signed_df = union_by_name(
            [
                new_df.withColumn("_sign", F.lit(1)),
                old_df.withColumn("_sign", F.lit(-1)),
            ]
        )
        net_df = signed_df.groupBy(*signed_df.drop("_sign").columns).agg(
            F.sum("_sign").alias("_sign")
        )
        return net_df.filter("_sign != 0").withColumnRenamed("_sign", "net_copies")

    def restore(self, age: int = 1) -> DataFrame:
        """Roll back to a retained revision without copying data. The replaced revision gets age 1."""
        head = self.head()
        target = self._of_age(head, age)
        self._publish(
            head,
            [target, *(revision for revision in head.revisions if revision != target)],
        )
        return self.rows(target)

    def stage(self, df: DataFrame, origin: Origin | None = None) -> StagedRevision:
        """Write `df` as a new revision that is invisible to readers until committed."""
        base = self.head()
        name = self.folder.own_name(f"{REVISION_COLUMN}=")
        try:
            write_parquet(df, self.folder / name)
        except Exception:
            (self.folder / name).discard_if_own()
            raise
        return StagedRevision(
            Revision(name, df.schema.toDDL(), as_stored(origin)), base
        )

    def commit(self, staged: StagedRevision) -> DataFrame:
        """Commit a staged revision and return its rows. Raise if another write has committed since staging began."""
        self._publish(
            staged.base, [staged.revision, *staged.base.revisions[: self.keep]]
        )
        return self.rows(staged.revision)

    def amend(self, base: Commit, dfs_by_age: Mapping[int, DataFrame]) -> None:
        """Atomically rewrite the revisions at the given ages. Their previous contents are not retained."""
        staged = {
            age: self.stage(df, base.revisions[age].origin).revision
            for age, df in dfs_by_age.items()
        }
        self._publish(
            base,
            [staged.get(age, revision) for age, revision in enumerate(base.revisions)],
        )

    def leftovers(self) -> list[Location]:
        """List data that the latest commit does not reference, including revisions staged by running jobs."""
        head = self.head()
        superseded = (
            self.folder.parts()
            if head.number and UNVERSIONED not in head.revisions
            else []
        )
        return [*superseded, *self._other_than(head.revisions)]

    def _of_age(self, head: Commit, age: int) -> Revision:
        if not 0 <= age < len(head.revisions):
            raise MissingInputError(
                f"{self.folder} has no revision of age {age}: it has expired or never existed"
            )
        return head.revisions[age]

    def _other_than(self, revisions: Iterable[Revision]) -> list[Location]:
        names = set(self.folder.children(f"{REVISION_COLUMN}=*")) - {
            revision.name for revision in revisions
        }
        return [self.folder / name for name in sorted(names)]

    def _publish(self, base: Commit, revisions: Sequence[Revision]) -> None:
        # List before committing, so that a revision staged by the next writer is not treated as abandoned.
        stale_folders = self._other_than(revisions)
        commit_json = json.dumps(
            [revision._asdict() for revision in revisions], indent=2
        )
        try:
            (self._commits / f"{base.number + 1:08d}.json").publish_text(commit_json)
        except FileExistsError:
            raise ConcurrentWriteError(
                f"{self.folder} was replaced by another write in the meantime"
            ) from None
        if remaining := [
            folder for folder in stale_folders if not folder.discard_if_own()
        ]:
            log.info(
                "%s holds %d outdated folders of earlier runs, which can be deleted",
                self.folder,
                len(remaining),
            )


def filter_current_files(spark: SparkSession, files: Iterable[str]) -> list[str]:
    """Filter out the URIs of commit files and of files in superseded or uncommitted revisions."""

    @cache
    def is_current(folder: str) -> bool:
        location = Location(spark, unquote(folder))
        if not location.name.startswith(f"{REVISION_COLUMN}="):
            return location.name != COMMIT_FOLDER
        return any(
            current.name == location.name
            for current in VersionedFolder(location.parent).head().revisions[:1]
        )

    return [file for file in files if is_current(file.rpartition("/")[0])]


class VersionedTable:
    """A table partitioned by one column, with a `VersionedFolder` named `<column>=<value>` per partition."""

    def __init__(
        self, folder: Location, column: str, keep: int = DEFAULT_KEPT_REVISIONS
    ):
        if keep < 0:
            raise ConfigError(
                "the number of replaced revisions to keep cannot be negative"
            )
        self.folder = folder
        self.column = column
        self.keep = keep

    def revisions(self, value: object) -> VersionedFolder:
        return VersionedFolder(self.folder / f"{self.column}={value}", self.keep)

    def started(self) -> list[str]:
        """List all partition values in order, including those with incomplete writes."""
        return [
            name.partition("=")[2] for name in self.folder.children(f"{self.column}=*")
        ]

    def leftovers(self) -> list[Location]:
        """List the unreferenced data in every partition and the temporary folders of interrupted writes."""
        stale_paths = [
            path
            for value in self.started()
            for path in self.revisions(value).leftovers()
        ]
        return list_stale_outputs(self.folder) + stale_paths

    def _read_current(
        self, values: Sequence[object], partition_type: DataType
    ) -> DataFrame:
        """Read each given partition's current revision with the last partition's schema. Raise if any is missing."""
        # Partition discovery fails across folders of different depths, so unversioned files are scanned separately.
        scan_paths = defaultdict(list)
        for partition in map(self.revisions, values):
            if not (revisions := partition.head().revisions):
                raise MissingInputError(
                    f"{partition.folder} is missing or was never finished"
                )
            scan_paths[revisions[0] == UNVERSIONED] += [
                part.path for part in partition.paths(revisions[0])
            ]
        if not scan_paths:
            raise MissingInputError(
                f"{self.folder} has no finished {self.column} to read"
            )
        schema = StructType(
            [
                StructField(self.column, partition_type),
                *partition.rows(revisions[0]).schema,
            ]
        )
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return union_by_name(
            reader.parquet(*paths).select(*schema.names)
            for paths in scan_paths.values()
        )
