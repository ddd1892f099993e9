"""Storage layout for job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rekindle.months import Month
from rekindle.scorecard.definition import Scorecard
from rekindle.sources.files import list_stale_outputs
from rekindle.sources.location import Location
from rekindle.sources.model_store import ModelStore, validate_version
from rekindle.sources.monthly_table import MonthlyTable
from rekindle.sources.revisions import DEFAULT_KEPT_REVISIONS, VersionedTable
from rekindle.sources.run_table import RunTable


class Workspace:
    """The output folder of one deployment.

    ```
    raw/<table>/run_period=YYYYMM/    source data extracted by each run
    source_reads/period=YYYYMM/       snapshots read by each run, if `record_reads` is set (costs an extra scan)
    features/period=YYYYMM/           same layout for scores, new_members, master and priorities
    list_changes/run_date=YYYY-MM-DD/ priority list changes per run; the full lists are in issued_lists
    models/<version>.json             published model versions
    training/<version>/               a training run's own raw, features, scores, priorities and reports
    ```

    Each period retains the latest `keep_revisions` revisions overwritten by reruns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        keep_revisions: int = DEFAULT_KEPT_REVISIONS,
        record_reads: bool = False,
    ):
        self.folder = Location(spark, folder)
        self.keep_revisions = keep_revisions
        self.record_reads = record_reads
        self.source_reads = MonthlyTable(
            self.folder / "source_reads", keep=keep_revisions
        )
        self.features = MonthlyTable(self.folder / "features", keep=keep_revisions)
        self.scores = MonthlyTable(self.folder / "scores", keep=keep_revisions)
        self.new_members = MonthlyTable(
            self.folder / "new_members", keep=keep_revisions
        )
        self.master = MonthlyTable(self.folder / "master", keep=keep_revisions)
        self.priorities = MonthlyTable(self.folder / "priorities", keep=keep_revisions)
        self.issued_lists = RunTable(self.folder / "issued_lists", keep=keep_revisions)
        self.list_changes = RunTable(self.folder / "list_changes", keep=keep_revisions)
        self.reports = self.folder / "reports"
        self.validation_reports = self.reports / "validation"
        self.models = ModelStore(self.folder / "models")

    @property
    def monthly_outputs(self) -> dict[str, MonthlyTable]:
        """The tables that a monthly run writes after extraction, keyed by name."""
        return {
            "features": self.features,
            "scores": self.scores,
            "new_members": self.new_members,
            "master": self.master,
            "priorities": self.priorities,
        }

    @property
    def member_tables(self) -> dict[str, VersionedTable]:
        """All tables with member-level data, keyed by name. Excludes the tables of training runs."""
        raw = {name: self.raw(name) for name in (self.folder / "raw").children()}
        return (
            raw
            | self.monthly_outputs
            | {"issued_lists": self.issued_lists, "list_changes": self.list_changes}
        )

    def scoring_input(
        self, scorecard: Scorecard, period: Month | None = None
    ) -> DataFrame:
        """Read the keys and scorecard features for `period`, defaulting to the latest completed period."""
        return self.features.read(period).select(
            "period", "id", *(feature.name for feature in scorecard.features)
        )

    def raw(self, table: str) -> MonthlyTable:
        return MonthlyTable(
            self.folder / "raw" / table, "run_period", self.keep_revisions
        )

    def training(self, version: str) -> Workspace:
        """Return the training workspace for a model version, isolated from the monthly outputs and master table."""
        folder = self.folder / "training" / validate_version(version)
        return Workspace(
            folder.spark,
            folder.path,
            keep_revisions=self.keep_revisions,
            record_reads=self.record_reads,
        )

    def training_runs(self) -> list[str]:
        """List the model versions for which training was started, whether or not they were published."""
        return (self.folder / "training").children("[!_.]*")

    def leftovers(self) -> list[Location]:
        """List expired revisions and abandoned writes, training runs included. Delete only while no job is running."""
        stale = [
            path
            for table in (*self.member_tables.values(), self.source_reads)
            for path in table.leftovers()
        ]
        stale += list_stale_outputs(self.reports) + list_stale_outputs(
            self.validation_reports
        )
        return stale + [
            path
            for version in self.training_runs()
            for path in self.training(version).leftovers()
        ]
