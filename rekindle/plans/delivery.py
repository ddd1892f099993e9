"""Export a month's results to a shared folder as CSV files for business users."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rekindle.months import Month
from rekindle.session import run_concurrently
from rekindle.sources.files import read_csv, write_csv
from rekindle.sources.location import Location
from rekindle.sources.workspace import Workspace

DELIVERED_OUTPUTS = ("new_members", "priorities")


def run_delivery(
    workspace: Workspace, period: Month, delivery_folder: str
) -> dict[str, DataFrame]:
    """Export `new_members` and `priorities` to `<delivery_folder>/<period>/` and return them as read back from CSV.

    The priority list's part files are in contact order when sorted by name. A rerun overwrites both outputs.
    """
    spark = workspace.folder.spark

    def export_output(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        folder = Location(spark, delivery_folder) / str(period) / name
        write_csv(df, folder, replace=True)
        return name, read_csv(spark, folder.path, df.schema)

    return dict(
        run_concurrently(
            lambda: export_output("new_members", workspace.new_members.read(period)),
            lambda: export_output(
                "priorities", workspace.priorities.read(period).orderBy("position")
            ),
        )
    )
