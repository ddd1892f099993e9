"""Test how much data the snapshot completeness check reads and shuffles. All member data is synthetic."""

from pyspark.sql import functions as F

from rekindle import Month, Sources
from rekindle.operators.snapshots import (
    count_snapshot_members,
    select_presence_rows,
    find_latest_complete_snapshots,
)
from tests.builders import listed, monthly
from tests.stages import recorded_stages

SEPTEMBER = Month.parse("202609")


def test_member_is_shuffled_once_per_year_and_counted_per_month(spark, make):
    months = list((SEPTEMBER - 20).through(SEPTEMBER))
    rows = [
        monthly(str(month), id=str(member_id))
        for month in months
        for member_id in range(40 + month.index % 7)
    ]
    tables = {
        "holdings": make.source(
            "holdings", *rows, *rows, monthly("202610", held=0), {"id": "1"}
        ).coalesce(2),
        "payments": make.source(
            "payments", monthly("202512"), monthly("202601", id=None)
        ),
    }
    with recorded_stages(spark) as stages:
        counts = listed(count_snapshot_members(tables))
    assert counts == listed(
        select_presence_rows(tables)
        .groupBy("source_table", "month")
        .agg(F.count_distinct("id"))
    )
    assert sum(stage.shuffled_rows for stage in stages) < len(rows) / 4


def test_lookback_stops_once_complete_snapshot_is_found(spark, make, monkeypatch):
    holdings_df = make.source("holdings", *map(monthly, ("202605", "202606", "202607")))
    sources = Sources(spark, tables={"holdings": holdings_df})
    months_read = []
    read_snapshots = sources.snapshots
    monkeypatch.setattr(
        sources,
        "snapshots",
        lambda name, months: months_read.extend(months) or read_snapshots(name, months),
    )
    assert find_latest_complete_snapshots(sources, [SEPTEMBER], ["holdings"]) == {
        ("holdings", SEPTEMBER): SEPTEMBER - 2
    }
    assert sorted(map(str, months_read)) == ["202606", "202607", "202608"]
