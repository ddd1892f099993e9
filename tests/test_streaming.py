from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from rekindle.errors import MissingInputError
from rekindle.operators.contacts import count_tickets
from rekindle.sources.workspace import Workspace
from rekindle.streaming import tables as live
from rekindle.streaming.jobs import read_source_stream
from rekindle.streaming.scoring import StreamingScorer
from rekindle.streaming.upserts import UpsertTable
from tests.builders import ACTIVE, INACTIVE, RUN_DATE, listed, monthly


class LandingSource:
    """A landing folder for one source table, and the stream that reads it."""

    def __init__(self, make, folder, table: str):
        self.make = make
        self.table = table
        self.landing = folder / "landing" / table
        (self.landing / "_opened").touch()
        self.stream = read_source_stream(make.spark, table, self.landing.path)

    def deliver(self, *rows: dict) -> None:
        self.make.source(self.table, *rows).coalesce(1).write.mode("append").parquet(
            self.landing.path
        )


@pytest.fixture
def feed(make, folder, configure):
    configure("spark.sql.shuffle.partitions", "2")
    return lambda table: LandingSource(make, folder, table)


def test_upsert_replaces_all_rows_for_key_and_is_idempotent(make, folder):
    table = UpsertTable(folder, ["id"], compact_every=2)
    batches = [[("a", 1), ("a", 2), ("b", 1)], [("a", 3)], [], [("c", 1)], [("b", 2)]]
    for batch_id, rows in enumerate(batches):
        table.upsert(make.table("id string, value int", *rows), batch_id)
        table.upsert(make.table("id string, value int", *rows), batch_id)
    (folder / "changes-5" / "part-0.parquet").touch()
    assert listed(table.read()) == [("a", 3), ("b", 2), ("c", 1)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "compacted-3",
        "changes-4",
    }


def test_compaction_merges_only_recent_batches_and_removes_obsolete_files(make, folder):
    table = UpsertTable(folder, ["id"], compact_every=2)
    for batch_id in range(6):
        table.upsert(
            make.table("id string, value int", ("same", batch_id), (str(batch_id), 0)),
            batch_id,
        )
    assert listed(table.read()) == [
        *((str(batch_id), 0) for batch_id in range(6)),
        ("same", 5),
    ]
    assert make.spark.read.parquet((folder / "compacted-5-from-4").path).count() == 3
    assert [part.name for part in folder.parts()] == [
        "changes-4",
        "changes-5",
        "compacted-3",
        "compacted-5-from-4",
    ]
    assert listed(table.read(before=5).filter("id = 'same'")) == [("same", 4)]


@pytest.mark.parametrize("column", ["overdue", "id", "load_date"])
def test_renamed_source_column_fails_stream_before_write(make, folder, feed, column):
    invoices = feed("invoices")
    payments = feed("payments")
    totals = live.stream_billing_totals(
        invoices.stream, payments.stream, make.lookups, folder / "live"
    )
    renamed_df = make.source("invoices", monthly("202607", billed=1)).withColumnRenamed(
        column, "other"
    )
    renamed_df.write.mode("append").parquet(invoices.landing.path)
    with pytest.raises(StreamingQueryException, match=f"lacks the columns {column}"):
        totals.catch_up()
    assert totals.read().isEmpty()


def test_billing_readiness_stores_only_counts_and_is_idempotent_on_replay(
    folder, feed, monkeypatch
):
    invoices = feed("invoices")
    payments = feed("payments")
    readiness = live.stream_billing_readiness(
        invoices.stream, payments.stream, folder / "live"
    )
    invoices.deliver(*(monthly("202607", id=str(number)) for number in range(50)))
    readiness.catch_up()
    invoices.deliver(
        monthly("202607"), monthly("202607", id="new"), monthly("202607", id="new")
    )
    original_upsert = UpsertTable.upsert

    def write_then_crash(*args):
        original_upsert(*args)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", write_then_crash)
        readiness.catch_up()
    readiness.catch_up()
    assert listed(readiness.read()) == [("202607", 51, 0, False)]
    assert UpsertTable(folder / "live" / "table", readiness.keys).read().count() == 1


def test_run_date_added_after_restart_counts_previously_ingested_rows(
    make, folder, feed
):
    boundary_times = [
        datetime(year, 9, 15, 0, 0, second)
        for year in (2025, 2026)
        for second in (0, 1)
    ]
    times = [*boundary_times, datetime(2025, 9, 14, 23)]
    tickets = [
        {"kind": "ticket", "category": "Queja", "registered_at": time} for time in times
    ]
    contacts = feed("contacts")
    august = RUN_DATE.replace(month=8)
    contacts.deliver(
        *tickets,
        {
            "kind": "exit_intent",
            "period": 202608,
            "registered_at": datetime(2026, 1, 1),
        },
    )
    live.stream_contact_counts(contacts.stream, [august], folder / "live").catch_up()
    contacts.deliver(*tickets)
    counts = live.stream_contact_counts(
        contacts.stream, [august, RUN_DATE], folder / "live"
    )
    counts.catch_up()
    assert listed(counts.read()) == [("202608", "1", 6, 0), ("202609", "1", 6, 1)]
    assert (
        count_tickets(make.source("contacts", *tickets * 2), [RUN_DATE])
        .first()
        .ticket_count
        == 6
    )


def test_crash_after_write_does_not_double_count_totals(
    make, folder, feed, monkeypatch
):
    invoices = feed("invoices")
    payments = feed("payments")
    totals = live.stream_billing_totals(
        invoices.stream, payments.stream, make.lookups, folder / "live"
    )
    invoices.deliver(monthly("202607", billed=10), monthly("202607", billed=10))
    totals.catch_up()
    assert listed(totals.read(), "billed", "paid") == [(20, None)]

    invoices.deliver(monthly("202607", loaded="202609", billed="-0.01"))
    payments.deliver(monthly("202607", paid=5))
    original_upsert = UpsertTable.upsert

    def write_then_crash(*args):
        original_upsert(*args)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", write_then_crash)
        totals.catch_up()
    totals.catch_up()
    assert listed(totals.read()) == [("202607", "1", None, Decimal("19.99"), 5)]


def test_late_arriving_rows_invalidate_next_month_readiness(folder, feed):
    invoices = feed("invoices")
    payments = feed("payments")
    readiness = live.stream_billing_readiness(
        invoices.stream, payments.stream, folder / "live"
    )
    invoices.deliver(
        monthly("202606"),
        monthly("202607"),
        monthly("202607"),
        monthly("202607", id=None),
    )
    payments.deliver(monthly("202607"))
    readiness.catch_up()
    assert listed(readiness.read()) == [("202606", 1, 0, False), ("202607", 1, 1, True)]
    invoices.deliver(monthly("202606"), monthly("202606", id="2"))
    readiness.catch_up()
    assert listed(readiness.read()) == [
        ("202606", 2, 0, False),
        ("202607", 1, 1, False),
    ]


def test_late_arriving_status_backdates_first_snapshot(make, folder, feed):
    status = feed("member_status")
    members = live.stream_inactive_members(status.stream, make.lookups, folder / "live")
    for period in ("202608", "202601"):
        duplicate_rows = [
            monthly("202608", status_key=INACTIVE),
            monthly("202512", status_key=ACTIVE),
        ]
        status.deliver(monthly(period, status_key=INACTIVE), *duplicate_rows)
        members.catch_up()
    assert listed(members.read()) == [("1", "202601", "202608", 2)]


def test_late_arriving_holding_retracts_upgrade(make, folder, feed):
    holdings = feed("holdings")
    upgrades = live.stream_upgrades(holdings.stream, make.lookups, folder / "live")
    upgrades.catch_up()
    assert listed(upgrades.read(), "id", "previous_count") == []
    holdings.deliver(monthly("202603", product_key=1), monthly("202606", product_key=3))
    upgrades.catch_up()
    assert listed(upgrades.read()) == [("1", "202606", 2, "202603", 1)]
    holdings.deliver(monthly("202603", loaded="202607", product_key=2))
    upgrades.catch_up()
    assert listed(upgrades.read()) == []


def test_out_of_order_record_does_not_replace_latest(folder, feed):
    member_records = feed("member_records")
    latest_records = live.stream_latest_member_records(
        member_records.stream, folder / "live"
    )
    member_records.deliver({"row_no": 5, "created_at": datetime(2026, 5, 1)})
    latest_records.catch_up()
    member_records.deliver(
        {
            "row_no": 6,
            "created_at": datetime(2026, 5, 1),
            "status_changed_at": datetime(2026, 1, 1),
        },
        {
            "row_no": 7,
            "created_at": datetime(2026, 4, 1),
            "status_changed_at": datetime(2026, 1, 1),
        },
    )
    latest_records.catch_up()
    assert listed(latest_records.read()) == [("1", 5, datetime(2026, 5, 1), None, 3)]


def test_running_stream_updates_contact_counts(spark, folder, feed):
    contacts = feed("contacts")
    counts = live.stream_contact_counts(
        contacts.stream, [RUN_DATE.replace(month=8), RUN_DATE], folder / "live"
    )
    query = counts.start(every="100 milliseconds", state_partitions=3)
    try:
        contacts.deliver(
            {
                "kind": "ticket",
                "category": "Queja",
                "registered_at": datetime(2026, 1, 1),
            }
        )
        query.processAllAvailable()
        contacts.deliver({"kind": "exit_intent", "period": 202608})
        query.processAllAvailable()
    finally:
        query.stop()
    assert listed(counts.read()) == [("202608", "1", 1, 0), ("202609", "1", 1, 1)]
    state = query.lastProgress["stateOperators"][0]
    assert (
        "rocksdbGetCount" in state["customMetrics"]
        and state["numShufflePartitions"] == 3
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_streaming_scorer_requires_published_model_version(spark, folder):
    with pytest.raises(MissingInputError):
        StreamingScorer(Workspace(spark, folder.path), "v1", folder / "live")
