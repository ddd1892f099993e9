import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rekindle.errors import EmptyPopulationError, IncompleteSnapshotError
from rekindle.months import Month
from rekindle.operators import (
    billing,
    contacts,
    demographics,
    holdings,
    profiles,
    records,
    savings,
    sheets,
)
from rekindle.operators.features import FEATURE_TYPES, compute_features
from rekindle.operators.population import require_population
from rekindle.operators.snapshots import (
    find_latest_complete_snapshots,
    require_snapshots,
)
from rekindle.sources.schemas import SOURCE_SCHEMAS
from rekindle.sources.tables import Sources
from tests.builders import ACTIVE, INACTIVE, RUN_DATE, listed, monthly

PERIOD = Month.of(RUN_DATE)


def with_run_date(df):
    return df.withColumn("run_date", F.lit(RUN_DATE))


def test_population_applies_all_filters_and_deduplicates_members(make):
    status = make.source(
        "member_status",
        monthly("202609", id="in", status_key=INACTIVE),
        monthly("202609", id="in", status_key=INACTIVE),
        monthly("202609", id="in", status_key=ACTIVE),
        monthly("202609", id="replaced", status_key=INACTIVE, is_current=0),
        monthly("202609", id="other system", status_key=INACTIVE, source="cards"),
        *(
            monthly("202609", id="look-alike", status_key=key)
            for key in (4, 5, 6, 99, None)
        ),
        monthly("202608", id="august", status_key=INACTIVE),
    )
    population = require_population(
        status, make.lookups, [date(2026, 9, 1), date(2026, 9, 2)]
    )
    assert listed(population) == [
        (date(2026, 9, 1), "august", "202609", "202608"),
        (date(2026, 9, 2), "in", "202609", "202609"),
    ]
    with pytest.raises(EmptyPopulationError, match="202607"):
        require_population(status, make.lookups, [RUN_DATE, date(2026, 7, 15)])


def build_snapshots(make, table: str, counts: list[int]):
    """Build a table of consecutive monthly snapshots ending in August, with the given member counts."""
    months = (PERIOD - len(counts)).through(PERIOD - 1)
    return make.source(
        table,
        *(
            monthly(str(m), id=str(n))
            for m, count in zip(months, counts)
            for n in range(count)
        ),
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([70, 70, 63], "202608"),
        ([70, 70, 62], "202607"),
        ([0, 0, 1], "202608"),
        ([9, 9, 0, 0], "202606"),
        ([80, 40, 20, 10], None),
    ],
)
def test_selects_latest_complete_snapshot(make, counts, expected):
    sources = Sources(
        make.spark,
        tables={"demographics": build_snapshots(make, "demographics", counts)},
    )
    snapshot = find_latest_complete_snapshots(sources, [PERIOD], ["demographics"])[
        "demographics", PERIOD
    ]
    assert snapshot == (expected and Month.parse(expected))


def test_invoices_and_payments_must_be_complete_in_same_month(make):
    def resolve(invoices, payments):
        tables = {
            "invoices": build_snapshots(make, "invoices", invoices),
            "payments": build_snapshots(make, "payments", payments),
        }
        return require_snapshots(
            Sources(make.spark, tables=tables), [RUN_DATE], ["billing"]
        )["billing"][RUN_DATE]

    assert str(resolve([9, 9, 9, 1], [9, 9, 1, 9])) == "202606"
    with pytest.raises(IncompleteSnapshotError, match="billing"):
        resolve([9, 1, 9, 1], [9, 9, 1, 9])


def test_incomplete_snapshot_is_reported_with_table_and_member_counts(make, caplog):
    def resolve(payments):
        tables = {
            "invoices": build_snapshots(make, "invoices", [9, 9, 9, 9]),
            "payments": build_snapshots(make, "payments", payments),
        }
        require_snapshots(Sources(make.spark, tables=tables), [RUN_DATE], ["billing"])

    resolve([9, 9, 9, 2])
    assert (
        "202608 of payments is incomplete, with 2 members against 9" in caplog.text
        and "reads 202607" in caplog.text
    )
    with pytest.raises(
        IncompleteSnapshotError,
        match="202608 of payments is empty.*202606 of payments .* 5 .* 9",
    ):
        resolve([9, 5, 2, 0])


def test_product_counts_are_distinct_groups_per_snapshot(make):
    df = make.source(
        "holdings",
        *(monthly("202607", product_key=key) for key in (2, 2, 3, 4, 99, None)),
        monthly("202607", product_key=1, held=0),
        monthly("202607", loaded="202608", product_key=1),
        monthly("202613", loaded="202608", product_key=1),
        monthly("202607", id=None, product_key=1),
    )
    assert listed(holdings.count_product_groups(df, make.lookups)) == [
        ("202607", "202607", "1", 2),
        ("202608", "202607", "1", 1),
    ]


@pytest.mark.parametrize("groups", [0, 63, 64, 65])
def test_product_counts_support_any_number_of_groups(make, groups):
    lookup_rows = (
        {"kind": "product", "product_key": key, "product_group": f"g{key}"}
        for key in range(groups)
    )
    df = make.source(
        "holdings", *(monthly("202607", product_key=key) for key in range(70))
    )
    counts = holdings.count_product_groups(df, make.source("lookups", *lookup_rows))
    assert listed(counts, "product_count") == ([(groups,)] if groups else [])


def test_months_since_upgrade_skips_gaps_and_counts_from_end_of_history(make):
    history = make.table(
        "id string, period string, snapshot string, product_count long",
        ("rose", "202601", "202601", 1),
        ("rose", "202604", "202604", 2),
        ("rose", "202607", "202607", 2),
        ("first product", "202606", "202606", 3),
        ("dated ahead", "202606", "202606", 1),
        ("dated ahead", "202610", "202607", 2),
    )
    summary = holdings.summarise_holdings(
        with_run_date(history).withColumn("is_newest", F.col("snapshot") == "202607")
    )
    assert listed(summary, "id", "months_since_upgrade", "product_count") == [
        ("dated ahead", -3, 2),
        ("first product", 12, None),
        ("rose", 3, 2),
    ]


def test_billing_preserves_unmatched_months_and_decimal_precision(make):
    invoices = make.source(
        "invoices",
        *[monthly("202607", billed="9999999999999999.99")] * 12,
        monthly("202607", billed="0.01"),
        monthly("202607", billed=5, concept="FEE"),
    )
    payments = make.source("payments", monthly("202607", loaded="202608", paid=-3))
    assert listed(
        billing.sum_by_snapshot(
            billing.build_ledger_lines(invoices, payments, make.lookups)
        )
    ) == [
        ("202607", "202607", "1", None, Decimal("119999999999999999.89"), None, None),
        ("202608", "202607", "1", None, None, None, Decimal(-3)),
    ]


def test_billing_averages(make):
    invoices = make.source(
        "invoices",
        monthly("202607", id="usual", billed=100, overdue=50),
        monthly("202602", id="usual", billed=200, overdue=150),
        monthly("202601", id="usual", billed=999, overdue=999),
        monthly("202607", id="credited", billed=-60, overdue=10),
    )
    payments = make.source(
        "payments",
        monthly("202607", id="usual", paid=600),
        monthly("202607", id="unbilled", paid=60),
        monthly("202607", id="reversed", paid=-60),
        monthly("202612", loaded="202607", id="ahead", paid=60),
    )
    history = with_run_date(
        billing.sum_by_snapshot(
            billing.build_ledger_lines(invoices, payments, make.lookups)
        )
    )
    assert listed(billing.compute_trailing_averages(history).drop("run_date")) == [
        ("credited", -10, -10, 10, 0),
        ("reversed", 0, 0, 0, 0),
        ("unbilled", 0, 0, 0, 0),
        ("usual", 50, 50, 100, pytest.approx(2 / 3)),
    ]


def test_profile_takes_all_columns_from_first_row(make):
    df = make.source(
        "member_profiles",
        monthly(
            "202608", row_no=9, flag_bank="Si", protection_value=5.0, branch_visits=3.0
        ),
        monthly(
            "202608",
            row_no=2,
            flag_bank="1",
            flag_other="si",
            protection_value=math.nan,
            events_leisure=1,
        ),
    )
    summary = profiles.summarise_profiles(profiles.select_profile_rows(df), ["id"])
    assert listed(
        summary, "company_count", "protection_value", "branch_visits", "total_events"
    ) == [(2, None, 0, None)]


@pytest.mark.parametrize(
    ("pair", "size"),
    [(demographics.pair_with_tenure, 1), (demographics.pair_with_every_tenure, 4)],
)
def test_demographics_use_first_row_with_matching_tenure(make, pair, size):
    finances = make.source(
        "demographics",
        monthly("202606", loaded="202608", income=1.0),
        monthly("202608", income=2.0),
        monthly("202608", income=3.0),
        monthly("202608", id="no tenure", income=4.0),
    )
    tenure = make.source(
        "segments",
        monthly("202608", tenure_years=None),
        monthly("202608", tenure_years=6.0),
    )
    joined_df = pair(demographics.select_finance_rows(finances), tenure)
    assert joined_df.count() == size
    summary = demographics.summarise_demographics(joined_df, ["id"])
    assert listed(summary, "id", "income", "tenure_years") == [("1", 2, None)]


def test_paid_ratio(make):
    cases = [(6.0, 1.0), (30.0, 1.0), (None, 0.0), (6.0, None), (-6.0, 1.0)]
    ratios = make.evaluate(
        demographics.paid_ratio(F.col("paid"), F.col("years")),
        "paid double, years double",
        *cases,
    )
    assert ratios == [0.5, 1, 0, None, -0.5]


def test_protection_ratio(make):
    cases = [
        (1.0, 3.0),
        (1.0, 0.0),
        (-1.0, 2.0),
        (0.5015, 1.0),
        (1.0, 16.0),
        (-1.0, 1e6),
    ]
    ratios = make.evaluate(
        demographics.protection_to_income(F.col("a"), F.col("b")),
        "a double, b double",
        *cases,
    )
    assert [repr(ratio) for ratio in ratios] == [
        "0.333",
        "None",
        "None",
        "0.501",
        "0.062",
        "0.0",
    ]


def test_maturity_near_covers_current_month_to_ninety_months_ahead(make):
    plans = make.source(
        "member_plans",
        *(
            monthly("202607", id=str(offset), maturity_date=(PERIOD + offset).first_day)
            for offset in (-1, 0, 90, 91)
        ),
        *[monthly("202607", id="undated", capitalized="0.10")] * 3,
        monthly("202608", id="too new"),
    )
    assert listed(
        savings.summarise_plans(plans, [RUN_DATE]),
        "id",
        "capitalized_value",
        "maturity_near",
    ) == [
        ("-1", None, 0),
        ("0", None, 1),
        ("90", None, 1),
        ("91", None, 0),
        ("undated", 0.3, None),
    ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_ticket_window_bounds_are_inclusive_in_any_time_zone(make, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    times = [
        datetime(2025, 9, 14, 23, 59),
        datetime(2025, 9, 15),
        datetime(2026, 9, 15),
        datetime(2026, 9, 15, 0, 1),
    ]
    # The first label is deliberately mis-encoded, as in the service desk data; the others must not match.
    labels = [
        "Petici¢n",
        "queja",
        "Queja ",
        "Peticio\N{COMBINING ACUTE ACCENT}n",
        "Entes de Control",
        None,
    ]
    tickets = make.source(
        "contacts",
        *(
            {"kind": "ticket", "category": "Queja", "registered_at": time}
            for time in times
        ),
        *(
            {
                "kind": "ticket",
                "category": label,
                "registered_at": datetime(2026, 1, 1),
                "id": "2",
            }
            for label in labels
        ),
    )
    assert listed(contacts.count_tickets(tickets, [RUN_DATE])) == [
        ("1", RUN_DATE, 2),
        ("2", RUN_DATE, 1),
    ]


def test_exit_intent_window_spans_thirteen_months(make):
    periods = [202507, 202508, 202513, 202608, 202608, 202609, None]
    intents = make.source(
        "contacts", *({"kind": "exit_intent", "period": period} for period in periods)
    )
    assert listed(contacts.count_exit_intents(intents, [RUN_DATE]), "exit_intents") == [
        (4,)
    ]


def test_months_inactive_uses_latest_record_as_of_run_date(make):
    def record(member_id, created_month, changed_month):
        timestamps = (
            month and datetime(2026, month, 1)
            for month in (created_month, changed_month)
        )
        return dict(zip(("created_at", "status_changed_at"), timestamps), id=member_id)

    member_records = make.source(
        "member_records",
        *(record("later", 2, 2), record("later", 10, 9)),
        *(record("tie", 5, 4), record("tie", 5, 1)),
        *(record("undated", 8, 8), record("undated", None, 6)),
        *(record("unknown", 1, 1), record("unknown", 3, None)),
    )
    months = listed(
        records.compute_months_inactive(member_records, [RUN_DATE]),
        "id",
        "months_inactive",
    )
    assert months == [("later", 7), ("tie", 5), ("undated", 3), ("unknown", None)]


def test_reactivations_count_distinct_prior_months_by_normalised_id(make):
    events = [
        ("7", date(2026, 3, 1)),
        ("007", date(2026, 3, 30)),
        ("7.0", date(2024, 1, 5)),
        ("7", date(2026, 9, 1)),
    ]
    df = make.source(
        "sheet_rows",
        *(
            dict(sheet="reactivations", id=raw_id, reactivated_on=day)
            for raw_id, day in events
        ),
    )
    summary = sheets.summarise_reactivations(
        sheets.get_reactivation_months(df, [RUN_DATE])
    )
    assert listed(summary, "id", "reactivation_count", "months_since_reactivation") == [
        ("7", 2, 6)
    ]


def test_keeps_first_clv_rating_even_without_label(make):
    ratings = [(" 7", "Top"), ("7", "4. Top"), ("x", "1. Low")]
    df = make.source(
        "sheet_rows",
        *(
            {"sheet": "clv", "id": raw_id, "clv_range": text}
            for raw_id, text in ratings
        ),
    )
    assert listed(sheets.get_clv_labels(sheets.get_clv_ratings(df))) == [("7", None)]


@pytest.fixture(
    scope="module",
    params=[True, False],
    ids=["small population", "population too large to broadcast"],
)
def sparse_features(make, request):
    """Return features computed from sparse sources, keyed by member ID.

    Member 1 is in every source checked for completeness and member 2 is in none of them.
    Only member 3, who is outside the population, has an invoice line for August.
    """
    rows = {
        "member_status": [
            monthly("202609", id=member_id, status_key=INACTIVE)
            for member_id in ("1", "2")
        ],
        "holdings": [
            monthly("202608", product_key=3),
            monthly("202607", loaded="202608", product_key=1),
        ],
        "invoices": [
            monthly("202607", billed=6),
            monthly("202602", billed=12),
            monthly("202608", loaded="202607", id="3", billed=1),
        ],
        "payments": [monthly("202607", paid=6)],
        "member_profiles": [monthly("202608", protection_value=10.0)],
        "demographics": [monthly("202608", income=4.0)],
        "segments": [monthly("202608", tenure_years=2.0)],
    }
    tables = {
        name: make.source(name, *rows.get(name, [])) for name in SOURCE_SCHEMAS
    } | {"lookups": make.lookups}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "rekindle.operators.extraction.fits_broadcast", lambda _: request.param
        )
        features = compute_features(Sources(make.spark, tables=tables), [RUN_DATE])
    assert features.dtypes == [
        ("period", "string"),
        ("id", "string"),
        *FEATURE_TYPES.items(),
    ]
    return {row.id: row.asDict() for row in features.collect()}


def test_member_without_source_rows_gets_only_defaults(sparse_features):
    non_null = {
        name: value for name, value in sparse_features["2"].items() if value is not None
    }
    zero_columns = ["arrears_ratio", "avg_paid", "avg_billed", "avg_overdue"]
    zero_columns += ["product_count", "company_count", "reactivation_count"]
    assert non_null == {
        "period": "202609",
        "id": "2",
        "months_since_upgrade": 12,
    } | dict.fromkeys(zero_columns, 0)


def test_features_combine_sources(sparse_features):
    member = sparse_features["1"]
    assert (
        member["protection_ratio"],
        member["months_since_reactivation"],
        member["exit_intents"],
    ) == (2.5, 24, 0)
    assert (
        member["product_count"],
        member["months_since_upgrade"],
        member["ticket_count"],
    ) == (2, 0, None)


def test_members_outside_population_do_not_shift_billing_window(sparse_features):
    assert sparse_features["1"]["avg_billed"] == 3
