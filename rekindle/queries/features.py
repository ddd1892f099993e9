"""Per-source feature queries: the components of the feature table, computed for all members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rekindle.functions.calendar import index_to_period
from rekindle.functions.ids import normalize_id
from rekindle.operators.billing import (
    AMOUNT_COLUMNS,
    build_ledger_lines,
    compute_rolling_averages,
    sum_by_snapshot,
    compute_trailing_averages,
)
from rekindle.operators.contacts import count_exit_intents, count_tickets
from rekindle.operators.demographics import (
    select_finance_rows,
    pair_with_tenure,
    protection_to_income,
    summarise_demographics,
)
from rekindle.operators.extraction import (
    extract_billing,
    extract_demographics,
    extract_holdings,
    extract_plans,
    extract_population,
    extract_profiles,
)
from rekindle.operators.holdings import count_product_groups, summarise_holdings
from rekindle.operators.profiles import select_profile_rows, summarise_profiles
from rekindle.operators.records import compute_months_inactive
from rekindle.operators.runs import MEMBER_RUN_KEYS, replace_run_date_with_period
from rekindle.operators.sheets import (
    get_reactivation_months,
    summarise_reactivations,
    get_clv_labels,
    get_clv_ratings,
)
from rekindle.operators.snapshots import require_snapshots
from rekindle.queries.schedule import RUN_DATES, SEPTEMBER
from rekindle.rules import DEFAULT_RULES
from rekindle.session import checkpoint
from rekindle.sources.tables import Sources


def inactive_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inactive members for each monthly run, plus a 1 September run that reads the August snapshot."""
    return extract_population(
        Sources(spark, data_dir), [*RUN_DATES, SEPTEMBER.replace(day=1)]
    )


def normalize_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manually entered member ID with its normalised warehouse form."""
    raw_id = F.col("id")
    sheet_rows = Sources(spark, data_dir)["sheet_rows"]
    return sheet_rows.select(
        "row_no", raw_id.alias("raw_id"), normalize_id(raw_id).alias("clean_id")
    )


def product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the product groups held per member and snapshot."""
    sources = Sources(spark, data_dir)
    return count_product_groups(sources["holdings"], sources["lookups"])


def billing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly invoice and payment totals per member and snapshot."""
    sources = Sources(spark, data_dir)
    totals = sum_by_snapshot(
        build_ledger_lines(sources["invoices"], sources["payments"], sources["lookups"])
    )
    return totals.withColumns(
        {name: F.col(name).cast("double") for name in AMOUNT_COLUMNS}
    )


def plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's savings and time to maturity as of each monthly run."""
    return replace_run_date_with_period(
        extract_plans(Sources(spark, data_dir), RUN_DATES)
    )


def ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's requests and complaints in the year before each monthly run."""
    return replace_run_date_with_period(
        count_tickets(Sources(spark, data_dir)["contacts"], RUN_DATES)
    )


def exit_intent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's cancellation requests in the thirteen months before each monthly run."""
    return replace_run_date_with_period(
        count_exit_intents(Sources(spark, data_dir)["contacts"], RUN_DATES)
    )


def months_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole months since each member's last status change, as of each monthly run."""
    return replace_run_date_with_period(
        compute_months_inactive(Sources(spark, data_dir)["member_records"], RUN_DATES)
    )


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise company links, visits, events and alerts per member and snapshot."""
    return summarise_profiles(
        select_profile_rows(Sources(spark, data_dir)["member_profiles"]),
        ["snapshot", "id"],
    )


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income, balance, tenure and the share of instalments paid per member and snapshot."""
    sources = Sources(spark, data_dir)
    finances_with_tenure = pair_with_tenure(
        select_finance_rows(sources["demographics"]), sources["segments"]
    )
    summary = summarise_demographics(finances_with_tenure, ["id", "snapshot"])
    return summary.select(
        "snapshot", "id", "income", "balance", "tenure_years", "paid_ratio"
    )


def protection_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of insured sum to income per monthly run, using each source's latest complete snapshot."""
    sources = Sources(spark, data_dir)
    snapshots = require_snapshots(sources, RUN_DATES, ["profiles", "demographics"])
    profiles = summarise_profiles(
        extract_profiles(sources, snapshots["profiles"]), MEMBER_RUN_KEYS
    )
    finances = summarise_demographics(
        extract_demographics(sources, snapshots["demographics"]), MEMBER_RUN_KEYS
    )
    ratio = protection_to_income(F.col("protection_value"), F.col("income"))
    return replace_run_date_with_period(
        profiles.join(finances, MEMBER_RUN_KEYS, "left").select(
            *MEMBER_RUN_KEYS, ratio.alias("protection_ratio")
        )
    )


def billing_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's six-month billing averages and arrears ratio as of the September run."""
    sources = Sources(spark, data_dir)
    latest_snapshots = require_snapshots(sources, [SEPTEMBER], ["billing"])["billing"]
    history = checkpoint(
        extract_billing(sources, latest_snapshots, DEFAULT_RULES.billing_months).drop(
            "overdue_paid"
        )
    )
    return compute_trailing_averages(history).drop("run_date")


def rolling_billing_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling six-month billing averages for every member and month in the history."""
    sources = Sources(spark, data_dir)
    return compute_rolling_averages(
        build_ledger_lines(sources["invoices"], sources["payments"], sources["lookups"])
    )


def months_since_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each member's product group count last increased, as of the September run."""
    sources = Sources(spark, data_dir)
    latest_snapshots = require_snapshots(sources, [SEPTEMBER], ["holdings"])["holdings"]
    history = extract_holdings(sources, latest_snapshots, DEFAULT_RULES.holdings_months)
    return summarise_holdings(history).select(
        "id",
        index_to_period(F.col("anchor_month")).alias("reference_period"),
        index_to_period(F.col("upgrade_month")).alias("upgrade_period"),
        "months_since_upgrade",
    )


def reactivation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and recency of each member's reactivations before September."""
    summary = summarise_reactivations(
        get_reactivation_months(Sources(spark, data_dir)["sheet_rows"], [SEPTEMBER])
    )
    last_period = index_to_period(F.col("last_month")).alias("last_period")
    return summary.select(
        "id", "reactivation_count", last_period, "months_since_reactivation"
    )


def clv_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one customer lifetime value (CLV) label per member in the rating file."""
    return get_clv_labels(get_clv_ratings(Sources(spark, data_dir)["sheet_rows"]))
