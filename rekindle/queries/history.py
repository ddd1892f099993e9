"""Monthly trend queries for membership, products, billing and service tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rekindle.analysis.ledger import compute_restatements, roll_forward_balances
from rekindle.analysis.lifecycle import (
    compute_cohort_reactivation_rates,
    forecast_states,
    compute_monthly_flows,
    reconcile_reactivations,
    find_inactive_spells,
)
from rekindle.analysis.products import (
    compute_holding_changes,
    build_holder_sketches,
    estimate_trailing_holders,
)
from rekindle.operators.billing import build_ledger_lines
from rekindle.operators.contacts import monthly_ticket_volumes
from rekindle.operators.population import build_status_timelines
from rekindle.operators.sheets import count_listed_returns
from rekindle.queries.schedule import create_scratch_location
from rekindle.sources.monthly_table import MonthlyTable
from rekindle.sources.tables import Sources


def _load_status_timelines(sources: Sources) -> DataFrame:
    return build_status_timelines(sources["member_status"], sources["lookups"])


def _load_ledger_lines(sources: Sources) -> DataFrame:
    return build_ledger_lines(
        sources["invoices"], sources["payments"], sources["lookups"]
    )


def population_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly size, inflow and outflow of the inactive population."""
    sources = Sources(spark, data_dir)
    return compute_monthly_flows(
        _load_status_timelines(sources), sources["member_status"]
    )


def inactivity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's inactivity spells and their outcomes."""
    sources = Sources(spark, data_dir)
    return find_inactive_spells(
        _load_status_timelines(sources), sources["member_status"]
    )


def reactivation_list_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manual reactivation list with the status snapshots to find missing and unconfirmed entries."""
    sources = Sources(spark, data_dir)
    return reconcile_reactivations(
        _load_status_timelines(sources),
        sources["member_status"],
        count_listed_returns(sources["sheet_rows"]),
    )


def inactive_cohort_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reactivation rates by months elapsed for each monthly cohort of newly inactive members."""
    sources = Sources(spark, data_dir)
    return compute_cohort_reactivation_rates(
        _load_status_timelines(sources), sources["member_status"]
    )


def inactive_population_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of inactive, active and other members over the next twelve months."""
    return forecast_states(_load_status_timelines(Sources(spark, data_dir)))


def product_group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members who hold, add and drop each product group per month."""
    sources = Sources(spark, data_dir)
    return compute_holding_changes(sources["holdings"], sources["lookups"])


def approx_trailing_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct holders per product group over the trailing twelve months from stored monthly sketches."""
    sources = Sources(spark, data_dir)
    sketch_table = MonthlyTable(
        create_scratch_location(spark) / "holder_sketches", "snapshot"
    )
    return estimate_trailing_holders(
        sketch_table.load(
            build_holder_sketches(sources["holdings"], sources["lookups"])
        )
    )


def late_billing_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute restatements of monthly billed and paid totals caused by late-arriving data."""
    return compute_restatements(_load_ledger_lines(Sources(spark, data_dir)))


def arrears_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's reported arrears with the balance rolled forward from charges and payments."""
    return roll_forward_balances(_load_ledger_lines(Sources(spark, data_dir)))


def ticket_group_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count service tickets per month in all four groups, including the two excluded from the score."""
    return monthly_ticket_volumes(Sources(spark, data_dir)["contacts"])
