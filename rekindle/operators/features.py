"""The feature table: one row per inactive member and run, with 23 behavioural features."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.errors import ConfigError
from rekindle.months import Month
from rekindle.operators.billing import compute_trailing_averages
from rekindle.operators.demographics import protection_to_income, summarise_demographics
from rekindle.operators.extraction import Extraction
from rekindle.operators.holdings import summarise_holdings
from rekindle.operators.profiles import summarise_profiles
from rekindle.operators.runs import MEMBER_RUN_KEYS
from rekindle.operators.sheets import summarise_reactivations, get_clv_labels
from rekindle.rules import DEFAULT_RULES, Rules
from rekindle.session import checkpoint, create_scratch_folder, run_concurrently
from rekindle.sources.location import Location
from rekindle.sources.monthly_table import MonthlyTable
from rekindle.sources.tables import Sources

RawReader = Callable[[str], DataFrame]

FEATURE_TYPES = {
    "months_inactive": "bigint",
    "arrears_ratio": "double",
    "avg_paid": "double",
    "exit_intents": "bigint",
    "product_count": "bigint",
    "company_count": "int",
    "protection_ratio": "double",
    "total_events": "double",
    "capitalized_value": "double",
    "months_since_reactivation": "double",
    "months_since_upgrade": "int",
    "branch_visits": "double",
    "ticket_count": "bigint",
    "paid_ratio": "double",
    "reactivation_count": "bigint",
    "clv_band": "string",
    "balance": "double",
    "maturity_near": "int",
    "alert_payment": "int",
    "alert_credit": "int",
    "alert_capacity": "int",
    "avg_billed": "double",
    "avg_overdue": "double",
}

# Features that default to 0 when there is no source row. In the others a missing row means unknown, so they stay null.
_ZERO_FILL_COLUMNS = (
    "avg_billed",
    "avg_paid",
    "avg_overdue",
    "arrears_ratio",
    "product_count",
    "company_count",
    "reactivation_count",
)


def build_features(
    read_raw: RawReader, rules: Rules = DEFAULT_RULES, stored: bool = True
) -> DataFrame:
    """Return `period, id` and the 23 features for every population member; `read_raw` loads a raw table by name.

    Each source is aggregated to one row per member before it is joined. The result is lazy, so callers should
    persist it. Unless the raw tables are `stored`, the product history is read only once.
    """
    members, products, billing = run_concurrently(
        lambda: _build_member_attributes(read_raw, rules),
        lambda: summarise_holdings(read_raw("product_history"), rules, stored),
        lambda: compute_trailing_averages(read_raw("billing"), rules),
    )
    cross_source_features = {
        "protection_ratio": protection_to_income(
            F.col("protection_value"), F.col("income")
        ),
        # Fall back to the full tenure for members who have never reactivated.
        "months_since_reactivation": F.coalesce(
            "months_since_reactivation", F.col("tenure_years") * 12
        ),
    }
    defaults = dict.fromkeys(_ZERO_FILL_COLUMNS, 0) | {
        "months_since_upgrade": rules.holdings_months
    }
    features = (
        _join_member_summaries(members, [products, billing])
        .withColumns(cross_source_features)
        .fillna(defaults)
    )
    return features.select("period", "id", *FEATURE_TYPES)


def compute_features(
    sources: Sources, run_dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Materialise `plan_features` by period in shared scratch space, so readers can prune partitions and columns."""
    features = plan_features(sources, run_dates, rules)
    return MonthlyTable(
        Location(sources.spark, create_scratch_folder(sources.spark))
    ).load(features)


def plan_features(
    sources: Sources, run_dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the feature query plan for one or more runs, for analyses and backfills that store no raw tables.

    Each source is extracted once, regardless of the number of runs.
    """
    if len({Month.of(run_date) for run_date in run_dates}) != len(run_dates):
        raise ConfigError(
            "features are kept by period, so run dates must fall in different months"
        )
    extraction = Extraction(sources, run_dates, rules)

    def read_raw(name: str) -> DataFrame:
        # Only billing and product history need the population filter: their anchor month depends on the members included.
        if name == "billing":
            return checkpoint(extraction.table(name).drop("overdue_paid"))
        return (
            extraction.table(name)
            if name == "product_history"
            else extraction.unrestricted(name)
        )

    return build_features(read_raw, rules, stored=False)


def _join_member_summaries(
    members: DataFrame, summaries: Iterable[DataFrame]
) -> DataFrame:
    """Left join summaries that have at most one row per run and member, so there is no skew or fan-out.

    They grow with the membership, so none is broadcast. Those just aggregated on the join keys are
    sort-merge joined without another shuffle.
    """
    for summary in summaries:
        members = members.join(summary.hint("merge"), MEMBER_RUN_KEYS, "left")
    return members


def _build_member_attributes(read_raw: RawReader, rules: Rules) -> DataFrame:
    # Exit intents come from the demographics table: they default to 0 for members with a row there and are null otherwise.
    demographics = summarise_demographics(
        read_raw("demographics"), MEMBER_RUN_KEYS
    ).fillna({"exit_intents": 0})
    summaries = [
        read_raw("inactivity"),
        read_raw("plans"),
        read_raw("tickets"),
        summarise_reactivations(read_raw("reactivations")),
        get_clv_labels(read_raw("clv"), MEMBER_RUN_KEYS),
        summarise_profiles(read_raw("profile"), MEMBER_RUN_KEYS, rules),
        demographics,
    ]
    return _join_member_summaries(read_raw("population"), summaries)
