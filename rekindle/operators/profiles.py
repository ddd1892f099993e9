"""Monthly member profiles: sister company flags, branch visits, events and external credit alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.functions.calendar import date_to_period
from rekindle.functions.numbers import finite_or_null, total
from rekindle.functions.text import starts_with_indicator, parse_yes_flag
from rekindle.operators.rows import first_per_key, drop_null_ids
from rekindle.rules import DEFAULT_RULES, Rules

COMPANY_FLAGS = ("flag_bank", "flag_health", "flag_insurance", "flag_other")
EVENT_COUNTERS = ("events_education", "events_leisure", "events_foundation")
ALERTS = ("alert_payment", "alert_credit", "alert_capacity")


def select_profile_rows(member_profiles: DataFrame) -> DataFrame:
    """Project profiles to the internal schema, keeping duplicates. `total_events` is null if any counter is null."""
    return drop_null_ids(member_profiles).select(
        date_to_period("load_date").alias("snapshot"),
        "period",
        "id",
        "row_no",
        *COMPANY_FLAGS,
        finite_or_null(F.col("protection_value")).alias("protection_value"),
        finite_or_null(F.col("branch_visits")).alias("branch_visits"),
        total(F.col(counter).cast("double") for counter in EVENT_COUNTERS).alias(
            "total_events"
        ),
        *ALERTS,
    )


def summarise_profiles(
    profiles: DataFrame, keys: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Derive features from each key's first row by `row_no`. Text columns are encoded as numbers before the shuffle."""
    features = profiles.select(
        *keys,
        "row_no",
        total(
            parse_yes_flag(F.col(flag), rules.yes_spellings) for flag in COMPANY_FLAGS
        ).alias("company_count"),
        "protection_value",
        F.coalesce("branch_visits", F.lit(0.0)).alias("branch_visits"),
        "total_events",
        *(
            starts_with_indicator(F.col(alert), rules.alert_prefix).alias(alert)
            for alert in ALERTS
        ),
    )
    return first_per_key(features, keys).drop("row_no")
