"""Aggregate service tickets and exit intents (members' stated intentions to leave)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.functions.calendar import start_of_day, date_to_period
from rekindle.months import Month, year_before
from rekindle.operators.rows import drop_null_ids
from rekindle.operators.runs import MEMBER_RUN_KEYS, assign_to_runs
from rekindle.rules import DEFAULT_RULES, Rules

CONTACT_AGGREGATE_KEYS = ("id", "kind", "registered_at", "period")


def classify_ticket(category: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a ticket category to 'request', 'complaint', 'external' or 'other' by exact match."""
    return (
        F.when(category.isin(*rules.request_categories), "request")
        .when(category.isin(*rules.complaint_categories), "complaint")
        .when(category.isin(*rules.external_categories), "external")
        .otherwise("other")
    )


def _is_request_or_complaint(rules: Rules) -> Column:
    return (F.col("kind") == "ticket") & F.col("category").isin(
        *rules.request_categories, *rules.complaint_categories
    )


def _in_ticket_year(run_date: date) -> Column:
    """Match rows registered in the one-year lookback window ending at the start of `run_date`, inclusive."""
    return F.col("registered_at").between(
        start_of_day(year_before(run_date)), start_of_day(run_date)
    )


def _is_eligible_ticket(run_date: date, rules: Rules) -> Column:
    return _is_request_or_complaint(rules) & _in_ticket_year(run_date)


def _is_eligible_exit_intent(run_date: date, rules: Rules) -> Column:
    """Match exit intents in the lookback window before the run month. This source stores `period` as a number."""
    run_month = Month.of(run_date)
    start_period = int(str(run_month - rules.exit_intent_months))
    end_period = int(str(run_month - 1))
    return (F.col("kind") == "exit_intent") & F.col("period").between(
        start_period, end_period
    )


def count_tickets(
    contacts: DataFrame, run_dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute `ticket_count` per run for each member with at least one request or complaint."""
    eligible_tickets = assign_to_runs(
        drop_null_ids(contacts),
        {run_date: _is_eligible_ticket(run_date, rules) for run_date in run_dates},
    )
    return eligible_tickets.groupBy(*MEMBER_RUN_KEYS).agg(
        F.count("*").alias("ticket_count")
    )


def count_exit_intents(
    contacts: DataFrame, run_dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute `exit_intents` per run for each member with at least one exit intent."""
    eligible_intents = assign_to_runs(
        drop_null_ids(contacts),
        {run_date: _is_eligible_exit_intent(run_date, rules) for run_date in run_dates},
    )
    return eligible_intents.groupBy(*MEMBER_RUN_KEYS).agg(
        F.count("*").alias("exit_intents")
    )


def aggregate_contacts(contacts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count each member's `contacts`, by day for tickets and by period for exit intents. Supports streaming.

    This grain is sufficient for any run. A run includes midnight at the start of its run date but excludes the rest
    of that day, so timestamps after midnight are bucketed to noon.
    """
    is_ticket = _is_request_or_complaint(rules)
    registered_at = F.col("registered_at")
    midnight = registered_at.cast("date").cast("timestamp_ntz")
    time_bucket = F.when(registered_at == midnight, midnight).otherwise(
        midnight + F.expr("INTERVAL 12 HOURS")
    )
    time_columns = F.when(is_ticket, time_bucket).alias("registered_at"), F.when(
        ~is_ticket, F.col("period")
    ).alias("period")
    eligible_contacts = drop_null_ids(contacts).filter(
        is_ticket | (F.col("kind") == "exit_intent")
    )
    return (
        eligible_contacts.select("id", "kind", *time_columns)
        .groupBy(*CONTACT_AGGREGATE_KEYS)
        .agg(F.count("*").alias("contacts"))
    )


def count_contacts_from_aggregates(
    aggregates: DataFrame, run_dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up `aggregate_contacts` output to `ticket_count` and `exit_intents` per run, for members with either."""
    run_filters = {
        run_date: _in_ticket_year(run_date) | _is_eligible_exit_intent(run_date, rules)
        for run_date in run_dates
    }
    kind_by_column = {"ticket_count": "ticket", "exit_intents": "exit_intent"}
    sums = (
        F.expr(f"sum(if(kind = '{kind}', contacts, 0))").alias(name)
        for name, kind in kind_by_column.items()
    )
    return assign_to_runs(aggregates, run_filters).groupBy(*MEMBER_RUN_KEYS).agg(*sums)


def count_contacts(
    contacts: DataFrame, run_dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute `ticket_count` and `exit_intents` per run, for members with either."""
    return count_contacts_from_aggregates(
        aggregate_contacts(contacts, rules), run_dates, rules
    )


def monthly_ticket_volumes(
    contacts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count tickets and distinct members per month and ticket group."""
    category = F.col("category")
    return (
        contacts.filter("kind = 'ticket' AND registered_at IS NOT NULL")
        .filter(category != rules.not_applicable_category)
        .groupBy(
            date_to_period("registered_at").alias("period"),
            classify_ticket(category, rules).alias("ticket_group"),
        )
        .agg(F.count("*").alias("tickets"), F.count_distinct("id").alias("members"))
    )
