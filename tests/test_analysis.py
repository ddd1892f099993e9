"""Analysis tests with hand-computed results for edge cases that the datasets do not cover."""

from datetime import date

import pytest

from rekindle.analysis.explanation import compute_pairwise_correlations
from rekindle.analysis.ledger import roll_forward_balances
from rekindle.analysis.lifecycle import (
    compute_cohort_reactivation_rates,
    forecast_states,
    compute_monthly_flows,
    reconcile_reactivations,
    find_inactive_spells,
)
from rekindle.analysis.monitoring import (
    measure_drift,
    compute_lift_by_tier,
    with_previous_month,
)
from rekindle.analysis.products import (
    compute_holding_changes,
    build_holder_sketches,
    estimate_trailing_holders,
)
from rekindle.operators.billing import build_ledger_lines
from rekindle.operators.population import build_status_timelines
from rekindle.operators.sheets import count_listed_returns
from rekindle.scorecard.bounds import Bounds
from rekindle.scorecard.definition import Feature, Scaling
from rekindle.sources.monthly_table import MonthlyTable
from tests.builders import ACTIVE, INACTIVE, SUSPENDED, listed, monthly


def build_status_history(make, **members: str):
    """Build timelines and status rows from one status code per month, starting in January; '-' means no row."""
    status_keys = {"A": ACTIVE, "I": INACTIVE, "S": SUSPENDED, "?": 99}
    status_df = make.source(
        "member_status",
        *(
            monthly(f"20260{month}", id=member_id, status_key=status_keys[code])
            for member_id, codes in members.items()
            for month, code in enumerate(codes, 1)
            if code in status_keys
        ),
    )
    return build_status_timelines(status_df, make.lookups), status_df


def test_monthly_flows_reset_after_missing_month(make):
    assert listed(
        compute_monthly_flows(*build_status_history(make, a="II-I?", b="AI-A"))
    ) == [
        ("202601", 1, 1, 1, 0),
        ("202602", 2, 1, 1, 0),
        ("202604", 1, 1, 0, 0),
        ("202605", 0, 0, 0, 1),
    ]


def test_inactive_spell_ends_on_status_change_or_gap(make):
    assert listed(
        find_inactive_spells(*build_status_history(make, a="IIAI-I", b="ISAAAA"))
    ) == [
        ("a", "202601", "202602", 2, "reactivated"),
        ("a", "202604", "202604", 1, "other"),
        ("a", "202606", "202606", 1, "open"),
        ("b", "202601", "202601", 1, "other"),
    ]


def test_reactivations_are_reconciled_only_when_next_snapshot_exists(make):
    entries = [("007", 2), ("7.0", 2), ("7", 1), ("9", 3), ("7", 4), ("seven", 2)]
    rows = (
        dict(sheet="reactivations", id=member_id, reactivated_on=date(2026, month, 9))
        for member_id, month in entries
    )
    reactivations_df = count_listed_returns(
        make.source("sheet_rows", *rows, {"sheet": "reactivations"})
    )
    assert listed(
        reconcile_reactivations(
            *build_status_history(make, **{"7": "IIAI", "8": "IASI"}), reactivations_df
        )
    ) == [
        ("7", "202601", 1, "unconfirmed"),
        ("7", "202602", 2, "confirmed"),
        ("8", "202601", 0, "unlisted"),
        ("9", "202603", 1, "unconfirmed"),
    ]


def test_reactivation_counts_even_if_member_lapses_again(make):
    assert listed(
        compute_cohort_reactivation_rates(
            *build_status_history(make, a="IIAI", b="IIII", newest="AAAI")
        )
    ) == [
        ("202601", 1, 2, 0, 0),
        ("202601", 2, 2, 1, 0.5),
        ("202601", 3, 2, 1, 0.5),
    ]


def test_forecast_treats_state_without_transitions_as_absorbing(make):
    timelines_df, _ = build_status_history(make, a="II", b="IA", c="-S")
    assert listed(
        forecast_states(timelines_df, steps=2).filter("step = 2").drop("step")
    ) == [
        ("Active", 1.75),
        ("Inactive", 0.25),
        ("Other", 1),
    ]


def test_overpayment_is_not_carried_forward(make):
    invoices_df = make.source(
        "invoices",
        monthly("202601", billed=10, overdue=5),
        monthly("202604", billed=7, overdue=1),
        monthly("202605", billed=2),
    )
    payments_df = make.source("payments", monthly("202602", paid=100))
    balances_df = roll_forward_balances(
        build_ledger_lines(invoices_df, payments_df, make.lookups)
    )
    assert listed(balances_df, "period", "opening", "closing", "gap") == [
        ("202601", 5, 15, 0),
        ("202602", 15, 0, None),
        ("202604", 0, 7, 1),
        ("202605", 7, 9, None),
    ]


@pytest.mark.parametrize("other_groups", [0, 130])
def test_holding_changes_skip_gaps_and_first_period(make, other_groups):
    extra_products = (
        dict(kind="product", product_key=10 + n, product_group=f"{'ag'[n % 2]}{n}")
        for n in range(other_groups)
    )
    held_products = [("202601", 3), ("202604", 1), ("202604", 2)]
    holdings_df = make.source(
        "holdings", *(monthly(period, product_key=key) for period, key in held_products)
    )
    assert listed(
        compute_holding_changes(
            holdings_df, make.lookups.union(make.source("lookups", *extra_products))
        )
    ) == [
        ("202601", "credit", 1, 0, 0),
        ("202601", "health", 1, 0, 0),
        ("202604", "credit", 1, 0, 0),
        ("202604", "health", 0, 0, 1),
        ("202604", "savings", 1, 1, 0),
    ]


def test_holder_sketches_load_incrementally_by_month(make, folder):
    sketch_table = MonthlyTable(folder, "snapshot")
    for period, members in {"202501": "ab", "202512": "bbc", "202601": "d"}.items():
        holdings_df = make.source(
            "holdings",
            *(
                monthly(period, id=member_id, product_key=1)
                for member_id in [*members, None]
            ),
        )
        sketch_table.load(build_holder_sketches(holdings_df, make.lookups))
    assert listed(
        estimate_trailing_holders(sketch_table.read_all()).drop("product_group")
    ) == [
        ("202501", 1, 2),
        ("202512", 2, 3),
        ("202601", 2, 3),
    ]


def test_previous_score_comes_from_prior_calendar_month(make):
    rows = [
        ("202512", "1", 10.0, "Low"),
        ("202601", "1", 50.0, "Medium"),
        ("202603", "1", 90.0, "High"),
    ]
    history_df = with_previous_month(
        make.table("period string, id string, score double, band string", *rows)
    )
    assert listed(history_df, "period", "previous_band") == [
        ("202512", None),
        ("202601", "Low"),
        ("202603", None),
    ]


def test_measures_drift_for_shifted_and_all_null_features(make):
    training_df = make.table(
        "a double, b double", (1.0, 1.0), (2.0, 1.0), (3.0, None), (4.0, None)
    )
    current_df = make.table(
        "a double, b double", (0.0, None), (4.0000001, None), (9.0, None), (None, None)
    )
    features = [Feature("a", Scaling.ZERO_INFLATED), Feature("b", Scaling.LINEAR)]
    assert listed(
        measure_drift(
            training_df, current_df, features, {"a": Bounds(4, 1.0, 4.0), "b": Bounds()}
        )
    ) == [
        ("a", 0, 0.25, 0, 1, pytest.approx(3 / 4 - 1 / 3)),
        ("b", 0.5, 1, 0, 0, None),
    ]


def test_lift_is_null_without_reactivations(make):
    outcomes_df = make.table(
        "band string, priority int, returned int", ("High", 2, 0), (None, None, 0)
    )
    assert listed(compute_lift_by_tier(outcomes_df)) == [
        ("High 2", 1, 0, 0, None),
        ("Unscored", 1, 0, 0, None),
    ]


def test_correlations_use_pairwise_complete_rows(make):
    rows = [
        (0.0, 1.0, 0.5, None),
        (0.5, 0.5, 0.5, None),
        (1.0, 0.0, None, None),
        (None, 0.2, 0.9, None),
    ]
    assert listed(
        compute_pairwise_correlations(
            make.table("a double, b double, c double, d double", *rows),
            ["d", "c", "b", "a"],
        )
    ) == [
        ("a", "b", 3, pytest.approx(-1)),
        ("a", "c", 2, None),
        ("a", "d", 0, None),
        ("b", "c", 3, pytest.approx(-11 / 14)),
        ("b", "d", 0, None),
        ("c", "d", 0, None),
    ]
