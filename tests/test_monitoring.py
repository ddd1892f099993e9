"""Test the score monitoring and monthly load reports against hand-computed examples and invariants."""

import random
from datetime import datetime

import pytest

from rekindle.analysis.explanation import (
    compute_feature_contributions,
    simulate_band_migration,
    attribute_score_changes,
    build_weight_scenarios,
)
from rekindle.analysis.ledger import compute_restatements
from rekindle.analysis.monitoring import (
    compute_band_transitions,
    compare_versions,
    compute_feature_concordance,
    compute_cumulative_gains,
    find_late_first_scores,
)
from rekindle.analysis.quality import (
    audit_loads,
    find_duplicate_members,
    compute_source_coverage,
)
from rekindle.months import Month
from rekindle.operators.billing import build_ledger_lines, compute_rolling_averages
from rekindle.operators.contacts import monthly_ticket_volumes
from rekindle.scorecard.cuts import Thresholds
from rekindle.scorecard.definition import Dimension, Feature, Scaling, Scorecard
from rekindle.scorecard.model import Model
from tests.builders import listed, monthly

A, B, C = (Feature(name, Scaling.NONE) for name in "abc")
SCORECARD = Scorecard(
    (Dimension("d1", 0.75, (A, B)), Dimension("d2", 0.25, (C,))), ("a",)
)
FEATURE_SCHEMA = "id string, a double, b double, c double"
OUTCOME_SCHEMA = "id string, score double, returned int"


def model(version: str = "v1", thresholds: tuple[float, float] = (30, 60)) -> Model:
    return Model(
        version,
        Month.parse("202606"),
        SCORECARD,
        {},
        Thresholds(*thresholds),
        Thresholds(0.25, 0.75),
    )


def test_late_first_scores_include_only_members_first_scored_after_their_first_run(
    make,
):
    scores = make.table(
        "id string, period string, score double, band string",
        *(
            ("late", "202606", None, None),
            ("late", "202608", 70.0, "High"),
            ("late", "202609", 10.0, "Low"),
        ),
        *(("prompt", "202607", 50.0, "Medium"), ("prompt", "202608", None, None)),
        ("never", "202606", None, None),
    )
    assert listed(find_late_first_scores(scores)) == [
        ("late", "202606", "202608", 70.0, "High")
    ]


def test_dimension_changes_sum_to_score_change(make):
    before = make.table(
        FEATURE_SCHEMA,
        ("1", 0.0, 0.5, 1.0),
        ("unscored", 1.0, 1.0, None),
        ("gone", 1.0, 1.0, 1.0),
    )
    after = make.table(
        FEATURE_SCHEMA, ("1", 1.0, 0.5, 0.5), ("unscored", 1.0, 1.0, 1.0)
    )
    (row,) = listed(
        attribute_score_changes(
            model().apply(before), model().apply(after), SCORECARD.weights
        )
    )
    assert row == ("1", 25.0, 37.5, -12.5) and row[1] == sum(row[2:])


def test_contributions_sum_to_score_and_max_points_sum_to_100(make):
    members = make.table(
        FEATURE_SCHEMA,
        ("1", 1.0, 0.5, 0.0),
        ("2", None, 0.5, 1.0),
        ("unscored", 1.0, 1.0, None),
    )
    contributions = compute_feature_contributions(members, SCORECARD)
    assert listed(contributions.filter("id = '2'")) == [
        ("2", "b", "d1", 37.5, 75.0),
        ("2", "c", "d2", 25.0, 25.0),
    ]
    scores = listed(model().apply(members).filter("score IS NOT NULL"), "id", "score")
    assert scores == [("1", 56.25), ("2", 62.5)]
    assert listed(contributions.groupBy("id").sum("points", "max_points")) == [
        (*score, 100.0) for score in scores
    ]


def test_cumulative_gains_break_ties_by_id_into_equal_deciles(make):
    members = [(f"{i:02d}", 50.0, int(i in (0, 1, 2, 19))) for i in range(20)]
    gains = sorted(
        listed(
            compute_cumulative_gains(
                make.table(OUTCOME_SCHEMA, *members, ("unscored", None, 1))
            )
        )
    )
    assert gains == [
        (n + 1, 50.0, 2 * n + 2, captured, captured / 4)
        for n, captured in enumerate([2, *[3] * 8, 4])
    ]


def test_cumulative_gains_forward_fill_deciles_with_fewer_than_ten_members(make):
    gains = sorted(
        listed(
            compute_cumulative_gains(
                make.table(
                    OUTCOME_SCHEMA, ("1", 90.0, 0), ("2", 50.0, 1), ("3", 10.0, 1)
                )
            )
        )
    )
    assert [row[1:] for row in gains] == [(90.0, 1, 0, 0.0)] * 3 + [
        (50.0, 2, 1, 0.5)
    ] * 3 + [(10.0, 3, 2, 1.0)] * 4


def test_band_transitions_count_each_member_of_either_run_once(make):
    schema = "id string, score double, band string"
    before = make.table(
        schema,
        ("1", 10.0, "Low"),
        ("2", 20.0, "Low"),
        ("3", None, None),
        ("4", 80.0, "High"),
    )
    after = make.table(
        schema,
        ("1", 70.0, "High"),
        ("2", 90.0, "High"),
        ("3", 50.0, "Medium"),
        ("5", None, None),
    )
    assert listed(compute_band_transitions(before, after)) == [
        ("Absent", "Unscored", 1, None, None),
        ("High", "Absent", 1, 80.0, None),
        ("Low", "High", 2, 15.0, 80.0),
        ("Unscored", "Medium", 1, None, 50.0),
    ]


def test_versions_are_compared_on_the_same_members(make):
    rows = [
        ("1", 1.0, 1.0, 1.0),
        ("2", 0.5, 0.5, 0.5),
        ("3", 0.5, 0.5, 0.25),
        ("4", 1.0, 1.0, None),
    ]
    members = make.table(FEATURE_SCHEMA, *rows)
    assert listed(compare_versions(members, [model(), model("v1.1", (10, 40))])) == [
        ("High 1", "High 1", 1, 100.0, 100.0),
        ("Medium", "High 2", 2, 46.875, 46.875),
        ("Unscored", "Unscored", 1, None, None),
    ]


def test_weight_scenarios_use_same_band_thresholds(make):
    scenarios = build_weight_scenarios(SCORECARD.weights)
    assert scenarios == {
        "equal": {"d1": 0.5, "d2": 0.5},
        "without_d1": {"d2": 1.0},
        "without_d2": {"d1": 1.0},
    }
    scored = model().apply(
        make.table(FEATURE_SCHEMA, ("1", 1.0, 1.0, 0.0), ("unscored", 1.0, 1.0, None))
    )
    assert listed(simulate_band_migration(scored, scenarios, model().band_cuts)) == [
        ("equal", "High", "Medium", 1, 50.0),
        ("without_d1", "High", "Low", 1, 0.0),
        ("without_d2", "High", "High", 1, 100.0),
    ]


def test_load_audit_counts_multiple_violations_per_row(make):
    invoices = make.source(
        "invoices",
        *[monthly("202607")] * 3,
        *[monthly("202605", loaded="202607", id=None, concept="FEE")] * 2,
        monthly("202613", loaded="202607", concept=None),
        monthly(None, loaded="202608"),
    )
    concepts = make.lookups.filter("kind = 'concept'").select("concept")
    assert listed(audit_loads(invoices, concepts)) == [
        ("202607", 6, 2, 1, 2, 3, 3),
        ("202608", 1, 0, 1, 0, 0, 0),
    ]


def test_duplicate_detection_treats_null_and_nan_as_one_variant(make):
    tenures = [
        monthly("202607", tenure_years=years) for years in (None, float("nan"), 3.0)
    ]
    segments = make.source(
        "segments", monthly("202608"), *tenures, *[monthly("202607", id=None)] * 2
    )
    assert listed(find_duplicate_members(segments)) == [("202607", "1", 3, 1, 2)]


def test_covered_and_missing_counts_sum_to_population_size(make):
    tables = {
        "segments": make.source(
            "segments",
            monthly("202607"),
            monthly("202607"),
            monthly("202608", id="outsider"),
        ),
        "payments": make.source(
            "payments",
            monthly("202607"),
            monthly("202607", id="2"),
            monthly("202607", id=None),
        ),
    }
    rows = listed(
        compute_source_coverage(tables, make.table("id string", "1", "2", "3"))
    )
    assert rows == [
        ("payments", "202607", 2, 2, 1),
        ("segments", "202607", 2, 1, 2),
        ("segments", "202608", 0, 0, 3),
    ]
    assert {covered + missing for *_, covered, missing in rows} == {3}


def test_rolling_window_spans_six_calendar_months_despite_gaps(make):
    invoices = [
        monthly("202601", billed=60, overdue=10),
        monthly("202606", billed=30),
        monthly("202607", billed=6),
    ]
    payments = make.source("payments", monthly("202606", loaded="202608", paid=48))
    lines = build_ledger_lines(
        make.source("invoices", *invoices), payments, make.lookups
    )
    assert listed(compute_rolling_averages(lines)) == [
        ("1", "202601", 10.0, 0.0, 10.0, 1),
        ("1", "202606", 15.0, 8.0, 10.0, 2),
        ("1", "202607", 6.0, 6.0, 0.0, 2),
    ]


def test_late_arriving_rows_accumulate_into_period_total(make):
    late_rows = [
        monthly("202605", loaded="202607", billed=-3),
        monthly("202605", loaded="202607", id="2", billed=None),
    ]
    invoices = make.source("invoices", monthly("202605", billed=10), *late_rows)
    payments = make.source("payments", monthly("202606", loaded="202605", paid=4))
    assert listed(
        compute_restatements(build_ledger_lines(invoices, payments, make.lookups))
    ) == [
        ("invoices", "202605", 0, 1, 10, 10, 1),
        ("invoices", "202605", 2, 2, -3, 7, 1),
        ("payments", "202606", -1, 1, 4, 4, 1),
    ]


def test_ticket_grouping_uses_exact_label_match(make):
    labels = [
        "Petición",
        "Petici¢n",
        "Queja",
        "Entes de Control",
        "queja",
        "Queja ",
        "No Tiene / No Aplica",
        None,
    ]
    ticket = {
        "kind": "ticket",
        "category": "Queja",
        "registered_at": datetime(2026, 7, 31, 23, 59),
    }
    excluded_rows = [
        ticket | {"id": None},
        ticket | {"registered_at": None},
        ticket | {"kind": "exit_intent"},
    ]
    contacts = make.source(
        "contacts", *(ticket | {"category": label} for label in labels), *excluded_rows
    )
    volumes = [
        ("complaint", 2, 1),
        ("external", 1, 1),
        ("other", 2, 1),
        ("request", 2, 1),
    ]
    assert listed(monthly_ticket_volumes(contacts)) == [
        ("202607", *volume) for volume in volumes
    ]


def test_concordance_matches_brute_force_pair_count(make):
    rng = random.Random(0)
    members = [
        (rng.choice([None, 0.1 + 0.2, 0.3, rng.random()]), n % 3 // 2)
        for n in range(90)
    ]
    non_null = [
        (round(value, 9), returned) for value, returned in members if value is not None
    ]
    pair_scores = [
        (a > b) + (a == b) / 2
        for a, label_a in non_null
        if label_a
        for b, label_b in non_null
        if not label_b
    ]
    exprs = {
        "up": "x",
        "down": "1 - x",
        "flat": "x * 0",
        "unknown": "NULL",
        "one_sided": "if(returned = 1, 1, NULL)",
    }
    outcomes = make.table("x double, returned int", *members)
    outcomes = outcomes.selectExpr(
        "returned", *(f"{expr} AS {name}" for name, expr in exprs.items())
    )
    counts = (len(non_null), sum(label for _, label in non_null))
    concordance = sum(pair_scores) / len(pair_scores)
    assert listed(compute_feature_concordance(outcomes, list(exprs))) == [
        ("down", *counts, pytest.approx(1 - concordance)),
        ("flat", *counts, 0.5),
        ("one_sided", 30, 30, None),
        ("unknown", 0, 0, None),
        ("up", *counts, pytest.approx(concordance)),
    ]
