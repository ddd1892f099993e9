"""DuckDB reference SQL for the queries in `features`."""

from rekindle.queries import shared_sql as shared
from rekindle.queries.shared_sql import MONTHLY_RUNS, SEPTEMBER_RUN, build_query

_SELECT_WITH_SNAPSHOT = "SELECT strftime(month, '%Y%m') AS snapshot, * EXCLUDE (month)"
_SELECT_WITH_PERIOD = "SELECT run_period AS period, * EXCLUDE (run_period)"

INACTIVE_POPULATION = build_query(
    shared.runs_cte(
        "2026-06-15", "2026-07-15", "2026-08-15", "2026-09-01", "2026-09-15"
    ),
    shared.POPULATION,
    "SELECT run_date, id, run_period AS period, strftime(month, '%Y%m') AS snapshot FROM population",
)

CLEAN_MEMBER_IDS = build_query(
    shared.CLEAN_SHEETS, "SELECT row_no, raw_id, id AS clean_id FROM clean_sheets"
)

PRODUCT_COUNTS = build_query(
    shared.HELD_GROUPS, f"{_SELECT_WITH_SNAPSHOT} FROM product_counts"
)

BILLING_TOTALS = build_query(
    shared.LEDGER,
    """
SELECT strftime(month, '%Y%m') AS snapshot, period, id, COLUMNS(* EXCLUDE (month, period, id))::DOUBLE
FROM snapshot_totals""",
)

PLAN_SUMMARY = build_query(
    MONTHLY_RUNS, shared.PLANS, f"{_SELECT_WITH_PERIOD} FROM plans"
)

TICKET_COUNTS = build_query(
    MONTHLY_RUNS, shared.CONTACTS, f"{_SELECT_WITH_PERIOD} FROM tickets"
)

EXIT_INTENT_COUNTS = build_query(
    MONTHLY_RUNS, shared.CONTACTS, f"{_SELECT_WITH_PERIOD} FROM intents"
)

MONTHS_INACTIVE = build_query(
    MONTHLY_RUNS, shared.INACTIVITY, f"{_SELECT_WITH_PERIOD} FROM inactivity"
)

PROFILE_FEATURES = build_query(
    shared.PROFILES, f"{_SELECT_WITH_SNAPSHOT} FROM profiles"
)

DEMOGRAPHIC_FEATURES = build_query(
    shared.FINANCES, f"{_SELECT_WITH_SNAPSHOT} FROM finances"
)

PROTECTION_RATIOS = build_query(
    MONTHLY_RUNS,
    shared.RESOLVED,
    shared.PROFILES,
    shared.FINANCES,
    shared.PROTECTION,
    "SELECT run_period AS period, id, protection_ratio FROM protection",
)

BILLING_AVERAGES = build_query(
    SEPTEMBER_RUN,
    shared.RESOLVED,
    shared.LEDGER,
    shared.billing_averages_cte(),
    "SELECT * EXCLUDE (run_period) FROM averages",
)

ROLLING_BILLING_AVERAGES = build_query(
    shared.LEDGER,
    f"dated AS (SELECT *, {shared.PERIOD_MONTH} AS month FROM period_totals)",
    """
SELECT a.id, a.period, coalesce(sum(b.billed), 0)::DOUBLE / 6 AS avg_billed,
    if(sum(b.paid) < 0, 0, least(coalesce(sum(b.paid), 0)::DOUBLE / 6, avg_billed)) AS avg_paid,
    coalesce(avg(b.overdue), 0) AS avg_overdue, count(*)::INTEGER AS months_seen
FROM dated a JOIN dated b ON a.id = b.id AND date_diff('month', b.month, a.month) BETWEEN 0 AND 5
GROUP BY a.id, a.period""",
)

MONTHS_SINCE_UPGRADE = build_query(
    SEPTEMBER_RUN,
    shared.RESOLVED,
    shared.HELD_GROUPS,
    shared.upgrades_cte(),
    """
SELECT id, strftime(anchor, '%Y%m') AS reference_period, strftime(upgraded, '%Y%m') AS upgrade_period,
    months_since_upgrade
FROM upgrades""",
)

REACTIVATION_HISTORY = build_query(
    SEPTEMBER_RUN,
    shared.CLEAN_SHEETS,
    shared.REACTIVATIONS,
    "SELECT * EXCLUDE (run_period) FROM reactivations",
)

CLV_LABELS = build_query(
    shared.CLEAN_SHEETS, shared.CLV_LABELS, "SELECT * FROM clv_labels"
)
