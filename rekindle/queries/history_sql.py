"""DuckDB SQL equivalents of the queries in `history`."""

from rekindle.queries.shared_sql import (
    CLEAN_SHEETS,
    CONTACTS,
    HELD_GROUPS,
    LEDGER,
    LOAD_MONTH,
    MONTHLY_RUNS,
    PERIOD_MONTH,
    STATUSES,
    VALID_PERIOD,
    build_query,
)

_LATEST_MONTH = f"(SELECT max({LOAD_MONTH}) FROM member_status)"

POPULATION_FLOWS = build_query(
    STATUSES,
    """
moves AS (
    SELECT coalesce(a.month, b.month + INTERVAL 1 MONTH) AS month, a.id AS here, b.id AS earlier,
        a.month = min(a.month) OVER (PARTITION BY a.id) AS is_first
    FROM inactive a FULL JOIN inactive b ON a.id = b.id AND a.month = b.month + INTERVAL 1 MONTH
)""",
    f"""
SELECT strftime(month, '%Y%m') AS snapshot, count(here) AS inactive, count(here) FILTER (earlier IS NULL) AS entered,
    count(here) FILTER (is_first) AS first_time, count(earlier) FILTER (here IS NULL) AS exited
FROM (SELECT DISTINCT {LOAD_MONTH} AS month FROM member_status) LEFT JOIN moves USING (month) GROUP BY month""",
)

INACTIVITY_SPELLS = build_query(
    STATUSES,
    """
spells AS (
    SELECT id, min(month) AS began, max(month) AS ended, count(*)::INTEGER AS months
    FROM (
        SELECT *, month - to_months(row_number() OVER (PARTITION BY id ORDER BY month)::INTEGER) AS island FROM inactive
    )
    GROUP BY id, island
)""",
    f"""
SELECT spells.id, strftime(began, '%Y%m') AS first_snapshot, strftime(ended, '%Y%m') AS last_snapshot, months,
    CASE WHEN ended = {_LATEST_MONTH} THEN 'open' WHEN active.id IS NULL THEN 'other' ELSE 'reactivated' END AS outcome
FROM spells LEFT JOIN active ON active.id = spells.id AND active.month = ended + INTERVAL 1 MONTH""",
)

RECONCILED_RETURNS = build_query(
    CLEAN_SHEETS,
    f"""
shown AS (SELECT id, last_snapshot AS period, outcome FROM ({INACTIVITY_SPELLS}) WHERE outcome = 'reactivated'),
loaded AS (SELECT DISTINCT {LOAD_MONTH} AS month FROM member_status),
listed AS (
    SELECT id, strftime(reactivated_on, '%Y%m') AS period, count(*) AS listed_rows
    FROM clean_sheets WHERE sheet = 'reactivations' AND id IS NOT NULL GROUP BY ALL
)""",
    """
SELECT id, period, coalesce(listed_rows, 0) AS listed_rows,
    if(outcome IS NULL, 'unconfirmed', if(listed_rows IS NULL, 'unlisted', 'confirmed')) AS finding
FROM shown FULL JOIN listed USING (id, period)
WHERE period IN (SELECT strftime(month, '%Y%m') FROM loaded WHERE month + INTERVAL 1 MONTH IN (FROM loaded))""",
)

COHORT_RETURNS = build_query(
    STATUSES,
    """
members AS (
    SELECT c.id, began, min(active.month) AS came_back
    FROM (SELECT id, min(month) AS began FROM inactive GROUP BY id) c
    LEFT JOIN active ON active.id = c.id AND active.month > began GROUP BY ALL
)""",
    f"""
SELECT strftime(began, '%Y%m') AS cohort, step::INTEGER AS months_after, count(*) AS cohort_size,
    count(*) FILTER (date_diff('month', began, came_back) <= step) AS returned, returned / cohort_size AS return_rate
FROM (SELECT *, unnest(generate_series(1, date_diff('month', began, {_LATEST_MONTH}))) AS step FROM members)
GROUP BY began, step""",
)

STATE_FORECAST = build_query(
    STATUSES,
    """
states AS (
    SELECT id, month, CASE WHEN bool_or(status = 'Inactive') THEN 'Inactive'
        WHEN bool_or(status = 'Active') THEN 'Active' ELSE 'Other' END AS state
    FROM statuses GROUP BY id, month
),
names AS (SELECT unnest(['Inactive', 'Active', 'Other']) AS state),
moves AS (
    SELECT a.state, b.state AS next_state
    FROM states a JOIN states b ON a.id = b.id AND b.month = a.month + INTERVAL 1 MONTH
),
rates AS (
    SELECT a.state, b.state AS next_state,
        coalesce(avg((moves.next_state = b.state)::INTEGER), (a.state = b.state)::INTEGER) AS rate
    FROM names a JOIN names b ON true LEFT JOIN moves ON moves.state = a.state GROUP BY a.state, b.state
),
forecast(step, state, expected_members) AS (
    SELECT 0, state, count(id)::DOUBLE
    FROM names LEFT JOIN (SELECT * FROM states WHERE month = (SELECT max(month) FROM states)) USING (state)
    GROUP BY state
    UNION ALL
    SELECT step + 1, next_state, sum(expected_members * rate) FROM forecast JOIN rates USING (state)
    WHERE step < 12 GROUP BY step, next_state
)""",
    "SELECT * FROM forecast",
)

PRODUCT_GROUP_CHANGES = build_query(
    HELD_GROUPS,
    f"""
numbered AS (
    SELECT DISTINCT id, period, product_group, dense_rank() OVER (PARTITION BY id ORDER BY period) AS step
    FROM held_groups WHERE {VALID_PERIOD}
),
carried AS (
    SELECT DISTINCT a.id, b.period, a.product_group
    FROM numbered a JOIN numbered b ON a.id = b.id AND b.step = a.step + 1
)""",
    """
SELECT period, product_group, count(step) AS holders, count(*) FILTER (step > 1 AND carried.id IS NULL) AS gained,
    count(*) FILTER (step IS NULL) AS lost
FROM numbered FULL JOIN carried USING (id, period, product_group) GROUP BY ALL""",
)

# The exact counts that `approx_trailing_holders` estimates.
TRAILING_HOLDERS = build_query(
    HELD_GROUPS,
    """
SELECT product_group, strftime(ends.month, '%Y%m') AS snapshot,
    count(DISTINCT held.month) AS snapshots, count(DISTINCT id) AS holders
FROM (SELECT DISTINCT product_group, month FROM held_groups) ends JOIN held_groups held USING (product_group)
WHERE date_diff('month', held.month, ends.month) BETWEEN 0 AND 11 GROUP BY ALL""",
)

BILLING_RESTATEMENTS = build_query(
    LEDGER,
    f"""
delayed AS (
    SELECT *, date_diff('month', {PERIOD_MONTH}, month)::INTEGER AS delay,
        min(delay) OVER (PARTITION BY source_table, period, id) AS first_delay
    FROM (
        SELECT 'invoices' AS source_table, id, period, month, billed AS money FROM kept_invoices
        UNION ALL SELECT 'payments', id, period, month, paid FROM kept_payments
    )
)""",
    """
SELECT source_table, period, delay, count(*) AS lines, coalesce(sum(money), 0)::DECIMAL(28, 2) AS amount,
    (sum(amount) OVER (PARTITION BY source_table, period ORDER BY delay))::DECIMAL(28, 2) AS amount_so_far,
    count(DISTINCT id) FILTER (delay = first_delay) AS new_members
FROM delayed GROUP BY source_table, period, delay""",
)

ARREARS_ROLL_FORWARD = build_query(
    LEDGER,
    """
steps AS (
    SELECT id, period, coalesce(billed, 0) AS billed, coalesce(paid, 0) AS paid, overdue AS reported,
        row_number() OVER (PARTITION BY id ORDER BY period) AS step
    FROM period_totals
),
rolled AS (
    SELECT *, greatest(reported, 0) AS opening, greatest(opening + billed - paid, 0) AS closing
    FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, r.closing, greatest(r.closing + s.billed - s.paid, 0)
    FROM rolled r JOIN steps s ON s.id = r.id AND s.step = r.step + 1
)""",
    """
SELECT id, period, COLUMNS(* EXCLUDE (id, period, step))::DECIMAL(28, 2), (reported - opening)::DECIMAL(28, 2) AS gap
FROM rolled""",
)

TICKET_VOLUMES = build_query(
    MONTHLY_RUNS,
    CONTACTS,
    """
SELECT strftime(registered_at, '%Y%m') AS period, ticket_group, count(*) AS tickets, count(DISTINCT id) AS members
FROM grouped_tickets GROUP BY ALL""",
)
