"""Shared DuckDB common table expressions (CTEs) used to build the queries in the `*_sql` modules.

These are reference implementations in straightforward SQL, using window functions, full joins and built-in
quantiles. They share only the ticket categories with the Spark code, so a bug would have to appear in both
implementations to pass the tests. Months are represented as first-of-month dates throughout.
"""

from rekindle.rules import DEFAULT_RULES


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def runs_cte(*run_dates: str) -> str:
    dates = ", ".join(f"(DATE '{run_date}')" for run_date in run_dates)
    return f"""
runs AS (
    SELECT run_date, date_trunc('month', run_date)::DATE AS run_month, strftime(run_date, '%Y%m') AS run_period
    FROM (VALUES {dates}) AS dates(run_date)
)"""


JUNE_RUN = runs_cte("2026-06-15")
SEPTEMBER_RUN = runs_cte("2026-09-15")
MONTHLY_RUNS = runs_cte("2026-06-15", "2026-07-15", "2026-08-15", "2026-09-15")

LOAD_MONTH = "date_trunc('month', load_date)::DATE"
VALID_PERIOD = "regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])')"
PERIOD_MONTH = "try_strptime(period, '%Y%m')::DATE"
_WHITE_SPACE = r"[\s\v\x{85}\p{Z}]"

STATUSES = f"""
statuses AS (
    SELECT DISTINCT s.id, {LOAD_MONTH} AS month, l.status
    FROM member_status s JOIN lookups l USING (status_key)
    WHERE s.is_current = 1 AND s.source = 'core' AND l.kind = 'status' AND l.status_type = 1 AND l.source = 'core'
),
inactive AS (SELECT id, month FROM statuses WHERE status = 'Inactive'),
active AS (SELECT id, month FROM statuses WHERE status = 'Active')"""

POPULATION = f"""{STATUSES},
population AS (
    SELECT runs.*, id, month FROM runs JOIN inactive ON month = date_trunc('month', run_date - 1)
)"""

MEMBER_COUNTS = f"""
gated_rows AS (
    SELECT 'holdings' AS source_table, 'holdings' AS source_group, id, load_date FROM holdings WHERE held = 1
    UNION ALL SELECT 'member_profiles', 'profiles', id, load_date FROM member_profiles
    UNION ALL SELECT 'demographics', 'demographics', id, load_date FROM demographics
    UNION ALL SELECT 'invoices', 'billing', id, load_date FROM invoices
    UNION ALL SELECT 'payments', 'billing', id, load_date FROM payments
),
head_counts AS (
    SELECT source_table, source_group, {LOAD_MONTH} AS month, count(*) AS row_count, count(DISTINCT id) AS members
    FROM gated_rows WHERE id IS NOT NULL GROUP BY ALL
),
census AS (
    SELECT c.*, coalesce(p.members, 0) AS previous_members, 10 * c.members >= 9 * previous_members AS complete
    FROM head_counts c
    LEFT JOIN head_counts p ON p.source_table = c.source_table AND p.month = c.month - INTERVAL 1 MONTH
)"""

RESOLVED = f"""{MEMBER_COUNTS},
passing AS (
    SELECT source_group, month FROM census WHERE complete
    GROUP BY source_group, month HAVING count(*) = if(source_group = 'billing', 2, 1)
),
resolved AS (
    SELECT run_date, run_month, run_period, source_group, max(month) AS newest
    FROM runs JOIN passing ON date_diff('month', month, run_month) BETWEEN 1 AND 3 GROUP BY ALL
)"""

CLEAN_SHEETS = r"""
id_parts AS (
    SELECT *, unnest(regexp_extract(
        trim(id, ' ' || chr(9) || chr(10) || chr(13)),
        '^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$', ['sign', 'whole', 'fraction', 'exponent']
    ))
    FROM sheet_rows
),
id_digits AS (
    SELECT *, whole || fraction AS digits,
        length(whole) + try_cast(coalesce(nullif(exponent, ''), '0') AS INTEGER) AS point
    FROM id_parts
),
clean_sheets AS (
    SELECT row_no, sheet, id AS raw_id, clv_range, reactivated_on, CASE
        WHEN digits = '' THEN NULL
        WHEN trim(digits, '0') = '' THEN '0'
        WHEN point NOT BETWEEN 1 AND length(digits) + 19 THEN NULL
        WHEN trim(substr(digits, point + 1), '0') = ''
        THEN try_cast(sign || rpad(digits, point::INTEGER, '0') AS BIGINT)::VARCHAR
    END AS id
    FROM id_digits
)"""

CLV_BAND = f"regexp_replace(string_split(clv_range, '.')[2], '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"

CLV_LABELS = f"""
clv_labels AS (
    SELECT id, {CLV_BAND} AS clv_band
    FROM clean_sheets WHERE sheet = 'clv' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
)"""

REACTIVATIONS = """
reactivation_months AS (
    SELECT DISTINCT run_period, run_month, id, date_trunc('month', reactivated_on)::DATE AS month
    FROM runs JOIN clean_sheets ON reactivated_on < run_month
    WHERE sheet = 'reactivations' AND id IS NOT NULL
),
reactivations AS (
    SELECT run_period, id, count(*) AS reactivation_count, strftime(max(month), '%Y%m') AS last_period,
        min(date_diff('month', month, run_month))::INTEGER AS months_since_reactivation
    FROM reactivation_months GROUP BY ALL
)"""

HELD_GROUPS = f"""
held_groups AS (
    SELECT id, period, {LOAD_MONTH} AS month, product_group
    FROM holdings JOIN lookups USING (product_key)
    WHERE held = 1 AND id IS NOT NULL AND kind = 'product' AND product_group IS NOT NULL
),
product_counts AS (
    SELECT month, period, id, count(DISTINCT product_group) AS product_count
    FROM held_groups WHERE {VALID_PERIOD} GROUP BY ALL
)"""

_VALID_LINE_CONDITION = f"id IS NOT NULL AND {VALID_PERIOD} AND concept IN (SELECT concept FROM lookups WHERE kind = 'concept')"

LEDGER = f"""
kept_invoices AS (SELECT *, {LOAD_MONTH} AS month FROM invoices WHERE {_VALID_LINE_CONDITION}),
kept_payments AS (SELECT *, {LOAD_MONTH} AS month FROM payments WHERE {_VALID_LINE_CONDITION}),
snapshot_totals AS (
    SELECT * FROM (
        SELECT month, period, id, sum(overdue) AS overdue, sum(billed) AS billed FROM kept_invoices GROUP BY ALL
    )
    FULL JOIN (
        SELECT month, period, id, sum(overdue_paid) AS overdue_paid, sum(paid) AS paid FROM kept_payments GROUP BY ALL
    ) USING (month, period, id)
),
period_totals AS (
    SELECT * FROM (SELECT period, id, sum(overdue) AS overdue, sum(billed) AS billed FROM kept_invoices GROUP BY ALL)
    FULL JOIN (SELECT period, id, sum(paid) AS paid FROM kept_payments GROUP BY ALL) USING (period, id)
)"""

PLANS = f"""
plans AS (
    SELECT run_period, id, sum(capitalized)::DOUBLE AS capitalized_value,
        max(date_diff('month', run_month, maturity_date)) AS months_to_maturity,
        (months_to_maturity BETWEEN 0 AND 90)::INTEGER AS maturity_near
    FROM runs JOIN member_plans ON {LOAD_MONTH} = run_month - INTERVAL 2 MONTH
    WHERE id IS NOT NULL GROUP BY run_period, id
)"""

_TICKET_GROUPS = {
    "request": DEFAULT_RULES.request_categories,
    "complaint": DEFAULT_RULES.complaint_categories,
    "external": DEFAULT_RULES.external_categories,
}
_CATEGORY_ROWS = ", ".join(
    f"('{name}', '{group}')"
    for group, names in _TICKET_GROUPS.items()
    for name in names
)

CONTACTS = f"""
grouped_tickets AS (
    SELECT id, registered_at, coalesce(listed_group, 'other') AS ticket_group
    FROM contacts LEFT JOIN (VALUES {_CATEGORY_ROWS}) AS listed(category, listed_group) USING (category)
    WHERE kind = 'ticket' AND registered_at IS NOT NULL AND category <> '{DEFAULT_RULES.not_applicable_category}'
),
tickets AS (
    SELECT run_period, id, count(*) AS ticket_count
    FROM runs JOIN grouped_tickets ON registered_at BETWEEN run_date - INTERVAL 1 YEAR AND run_date::TIMESTAMP
    WHERE id IS NOT NULL AND ticket_group IN ('request', 'complaint') GROUP BY ALL
),
intents AS (
    SELECT run_period, id, count(*) AS exit_intents
    FROM runs JOIN contacts ON period BETWEEN strftime(run_month - INTERVAL 13 MONTH, '%Y%m')::INTEGER
        AND strftime(run_month - INTERVAL 1 MONTH, '%Y%m')::INTEGER
    WHERE id IS NOT NULL AND kind = 'exit_intent' GROUP BY ALL
)"""

INACTIVITY = """
inactivity AS (
    SELECT run_period, id, date_sub('month', status_changed_at::DATE, run_date) AS months_inactive
    FROM runs JOIN member_records ON created_at IS NULL OR created_at <= run_date::TIMESTAMP
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_period, id ORDER BY created_at DESC NULLS FIRST, row_no) = 1
)"""


def finite_columns_sql(*columns: str) -> str:
    """Return a star expression that replaces NaN and infinite values in `columns` with null."""
    return f"* REPLACE ({', '.join(f'if(isfinite({name}), {name}, NULL) AS {name}' for name in columns)})"


def _alert_flag_sql(column: str) -> str:
    normalized = f"regexp_replace(lower({column}), '^{_WHITE_SPACE}+', '')"
    return (
        f"coalesce(starts_with({normalized}, 'con alerta'), false)::INTEGER AS {column}"
    )


PROFILES = f"""
profiles AS (
    SELECT {LOAD_MONTH} AS month, id,
        len([flag FOR flag IN [flag_bank, flag_health, flag_insurance, flag_other] IF flag IN ('Si', 'SI', 'si', '1')])
            ::INTEGER AS company_count,
        protection_value, coalesce(branch_visits, 0) AS branch_visits,
        events_education::DOUBLE + events_leisure + events_foundation AS total_events,
        {_alert_flag_sql("alert_payment")}, {_alert_flag_sql("alert_credit")}, {_alert_flag_sql("alert_capacity")}
    FROM (SELECT {finite_columns_sql("protection_value", "branch_visits")} FROM member_profiles) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY row_no) = 1
)"""

FINANCES = f"""
finance_rows AS (SELECT {finite_columns_sql("income", "instalments_paid", "balance")}, {LOAD_MONTH} AS month FROM demographics),
finance_pairs AS (
    SELECT d.*, s.row_no AS segment_row_no, tenure_years
    FROM finance_rows d
    JOIN (SELECT {finite_columns_sql("tenure_years")}, {LOAD_MONTH} AS month FROM segments) s USING (month, period, id)
),
finances AS (
    SELECT month, id, income, balance, tenure_years, CASE
        WHEN tenure_years = 0 THEN 0
        WHEN instalments_paid / (tenure_years * 12) > 1 THEN 1
        ELSE round_even(instalments_paid / (tenure_years * 12) * 1000, 0) / 1000
    END AS paid_ratio
    FROM finance_pairs QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY row_no, segment_row_no) = 1
)"""

PROTECTION = """
run_profiles AS (
    SELECT run_period, p.* FROM resolved JOIN profiles p ON month = newest WHERE source_group = 'profiles'
),
run_finances AS (
    SELECT run_period, f.* FROM resolved JOIN finances f ON month = newest WHERE source_group = 'demographics'
),
protection AS (
    SELECT run_period, id, round_even(protection_value / nullif(income, 0) * 1000, 0) / 1000 AS rounded,
        if(rounded >= 0, abs(rounded), NULL) AS protection_ratio
    FROM run_profiles LEFT JOIN run_finances USING (run_period, id)
)"""


def _history_cte(
    name: str, source_cte: str, source_group: str, months: int, member_join: str
) -> str:
    return f"""
{name} AS (
    SELECT run_period, {source_cte}.*, coalesce(
        max({PERIOD_MONTH}) FILTER (period < run_period) OVER (PARTITION BY run_period), run_month - INTERVAL 1 MONTH
    )::DATE AS anchor
    FROM resolved JOIN {source_cte} ON date_diff('month', month, newest) BETWEEN 0 AND {months - 1} {member_join}
    WHERE source_group = '{source_group}'
)"""


def billing_averages_cte(member_join: str = "") -> str:
    """Build the CTEs for per-member billing averages, optionally filtered by the `member_join` clause."""
    return f"""{_history_cte("billing_history", "snapshot_totals", "billing", 6, member_join)},
averages AS (
    SELECT run_period, id, coalesce(sum(billed), 0)::DOUBLE / 6 AS avg_billed,
        if(sum(paid) < 0, 0, least(coalesce(sum(paid), 0)::DOUBLE / 6, avg_billed)) AS avg_paid,
        coalesce(avg(overdue), 0) AS avg_overdue,
        if(avg_overdue + avg_billed > 1e-9, avg_overdue / (avg_overdue + avg_billed), 0) AS arrears_ratio
    FROM billing_history WHERE date_diff('month', {PERIOD_MONTH}, anchor) BETWEEN 0 AND 5 GROUP BY run_period, id
)"""


def upgrades_cte(member_join: str = "") -> str:
    """Build the CTEs for each member's latest upgrade, optionally filtered by the `member_join` clause."""
    return f"""{_history_cte("product_history", "product_counts", "holdings", 12, member_join)},
upgrades AS (
    SELECT run_period, id, anchor, max({PERIOD_MONTH}) FILTER (rose) AS upgraded,
        coalesce(date_diff('month', upgraded, anchor), 12)::INTEGER AS months_since_upgrade
    FROM (
        SELECT *, product_count > lag(product_count) OVER (PARTITION BY run_period, id ORDER BY period, month) AS rose
        FROM product_history
    ) GROUP BY run_period, id, anchor
)"""


POPULATION_SEMI_JOIN = "SEMI JOIN population USING (run_period, id)"

FEATURES = f"""{POPULATION}, {RESOLVED}, {CLEAN_SHEETS}, {CLV_LABELS}, {REACTIVATIONS}, {HELD_GROUPS}, {LEDGER},
{PLANS}, {CONTACTS}, {INACTIVITY}, {PROFILES}, {FINANCES}, {PROTECTION},
{billing_averages_cte(POPULATION_SEMI_JOIN)}, {upgrades_cte(POPULATION_SEMI_JOIN)},
newest_counts AS (
    SELECT run_period, c.* FROM resolved JOIN product_counts c ON month = newest WHERE source_group = 'holdings'
),
features AS MATERIALIZED (
    SELECT run_period AS period, id, months_inactive, coalesce(arrears_ratio, 0) AS arrears_ratio,
        coalesce(avg_paid, 0) AS avg_paid, if(f.month IS NULL, NULL, coalesce(exit_intents, 0)) AS exit_intents,
        coalesce(product_count, 0) AS product_count, coalesce(company_count, 0) AS company_count,
        protection_ratio, total_events, capitalized_value,
        coalesce(months_since_reactivation, 12 * tenure_years) AS months_since_reactivation,
        coalesce(months_since_upgrade, 12) AS months_since_upgrade, branch_visits, ticket_count, paid_ratio,
        coalesce(reactivation_count, 0) AS reactivation_count, clv_band, balance, maturity_near,
        alert_payment, alert_credit, alert_capacity,
        coalesce(avg_billed, 0) AS avg_billed, coalesce(avg_overdue, 0) AS avg_overdue
    FROM population
    LEFT JOIN inactivity USING (run_period, id)
    LEFT JOIN averages USING (run_period, id)
    LEFT JOIN intents USING (run_period, id)
    LEFT JOIN (
        SELECT run_period, id, arg_max(product_count, period) AS product_count FROM newest_counts GROUP BY ALL
    ) USING (run_period, id)
    LEFT JOIN run_profiles USING (run_period, id)
    LEFT JOIN run_finances f USING (run_period, id)
    LEFT JOIN protection USING (run_period, id)
    LEFT JOIN plans USING (run_period, id)
    LEFT JOIN reactivations USING (run_period, id)
    LEFT JOIN upgrades USING (run_period, id)
    LEFT JOIN tickets USING (run_period, id)
    LEFT JOIN clv_labels USING (id)
)"""

DIMENSIONS = "d1_severity, d2_engagement, d3_recency, d4_bond, d5_external"


def band(score: str, low: str = "cut_low", high: str = "cut_high") -> str:
    return f"""CASE WHEN {score} BETWEEN -1e-9 AND {low} + 1e-9 THEN 'Low'
        WHEN {score} BETWEEN 0 AND {high} + 1e-9 THEN 'Medium' WHEN {score} BETWEEN 0 AND 100 + 1e-9 THEN 'High' END"""


def versions(second_version: str = "'v2', '202609', [22, 22, 22, 22, 12]") -> str:
    """Build a CTE of the current version and `second_version`, with training periods and dimension weights (%)."""
    return f"versions(model_version, trained_period, w) AS (VALUES ('v1', '202606', [22, 22, 22, 22, 12]), ({second_version}))"


# Fit each model in `versions` on its training period and apply it to the features of every run.
SCORING = f"""{FEATURES},
scorecard(feature, dimension, kind, inverted) AS (VALUES
    ('months_inactive', 'd1_severity', 'linear', true),
    ('arrears_ratio', 'd1_severity', 'linear', true),
    ('avg_paid', 'd1_severity', 'zero_inflated', false),
    ('exit_intents', 'd1_severity', 'zero_inflated', true),
    ('product_count', 'd2_engagement', 'linear', false),
    ('company_count', 'd2_engagement', 'linear', false),
    ('protection_ratio', 'd2_engagement', 'log', false),
    ('total_events', 'd2_engagement', 'log', false),
    ('capitalized_value', 'd2_engagement', 'log', false),
    ('months_since_reactivation', 'd3_recency', 'log', false),
    ('months_since_upgrade', 'd3_recency', 'linear', true),
    ('branch_visits', 'd3_recency', 'zero_inflated', false),
    ('ticket_count', 'd3_recency', 'zero_inflated', true),
    ('paid_ratio', 'd4_bond', 'linear', false),
    ('reactivation_count', 'd4_bond', 'linear', true),
    ('clv_band', 'd4_bond', 'ordinal', false),
    ('balance', 'd4_bond', 'log', false),
    ('maturity_near', 'd4_bond', 'none', false),
    ('alert_payment', 'd5_external', 'none', true),
    ('alert_credit', 'd5_external', 'none', true),
    ('alert_capacity', 'd5_external', 'none', true)
),
feature_values AS (
    SELECT * FROM (
        SELECT period, id, COLUMNS(* EXCLUDE (period, id, clv_band))::DOUBLE,
            (coalesce(list_position(['Low', 'Medium', 'High', 'Top'], clv_band), 0) - 1)::DOUBLE AS clv_band
        FROM features
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (period, id))))
    JOIN scorecard USING (feature)
),
fitted_values AS (
    SELECT model_version, feature, kind, if(kind = 'zero_inflated' AND value <= 0, NULL, value) AS value
    FROM versions JOIN feature_values ON period = trained_period
),
bounds AS (
    SELECT model_version, feature, kind, count(value) AS n,
        if(kind = 'ordinal', min(value), quantile_cont(value, 0.05)) AS lo,
        if(kind = 'ordinal', max(value), quantile_cont(value, 0.95)) AS hi
    FROM fitted_values GROUP BY model_version, feature, kind
),
scaled AS (
    SELECT model_version, period, id, feature, dimension,
        CASE WHEN value < lo THEN lo WHEN value > hi THEN hi ELSE value END AS clipped,
        CASE WHEN clipped IS NULL OR lo IS NULL THEN NULL
            WHEN hi - lo < 1e-12 THEN 0
            WHEN kind IN ('log', 'zero_inflated') THEN (ln(1 + clipped) - ln(1 + lo)) / (ln(1 + hi) - ln(1 + lo))
            ELSE (clipped - lo) / (hi - lo) END AS unit,
        CASE kind WHEN 'none' THEN value WHEN 'zero_inflated' THEN if(value > 0, 0.1 + 0.9 * unit, 0)
            ELSE unit END AS upright,
        if(inverted, 1 - upright, upright) AS scaled_value
    FROM feature_values JOIN bounds USING (feature, kind)
),
unbanded AS MATERIALIZED (
    SELECT model_version, period, id,
        avg(scaled_value) FILTER (dimension = 'd1_severity') AS d1_severity,
        avg(scaled_value) FILTER (dimension = 'd2_engagement') AS d2_engagement,
        avg(scaled_value) FILTER (dimension = 'd3_recency') AS d3_recency,
        avg(scaled_value) FILTER (dimension = 'd4_bond') AS d4_bond,
        avg(scaled_value) FILTER (dimension = 'd5_external') AS d5_external,
        w[1] * d1_severity + w[2] * d2_engagement + w[3] * d3_recency + w[4] * d4_bond + w[5] * d5_external AS score,
        avg(scaled_value) FILTER (feature IN ('product_count', 'paid_ratio', 'balance', 'capitalized_value')) AS worth
    FROM scaled JOIN versions USING (model_version) GROUP BY model_version, w, period, id
),
band_cuts AS (
    SELECT model_version, avg(score) AS mean_score, stddev_samp(score) AS sd_score,
        round_even(mean_score - sd_score / 2, 0) AS cut_low, round_even(mean_score + sd_score / 2, 0) AS cut_high
    FROM unbanded JOIN versions USING (model_version) WHERE period = trained_period GROUP BY model_version
),
banded AS (
    SELECT unbanded.*, {band("score")} AS band, if(band = 'High', worth, NULL) AS priority_score
    FROM unbanded JOIN band_cuts USING (model_version)
),
priority_cuts AS (
    SELECT model_version, quantile_cont(priority_score, 1 / 3) AS t1, quantile_cont(priority_score, 2 / 3) AS t2
    FROM banded JOIN versions USING (model_version) WHERE period = trained_period GROUP BY model_version
),
scores AS MATERIALIZED (
    SELECT banded.*, 3 - (priority_score > t1 + 1e-9)::INTEGER - (priority_score > t2 + 1e-9)::INTEGER AS priority,
        coalesce('High ' || priority, band, 'Unscored') AS tier
    FROM banded JOIN priority_cuts USING (model_version)
),
june AS (SELECT * FROM scores WHERE model_version = 'v1' AND period = '202606'),
august AS (SELECT * FROM scores WHERE model_version = 'v1' AND period = '202608'),
september AS (
    SELECT *, id NOT IN (SELECT id FROM august) AS is_new FROM scores WHERE model_version = 'v1' AND period = '202609'
)"""

MODELS = f"{MONTHLY_RUNS}, {versions()}, {SCORING}"
