"""DuckDB reference SQL for the queries in `fitting`."""

from rekindle.operators.features import FEATURE_TYPES
from rekindle.queries.shared_sql import (
    DIMENSIONS,
    FINANCES,
    MODELS,
    VALID_PERIOD,
    build_query,
)

_SCORED_FEATURES = [
    name for name in FEATURE_TYPES if name not in ("avg_billed", "avg_overdue")
]

SCALER_BOUNDS = build_query(
    MODELS,
    "SELECT feature, kind, n, lo, hi FROM bounds WHERE model_version = 'v1' AND kind <> 'none'",
)

_SORTED_VALUES = "coalesce(list(value ORDER BY value) FILTER (value IS NOT NULL), []) AS sorted_values"

# Sorted values used to check the rank error of `approx_scaler_bounds`.
SORTED_FITTED_VALUES = build_query(
    MODELS,
    f"""
SELECT feature, {_SORTED_VALUES} FROM fitted_values
WHERE model_version = 'v1' AND kind NOT IN ('none', 'ordinal') GROUP BY feature""",
)

SCALED_FEATURES = build_query(
    MODELS,
    f"""
SELECT id, {", ".join(f"max(scaled_value) FILTER (feature = '{name}') AS {name}" for name in _SCORED_FEATURES)}
FROM scaled WHERE model_version = 'v1' AND period = '202609' GROUP BY id""",
)

ENGAGEMENT_SCORES = build_query(
    MODELS, f"SELECT id, {DIMENSIONS}, score FROM september"
)

BAND_CUTS = build_query(
    MODELS,
    """
SELECT band, count(id) AS members, mean_score, sd_score, cut_low, cut_high
FROM (SELECT *, unnest(['Low', 'Medium', 'High']) AS band FROM band_cuts WHERE model_version = 'v1')
LEFT JOIN june USING (band) GROUP BY ALL""",
)

PRIORITY_CUTS = build_query(
    MODELS,
    """
SELECT priority, count(id) AS members, t1, t2
FROM (SELECT *, unnest([1, 2, 3]) AS priority FROM priority_cuts WHERE model_version = 'v1')
LEFT JOIN june USING (priority) GROUP BY ALL""",
)

SCORE_HISTOGRAM = build_query(
    MODELS,
    """
bins AS (
    SELECT bin::INTEGER AS bin, total,
        lo + (bin - 1) * (hi - lo) / 40 AS lower_edge, lo + bin * (hi - lo) / 40 AS upper_edge
    FROM (
        SELECT if(min(score) = max(score), 0.5, 0) AS margin, min(score) - margin AS lo, max(score) + margin AS hi,
            count(*) AS total, unnest(generate_series(1, 40)) AS bin
        FROM june
    )
)""",
    """
SELECT bin, lower_edge, upper_edge, count(score) AS members, cut_low, cut_high, total
FROM bins JOIN band_cuts ON model_version = 'v1'
LEFT JOIN june ON score >= lower_edge - 1e-9 AND (score < upper_edge - 1e-9 OR bin = 40) GROUP BY ALL""",
)

BAND_PROFILE_TABLES = f"""{MODELS},
profiled AS (
    SELECT band, features.* EXCLUDE (period, id), {DIMENSIONS}, score FROM june JOIN features USING (period, id)
),
profiled_values AS (
    SELECT * FROM (SELECT band, COLUMNS(* EXCLUDE (band, clv_band))::DOUBLE FROM profiled)
    UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (band))))
),
modes AS (
    SELECT variable, band, round(value, 6) AS mode FROM profiled_values WHERE value IS NOT NULL AND band IS NOT NULL
    GROUP BY variable, band, mode
    QUALIFY row_number() OVER (PARTITION BY variable, band ORDER BY count(*) DESC, mode) = 1
),
use_mode AS (
    SELECT variable FROM profiled_values GROUP BY variable HAVING count(DISTINCT round(value, 6)) <= 2
    UNION SELECT variable FROM modes GROUP BY variable HAVING count(DISTINCT mode) > 1
),
profile AS (
    SELECT variable, band, count(value) AS n, median(value) AS median, avg(value) AS mean,
        count(*) FILTER (value <> 0) / count(*) AS nonzero_share, mode, NULL::VARCHAR AS mode_text, CASE
            WHEN variable = 'months_inactive' THEN median
            WHEN variable IN ('avg_overdue', 'arrears_ratio') THEN mean
            WHEN variable IN (SELECT variable FROM use_mode) THEN mode ELSE mean
        END AS representative
    FROM profiled_values LEFT JOIN modes USING (variable, band) WHERE band IS NOT NULL GROUP BY variable, band, mode
    UNION ALL
    SELECT 'clv_band', band, sum(size)::BIGINT, NULL, NULL, NULL, NULL,
        first(clv_band ORDER BY size DESC, clv_band), NULL
    FROM (SELECT band, clv_band, count(clv_band) AS size FROM profiled WHERE band IS NOT NULL GROUP BY ALL)
    GROUP BY band
)"""

# Sorted values used to check the rank error of `approx_band_medians`.
SORTED_BAND_VALUES = build_query(
    BAND_PROFILE_TABLES,
    f"SELECT variable, band, {_SORTED_VALUES} FROM profiled_values WHERE band IS NOT NULL GROUP BY ALL",
)

_PIVOT_COLUMNS = ", ".join(
    f"max({'mode_text' if name == 'clv_band' else 'representative'}) FILTER (variable = '{name}') AS {name}"
    for name in [*FEATURE_TYPES, *DIMENSIONS.split(", "), "score"]
)

WIDE_BAND_PROFILE = build_query(
    BAND_PROFILE_TABLES,
    f"""
SELECT band, members, {_PIVOT_COLUMNS}
FROM (SELECT unnest(['Low', 'Medium', 'High']) AS band)
LEFT JOIN (SELECT band, count(*) AS members FROM june GROUP BY band) USING (band)
LEFT JOIN profile USING (band) GROUP BY band, members""",
)


def _clip_sql(column: str, lo: str, hi: str) -> str:
    return f"CASE WHEN {column} < {lo} THEN {lo} WHEN {column} > {hi} THEN {hi} ELSE {column} END"


def _winsorize_sql(column: str) -> str:
    lo, hi = (
        f"quantile_cont({column}, {quantile}) OVER (PARTITION BY month)"
        for quantile in (0.05, 0.95)
    )
    return f"{_clip_sql(column, lo, hi)} AS {column}"


WINSORIZED_FINANCES = build_query(
    FINANCES,
    f"""
SELECT row_no, strftime(month, '%Y%m') AS snapshot, {_winsorize_sql("income")}, {_winsorize_sql("balance")}
FROM finance_rows""",
)


def _scale_sql(column: str, fit_table: str, transform: str) -> str:
    lo, hi = (
        f"(SELECT quantile_cont({column}, {quantile}) FROM {fit_table})"
        for quantile in (0.05, 0.95)
    )
    value, lower, upper = (
        transform.format(expr) for expr in (_clip_sql(column, lo, hi), lo, hi)
    )
    scaled = f"({value} - {lower}) / ({upper} - {lower})"
    return f"CASE WHEN {column} IS NULL THEN NULL WHEN {lo} = {hi} THEN 0 ELSE {scaled} END"


FROZEN_SCALED_FINANCES = build_query(
    FINANCES,
    "may AS (SELECT * FROM finance_rows WHERE month = DATE '2026-05-01')",
    f"""
SELECT row_no, {_scale_sql("instalments_paid", "may", "({})")} AS instalments_scaled,
    {_scale_sql("income", "may", "ln(1 + {})")} AS income_scaled,
    {_scale_sql("balance", "may", "ln(1 + {})")} AS balance_scaled
FROM finance_rows""",
)

SCALED_ARREARS = build_query(
    f"""
arrears AS (
    SELECT id, period, sum(overdue)::DOUBLE AS overdue
    FROM invoices WHERE id IS NOT NULL AND {VALID_PERIOD} GROUP BY ALL
),
positive AS (SELECT * FROM arrears WHERE overdue > 0)""",
    f"SELECT *, if(overdue > 0, 0.9 - 0.9 * {_scale_sql('overdue', 'positive', 'ln(1 + {})')}, 1) AS scaled FROM arrears",
)
