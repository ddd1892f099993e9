"""DuckDB SQL equivalents of the queries in `jobs`."""

from rekindle.queries.fitting_sql import BAND_PROFILE_TABLES
from rekindle.queries.shared_sql import (
    DIMENSIONS,
    FEATURES,
    POPULATION_SEMI_JOIN,
    LOAD_MONTH,
    MODELS,
    SCORING,
    SEPTEMBER_RUN,
    STATUSES,
    runs_cte,
    build_query,
    versions,
)

RAW_TABLE_ROWS = {
    "population": "population",
    "product_counts": f"newest_counts {POPULATION_SEMI_JOIN}",
    "product_history": "product_history",
    "profile": (
        f"resolved JOIN member_profiles ON {LOAD_MONTH} = newest {POPULATION_SEMI_JOIN} WHERE source_group = 'profiles'"
    ),
    "demographics": (
        f"resolved JOIN finance_pairs ON month = newest {POPULATION_SEMI_JOIN} WHERE source_group = 'demographics'"
    ),
    "billing": "billing_history",
    "reactivations": f"reactivation_months {POPULATION_SEMI_JOIN}",
    "plans": f"plans {POPULATION_SEMI_JOIN}",
    "tickets": f"tickets {POPULATION_SEMI_JOIN}",
    "inactivity": f"inactivity {POPULATION_SEMI_JOIN}",
    "clv": "sheet_rows WHERE sheet = 'clv'",
}

RAW_TABLE_SIZES = build_query(
    SEPTEMBER_RUN,
    FEATURES,
    " UNION ALL ".join(
        f"SELECT '{name}' AS raw_table, count(*) AS row_count, count(DISTINCT id) AS members FROM {from_clause}"
        for name, from_clause in RAW_TABLE_ROWS.items()
    ),
)

FEATURE_TABLE = build_query(SEPTEMBER_RUN, FEATURES, "SELECT * FROM features")

TRAINING_SCORES = build_query(
    MODELS,
    f"SELECT period, id, {DIMENSIONS}, score, band, priority_score, priority FROM june",
)

BAND_PROFILE = build_query(BAND_PROFILE_TABLES, "SELECT * FROM profile")

MODEL_PARAMETERS = build_query(
    MODELS,
    """
SELECT model_version, parameter, trained_period, lo, hi FROM versions JOIN (
    SELECT model_version, feature AS parameter, lo, hi FROM bounds WHERE kind <> 'none'
    UNION ALL SELECT model_version, 'band_cuts', cut_low, cut_high FROM band_cuts
    UNION ALL SELECT model_version, 'priority_cuts', t1, t2 FROM priority_cuts
) USING (model_version)""",
)

MONTHLY_SCORES = build_query(
    MODELS,
    f"SELECT period, id, {DIMENSIONS}, score, band, model_version, is_new FROM september",
)

PRIORITY_WORKLIST = build_query(
    MODELS,
    """
SELECT id, product_count, paid_ratio, balance, capitalized_value, priority_score, priority,
    row_number() OVER (ORDER BY priority, round(priority_score, 9) DESC, id) AS position
FROM september JOIN features USING (period, id) WHERE band = 'High'""",
)

MERGED_MASTER = build_query(
    MODELS,
    f"""
SELECT period, id, {DIMENSIONS}, score, band, model_version FROM scores
WHERE period >= '202607' AND model_version = if(period = '202609', 'v2', 'v1')
QUALIFY period = min(period) OVER (PARTITION BY id)""",
)

# September was merged when the master table contained only August; August was re-merged after the July backfill.
BACKFILLED_MASTER = build_query(
    STATUSES,
    "members AS (SELECT strftime(month, '%Y%m') AS period, id FROM inactive)",
    """
SELECT * FROM members WHERE period = '202607'
    OR period = '202608' AND id NOT IN (SELECT id FROM members WHERE period = '202607')
    OR period = '202609' AND id NOT IN (SELECT id FROM members WHERE period = '202608')""",
)

DELIVERED_ROWS = build_query(
    MODELS,
    """
SELECT 'new_members' AS delivery, id, score, band, model_version, NULL AS priority_score, NULL AS priority
FROM september WHERE is_new
UNION ALL SELECT 'priorities', id, NULL, NULL, NULL, priority_score, priority FROM september WHERE band = 'High'""",
)

OUTPUT_SIZES = build_query(
    MODELS,
    """
SELECT period, output, count(*) FILTER (
        CASE output WHEN 'priorities' THEN band = 'High' WHEN 'new_members' THEN is_new WHEN 'master' THEN is_new
            ELSE true END
    ) AS row_count, row_count AS members
FROM (
    SELECT *, unnest(['features', 'scores', 'new_members', 'master', 'priorities']) AS output
    FROM (SELECT *, true AS is_new FROM august UNION ALL SELECT * FROM september)
) GROUP BY period, output""",
)

STREAMED_SCORES = build_query(
    MODELS,
    """
SELECT period, id, score, band, priority_score, priority, model_version FROM scores
WHERE model_version = 'v1' AND period IN ('202608', '202609')""",
)

RETRAINED_SCORES = build_query(
    runs_cte("2026-06-15", "2026-08-15"),
    versions("'v3', '202608', [30, 25, 20, 15, 10]"),
    SCORING,
    f"""
SELECT model_version, period, id, {DIMENSIONS}, score, band, priority_score, priority
FROM scores JOIN versions USING (model_version) WHERE period = trained_period""",
)


def _priorities_sql(day: str) -> str:
    """Build a standalone subquery for one run's priorities, because runs are keyed by period and two runs share one."""
    select_sql = f"SELECT DATE '{day}' AS day, id, priority FROM scores WHERE model_version = 'v1' AND period > '202606'"
    return (
        f"({build_query(runs_cte('2026-06-15', day), versions(), SCORING, select_sql)})"
    )


LIST_CHANGES = build_query(
    f"members AS MATERIALIZED ({' UNION ALL '.join(map(_priorities_sql, ('2026-08-15', '2026-09-01', '2026-09-15')))})",
    """
days AS (SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM (SELECT DISTINCT day FROM members)),
earlier AS (SELECT next_day AS day, id, priority FROM members JOIN days USING (day) WHERE next_day IS NOT NULL)""",
    """
SELECT day AS run_date, id,
    CASE WHEN earlier.priority IS NULL THEN 'add' WHEN members.priority IS NULL THEN 'drop' ELSE 'move' END AS action,
    earlier.priority AS old_priority, members.priority AS new_priority, members.id IS NOT NULL AS in_population
FROM earlier FULL JOIN members USING (day, id) WHERE earlier.priority IS DISTINCT FROM members.priority""",
)
