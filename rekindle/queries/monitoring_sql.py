"""DuckDB SQL equivalents of the queries in `monitoring`."""

from rekindle.queries.shared_sql import MODELS, band, build_query

SCORE_HISTORY = build_query(
    MODELS,
    "history AS (SELECT *, strptime(period, '%Y%m') AS month FROM scores WHERE model_version = 'v1')",
    """
SELECT a.period, a.id, a.score, a.band, b.score AS previous_score, b.band AS previous_band
FROM history a LEFT JOIN history b ON a.id = b.id AND b.month = a.month - INTERVAL 1 MONTH""",
)

MISSED_FIRST_SCORES = build_query(
    MODELS,
    """
SELECT id, entered_period, period AS scored_period, score, band
FROM (SELECT *, min(period) OVER (PARTITION BY id) AS entered_period FROM scores WHERE model_version = 'v1')
WHERE score IS NOT NULL QUALIFY period = min(period) OVER (PARTITION BY id) AND period > entered_period""",
)

SCORE_CHANGES = build_query(
    MODELS,
    """
SELECT id, s.score - a.score AS change, 22 * (s.d1_severity - a.d1_severity) AS d1_severity,
    22 * (s.d2_engagement - a.d2_engagement) AS d2_engagement, 22 * (s.d3_recency - a.d3_recency) AS d3_recency,
    22 * (s.d4_bond - a.d4_bond) AS d4_bond, 12 * (s.d5_external - a.d5_external) AS d5_external
FROM august a JOIN september s USING (id) WHERE change IS NOT NULL""",
)

BAND_MIGRATION = build_query(
    MODELS,
    """
SELECT if(a.id IS NULL, 'Absent', coalesce(a.band, 'Unscored')) AS from_state,
    if(s.id IS NULL, 'Absent', coalesce(s.band, 'Unscored')) AS to_state,
    count(*) AS members, avg(a.score) AS mean_from, avg(s.score) AS mean_to
FROM august a FULL JOIN september s ON a.id = s.id GROUP BY ALL""",
)

VERSION_COMPARISON = build_query(
    MODELS,
    """
SELECT a.tier AS tier_v1, b.tier AS tier_v2, count(*) AS members, avg(a.score) AS mean_v1, avg(b.score) AS mean_v2
FROM september a JOIN scores b USING (period, id) WHERE b.model_version = 'v2' GROUP BY ALL""",
)

FEATURE_DRIFT = build_query(
    MODELS,
    """
compared AS (
    SELECT feature, kind, period = '202606' AS training, value, lo, hi,
        count(value) FILTER (training) OVER so_far / nullif(count(value) FILTER (training) OVER whole, 0)
        - count(value) FILTER (NOT training) OVER so_far / nullif(count(value) FILTER (NOT training) OVER whole, 0)
        AS gap
    FROM feature_values JOIN bounds USING (feature, kind)
    WHERE model_version = 'v1' AND period IN ('202606', '202609') AND kind NOT IN ('none', 'ordinal')
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY round(value, 6))
)""",
    """
SELECT feature, avg((value IS NULL)::INTEGER) FILTER (training) AS null_share_training,
    avg((value IS NULL)::INTEGER) FILTER (NOT training) AS null_share_current,
    count(*) FILTER (NOT training AND lo - value > 1e-6 AND (kind <> 'zero_inflated' OR value > 0)) AS below_lo,
    count(*) FILTER (NOT training AND value - hi > 1e-6) AS above_hi, max(abs(gap)) AS max_gap
FROM compared GROUP BY feature""",
)

SCORE_CONTRIBUTIONS = build_query(
    MODELS,
    """
shares AS (
    SELECT id, feature, dimension, scaled_value,
        if(dimension = 'd5_external', 12, 22) / count(*) OVER (PARTITION BY id, dimension) AS max_points
    FROM scaled JOIN september USING (model_version, period, id) WHERE score IS NOT NULL AND scaled_value IS NOT NULL
)""",
    "SELECT id, feature, dimension, scaled_value * max_points AS points, max_points FROM shares",
)

WEIGHT_SENSITIVITY = build_query(
    MODELS,
    """
rescored AS (
    SELECT * FROM (
        SELECT model_version, band, 20 * (d1_severity + d2_engagement + d3_recency + d4_bond + d5_external) AS equal,
            (score - 22 * d1_severity) / 0.78 AS without_d1, (score - 22 * d2_engagement) / 0.78 AS without_d2,
            (score - 22 * d3_recency) / 0.78 AS without_d3, (score - 22 * d4_bond) / 0.78 AS without_d4,
            (score - 12 * d5_external) / 0.88 AS without_d5
        FROM september WHERE score IS NOT NULL
    ) UNPIVOT (new_score FOR scenario IN (COLUMNS(* EXCLUDE (model_version, band))))
)""",
    f"""
SELECT scenario, band, {band("new_score")} AS new_band, count(*) AS members, avg(new_score) AS mean_score
FROM rescored JOIN band_cuts USING (model_version) GROUP BY ALL""",
)

FEATURE_CORRELATIONS = build_query(
    MODELS,
    "training AS (SELECT id, feature, scaled_value FROM scaled WHERE model_version = 'v1' AND period = '202606')",
    """
SELECT feature_a, feature_b, count(x) AS n,
    if(least(max(x) - min(x), max(y) - min(y)) >= 1e-9, corr(x, y), NULL) AS correlation
FROM (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
        a.scaled_value + 0 * b.scaled_value AS x, b.scaled_value + 0 * a.scaled_value AS y
    FROM training a JOIN training b ON a.id = b.id AND a.feature < b.feature
) GROUP BY ALL""",
)

OUTCOME_TABLES = f"""{MODELS},
outcomes AS (
    SELECT *,
        (id IN (SELECT id FROM active WHERE month BETWEEN DATE '2026-07-01' AND DATE '2026-09-01'))::INTEGER AS back
    FROM june
)"""

RETURNS_BY_TIER = build_query(
    OUTCOME_TABLES,
    """
SELECT tier, count(*) AS members, sum(back)::BIGINT AS returned, avg(back) AS return_rate,
    return_rate / (SELECT nullif(avg(back), 0) FROM outcomes) AS lift
FROM outcomes GROUP BY tier""",
)

CONTACT_GAINS = build_query(
    OUTCOME_TABLES,
    """
ranked AS (
    SELECT score, back, (row_number() OVER (ORDER BY round(score, 9) DESC, id) - 1) * 10 // count(*) OVER () AS tenth
    FROM outcomes WHERE score IS NOT NULL
)""",
    """
SELECT step::INTEGER AS step, min(score) AS lowest_score, count(*) AS contacted, sum(back)::BIGINT AS reached,
    reached / (SELECT nullif(sum(back), 0) FROM ranked) AS share_reached
FROM generate_series(1, 10) AS steps(step) JOIN ranked ON tenth < step GROUP BY step""",
)

FEATURE_CONCORDANCES = build_query(
    OUTCOME_TABLES,
    """
valued AS (
    SELECT feature, round(scaled_value, 9) AS value, back FROM scaled JOIN outcomes USING (model_version, period, id)
),
pairs AS (
    SELECT feature, avg((1 + sign(a.value - b.value)) / 2) AS concordance
    FROM valued a JOIN valued b USING (feature) WHERE a.back = 1 AND b.back = 0 GROUP BY feature
)""",
    """
SELECT feature, count(value) AS members, count(value) FILTER (back = 1) AS returned, concordance
FROM valued LEFT JOIN pairs USING (feature) GROUP BY feature, concordance""",
)
