"""DuckDB reference SQL for `challengers`: refined thresholds and the outcomes used to check the learned models."""

from rekindle.queries.monitoring_sql import OUTCOME_TABLES
from rekindle.queries.shared_sql import MODELS, band, build_query

TRAINING_OUTCOMES = build_query(OUTCOME_TABLES, "SELECT * FROM outcomes")

NATURAL_BAND_CUTS = build_query(
    MODELS,
    f"""
passes(pass, cut_low, cut_high, settled) AS (
    SELECT 0, cut_low, cut_high, false FROM band_cuts WHERE model_version = 'v1'
    UNION ALL
    SELECT pass + 1, (low + medium) / 2 AS next_low, (medium + high) / 2 AS next_high,
        abs(next_low - cut_low) <= 1e-9 AND abs(next_high - cut_high) <= 1e-9
    FROM (
        SELECT pass, cut_low, cut_high, avg(score) FILTER ({band("score")} = 'Low') AS low,
            avg(score) FILTER ({band("score")} = 'Medium') AS medium,
            avg(score) FILTER ({band("score")} = 'High') AS high
        FROM passes JOIN june ON pass < 20 AND NOT settled GROUP BY ALL
    ) WHERE low + medium + high IS NOT NULL
),
last_pass AS (SELECT * FROM passes ORDER BY pass DESC LIMIT 1)""",
    f"""
SELECT name AS band, count(score) AS members, avg(score) AS mean_score, cut_low, cut_high
FROM (SELECT *, unnest(['Low', 'Medium', 'High']) AS name FROM last_pass)
LEFT JOIN june ON name = {band("score")} GROUP BY name, cut_low, cut_high""",
)
