"""Model monitoring: score changes, feature drift and performance against observed reactivations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rekindle.functions.calendar import period_to_index
from rekindle.operators.ordering import compute_running_totals, with_position
from rekindle.operators.quantiles import unpivot_series
from rekindle.operators.rows import union_with_source
from rekindle.scorecard.bounds import Bounds
from rekindle.scorecard.cuts import UNSCORED, tier_label
from rekindle.scorecard.definition import Feature, Scaling
from rekindle.scorecard.model import Model
from rekindle.session import checkpoint, create_local_df, run_concurrently

ABSENT = "Absent"

# Precision, in decimal places, at which feature values are compared for drift.
DRIFT_DECIMALS = 6


def with_previous_month(scores: DataFrame) -> DataFrame:
    """Add each member's `previous_score` and `previous_band` from the previous calendar month, or null if absent."""
    member_window = Window.partitionBy("id").orderBy("period")
    is_consecutive = (
        period_to_index(F.lag("period").over(member_window))
        == period_to_index("period") - 1
    )
    return scores.withColumns(
        {
            f"previous_{name}": F.when(is_consecutive, F.lag(name).over(member_window))
            for name in ("score", "band")
        }
    )


def find_late_first_scores(scores: DataFrame) -> DataFrame:
    """Return the first `score` and `band` of members who were unscored in their first run but scored later.

    These members were added to the master table without a score, so no new-member list ever includes their score.
    """
    first_score = F.min(
        F.when(F.isnotnull("score"), F.struct("period", "score", "band"))
    )
    return (
        scores.groupBy("id")
        .agg(F.min("period").alias("entered_period"), first_score.alias("first"))
        .filter("first.period > entered_period")
        .select(
            "id",
            "entered_period",
            F.col("first.period").alias("scored_period"),
            "first.score",
            "first.band",
        )
    )


def compute_band_transitions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return member counts and mean scores per state transition. A state is a band, 'Unscored' or 'Absent'."""

    def select_state(scores: DataFrame, prefix: str) -> DataFrame:
        state = F.coalesce("band", F.lit(UNSCORED))
        return scores.select(
            "id",
            state.alias(f"{prefix}_state"),
            F.col("score").alias(f"{prefix}_score"),
        )

    return (
        select_state(before_df, "from")
        .join(select_state(after_df, "to"), "id", "full")
        .fillna(ABSENT, ["from_state", "to_state"])
        .groupBy("from_state", "to_state")
        .agg(
            F.count("*").alias("members"),
            F.avg("from_score").alias("mean_from"),
            F.avg("to_score").alias("mean_to"),
        )
    )


def compare_versions(features: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return member counts and mean scores per tier combination. All models score the same rows, avoiding a join."""
    tier_cols, mean_exprs = [], []
    scored_df = features
    for model in models:
        output_cols = [
            tier_label().alias(f"tier_{model.version}"),
            F.col("score").alias(f"mean_{model.version}"),
        ]
        scored_df = model.apply(scored_df).select(
            *(f"`{name}`" for name in scored_df.columns), *output_cols
        )
        tier_cols.append(f"`tier_{model.version}`")
        mean_exprs.append(
            F.avg(f"`mean_{model.version}`").alias(f"mean_{model.version}")
        )
    return scored_df.groupBy(*tier_cols).agg(F.count("*").alias("members"), *mean_exprs)


def measure_drift(
    training_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[Feature],
    bounds: Mapping[str, Bounds],
) -> DataFrame:
    """Return null rates, counts of current values clipped by the fitted bounds, and `max_gap` per numeric feature.

    `max_gap` is the exact two-sample Kolmogorov-Smirnov statistic between the two runs. Both inputs are read twice.
    """
    names = [feature.name for feature in features]
    combined_df = union_with_source(
        {"training": training_df.select(*names), "current": current_df.select(*names)},
        "run",
    )
    unpivoted_df = unpivot_series(
        combined_df, {name: F.col(name) for name in names}, keep=["run"]
    )
    counts, cumulative_counts = run_concurrently(
        lambda: checkpoint(_compute_drift_counts(unpivoted_df, features, bounds)),
        lambda: _compute_cumulative_counts(unpivoted_df),
    )
    broadcast_counts = F.broadcast(counts)
    cdf_diff = F.abs(
        F.try_divide("in_training", "known_training")
        - F.try_divide("in_current", "known_current")
    )
    ks_stats = (
        cumulative_counts.join(broadcast_counts, "variable")
        .groupBy("variable")
        .agg(F.max(cdf_diff).alias("max_gap"))
    )
    return counts.join(ks_stats, "variable", "left").select(
        F.col("variable").alias("feature"),
        "null_share_training",
        "null_share_current",
        "below_lo",
        "above_hi",
        "max_gap",
    )


def _compute_drift_counts(
    unpivoted_df: DataFrame, features: Sequence[Feature], bounds: Mapping[str, Bounds]
) -> DataFrame:
    bounds_df = create_local_df(
        unpivoted_df.sparkSession,
        [
            (
                f.name,
                bounds[f.name].lo,
                bounds[f.name].hi,
                f.scaling is Scaling.ZERO_INFLATED,
            )
            for f in features
        ],
        "variable string, lo double, hi double, positives_only boolean",
    )
    value = F.col("value")
    tolerance = 10.0**-DRIFT_DECIMALS
    is_clippable = F.expr("run = 'current' AND (value > 0 OR NOT positives_only)")
    run_aggs = [
        statistic
        for run in ("training", "current")
        for statistic in (
            F.avg(F.when(F.col("run") == run, value.isNull().cast("int"))).alias(
                f"null_share_{run}"
            ),
            F.count(F.when(F.col("run") == run, value)).alias(f"known_{run}"),
        )
    ]
    return (
        unpivoted_df.join(F.broadcast(bounds_df), "variable")
        .groupBy("variable")
        .agg(
            *run_aggs,
            F.count_if(is_clippable & (value < F.col("lo") - tolerance)).alias(
                "below_lo"
            ),
            F.count_if(is_clippable & (value > F.col("hi") + tolerance)).alias(
                "above_hi"
            ),
        )
    )


def _compute_cumulative_counts(unpivoted_df: DataFrame) -> DataFrame:
    """Count the members in each run at or below each distinct feature value."""
    value_counts = (
        unpivoted_df.filter("value IS NOT NULL")
        .groupBy("variable", F.round("value", DRIFT_DECIMALS).alias("value"))
        .agg(
            *(
                F.count_if(F.col("run") == run).alias(f"in_{run}")
                for run in ("training", "current")
            )
        )
    )
    return compute_running_totals(
        value_counts, "variable", "value", ["in_training", "in_current"]
    )


def compute_lift_by_tier(outcomes: DataFrame) -> DataFrame:
    """Compute each tier's reactivation rate and its `lift` over the overall rate."""
    tier_rows = (
        outcomes.groupBy(tier_label().alias("tier"))
        .agg(F.count("*"), F.sum("returned"))
        .collect()
    )
    total_members, total_returned = (
        sum(row[index] for row in tier_rows) for index in (1, 2)
    )

    def compute_lift(rate: float) -> float | None:
        return rate / (total_returned / total_members) if total_returned else None

    return create_local_df(
        outcomes.sparkSession,
        [
            (
                tier,
                members,
                returned,
                returned / members,
                compute_lift(returned / members),
            )
            for tier, members, returned in tier_rows
        ],
        "tier string, members long, returned long, return_rate double, lift double",
    )


def compute_feature_concordance(
    outcomes: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's exact concordance (ROC AUC) against the `returned` label.

    Ties at nine decimal places count as half, so 0.5 means no signal and lower values mean an inverse relationship.
    Null values are excluded, and `concordance` is null if no positive-negative pair remains. Pairs are never
    materialised: the positive count at each distinct value is multiplied by the running total of negatives below it.
    """
    value_counts = (
        unpivot_series(
            outcomes, {name: F.col(name) for name in features}, keep=["returned"]
        )
        .filter("value IS NOT NULL")
        .groupBy(F.col("variable").alias("feature"), F.round("value", 9).alias("value"))
        .agg(
            F.expr("count_if(returned = 1) AS back"),
            F.expr("count_if(returned = 0) AS away"),
        )
    )
    cumulative_counts = compute_running_totals(
        value_counts.withColumn("away_so_far", F.col("away")),
        "feature",
        "value",
        ["away_so_far"],
    )
    twice_u_statistic = F.sum(
        F.col("back").cast("decimal(19,0)") * (2 * F.col("away_so_far") - F.col("away"))
    )
    concordance_df = cumulative_counts.groupBy("feature").agg(
        F.expr("sum(back + away) AS members"),
        F.sum("back").alias("returned"),
        F.try_divide(
            twice_u_statistic.cast("double"), 2.0 * F.sum("back") * F.sum("away")
        ).alias("concordance"),
    )
    feature_names_df = create_local_df(
        outcomes.sparkSession, zip(features), "feature string"
    )
    return feature_names_df.join(concordance_df, "feature", "left").fillna(
        0, ["members", "returned"]
    )


def compute_cumulative_gains(outcomes: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Count cumulative reactivations over `num_buckets` equal-sized buckets of scored members, highest score first.

    Ties are broken by id, so tied scores do not affect bucket sizes.
    """
    scored_df = checkpoint(
        outcomes.filter("score IS NOT NULL").select("id", "score", "returned")
    )
    total_members, total_returned = scored_df.agg(
        F.count("*"), F.expr("count_if(returned = 1)")
    ).first()
    bucket = F.expr(f"int((position - 1) * {num_buckets} div {total_members} + 1)")
    bucket_stats = (
        with_position(scored_df, [F.round("score", 9).desc(), "id"])
        .groupBy(bucket.alias("own_step"))
        .agg(
            F.count("*").alias("members"),
            F.sum("returned").alias("returned"),
            F.min("score").alias("score"),
        )
    )
    return (
        bucket_stats.withColumn(
            "step", F.explode(F.sequence("own_step", F.lit(num_buckets)))
        )
        .groupBy("step")
        .agg(
            F.min("score").alias("lowest_score"),
            F.sum("members").alias("contacted"),
            F.sum("returned").alias("reached"),
            F.try_divide(F.sum("returned"), F.lit(total_returned)).alias(
                "share_reached"
            ),
        )
    )
