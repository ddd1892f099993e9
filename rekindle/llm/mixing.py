"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame operations.

A source's target determines the expected number of copies of each of its documents, e.g. 1.4. The integer part is
guaranteed. The fractional parts are rounded in pivotal steps, which randomly transfer mass (measured in words) between
two sides until one reaches a fraction of 0 or 1. Each step preserves the total and has an expected transfer of zero,
so every document keeps its exact inclusion probability.

Each step pairs a group's largest unresolved document with the pooled mass of all smaller ones. A single small document
could barely change a large one's fraction, but the pool can, so the final unresolved document is small. Groups are
sampled in parallel, and each passes at most one unresolved fraction up a reduction tree. A source deviates from its
target by less than the size of the document left unresolved at the root.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rekindle.errors import ConfigError
from rekindle.llm.documents import (
    row_key,
    temp_column_name,
    text_or_empty,
    join_results,
    with_row_numbers,
)
from rekindle.llm.spans import let
from rekindle.operators.ordering import with_position
from rekindle.operators.rows import union_by_name
from rekindle.operators.skew import join_lookup
from rekindle.session import checkpoint, create_local_df

Weights = DataFrame | Mapping[str | None, float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Fixed-point scale for mass. Integer arithmetic prevents rounding errors from leaving a second fraction unresolved.
_STEPS_PER_WORD = 1 << 20


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _deterministic_uniform(*values: Column) -> Column:
    """Hash `values` to a uniform number in [0, 1), so that reruns and task retries give the same result."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / 2.0**53


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, with sources in code point order and nulls last."""
    sources = with_position(
        documents.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    cycle_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def _compute_source_targets(
    units: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's `target` word count, redistributing any shortfall to the other sources by weight."""
    if not isinstance(weights, DataFrame):
        weights = create_local_df(
            units.sparkSession, weights.items(), "source string, weight double"
        )
    valid_weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    source_sizes = units.groupBy("origin").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("units")
    )
    source_weights = valid_weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = checkpoint(
        source_sizes.join(source_weights, "origin", "left").fillna({"weight": 0.0})
    )

    size = F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (max_repeats * size <= level * weight)
        remaining_words = share * F.sum(size) - F.sum(
            F.when(is_capped, max_repeats * size).otherwise(0)
        )
        words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if words_per_weight is None or words_per_weight <= level:
            return sources.withColumn(
                "target", F.least(level * weight, (max_repeats * size).cast("double"))
            )
        level = words_per_weight


def _pivotal_sampling_step(pool: Column, unit: Column, draw: Column) -> Column:
    """Remove `unit` from `pool` and append its resulting mass to the pool's `outcomes`.

    Both have a `mass` between 0 and their `capacity`. Pool members lose mass in proportion to their current mass and
    gain it in proportion to their spare capacity, so each member's fraction is always `scale * original + shift`.
    """
    unit_mass = pool.scale * unit.mass + pool.shift * unit.capacity
    capacity = pool.capacity - unit.capacity
    min_mass = F.greatest(pool.mass - capacity, F.lit(0))
    max_mass = F.least(pool.mass, unit.capacity)

    def transfer_mass(unit_gains: Column) -> Column:
        outcome = F.when(unit_gains, max_mass).otherwise(min_mass)
        mass_before = pool.mass - unit_mass
        mass_after = pool.mass - outcome
        ratio = F.when(unit_gains, F.try_divide(mass_after, mass_before)).otherwise(
            F.try_divide(capacity - mass_after, capacity - mass_before)
        )
        factor = F.coalesce(ratio, F.lit(0.0))
        shift = F.when(unit_gains, pool.shift * factor).otherwise(
            1 - (1 - pool.shift) * factor
        )
        return _build_pool_struct(
            mass_after,
            capacity,
            pool.scale * factor,
            shift,
            F.concat(pool.outcomes, F.array(outcome)),
        )

    return let(draw * (max_mass - min_mass) < unit_mass - min_mass, transfer_mass)


def _build_pool_struct(*fields: Column) -> Column:
    names = ("mass", "capacity", "scale", "shift", "outcomes")
    return F.struct(
        *(field.alias(name) for field, name in zip(fields, names, strict=True))
    )


def _sample_group(candidates: Column, seed: int, level: int) -> Column:
    """Run pivotal sampling on a group and drop zero-mass units. At most one remaining unit is below capacity."""

    def step(pool: Column, unit: Column) -> Column:
        return _pivotal_sampling_step(
            pool, unit, _deterministic_uniform(F.lit(seed), F.lit(level), unit.row_key)
        )

    def sample_units(units: Column) -> Column:
        totals = (
            F.aggregate(units[name], F.lit(0).cast("long"), lambda acc, x: acc + x)
            for name in ("mass", "capacity")
        )
        initial_pool = _build_pool_struct(
            *totals, F.lit(1.0), F.lit(0.0), F.array().cast("array<long>")
        )
        return F.zip_with(
            units,
            F.aggregate(units, initial_pool, step).outcomes,
            lambda unit, mass: unit.withField("mass", mass),
        )

    return F.filter(
        let(F.sort_array(candidates, asc=False), sample_units),
        lambda unit: unit.mass > 0,
    )


def _select_rounded_up_units(
    units: DataFrame, max_units: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the `row_key` of each unit whose `fraction` is rounded up. Groups hold up to roughly `fan_in` units."""
    capacity = (F.col("size") * _STEPS_PER_WORD).alias("capacity")
    mass = F.round(F.col("fraction") * capacity).cast("long").alias("mass")
    leaf = F.pmod("turn", F.ceil(F.col("units") / fan_in)).alias("node")
    unresolved = units.select(
        "origin", leaf, F.struct(capacity, "turn", "row_key", mass).alias("unit")
    )
    unresolved = unresolved.filter("unit.mass > 0")
    selected_by_level = []
    while max_units > 1:
        groups = unresolved.groupBy("origin", "node").agg(
            F.collect_list("unit").alias("entrants")
        )
        sampled_unit = F.explode(
            _sample_group(F.col("entrants"), seed, level=len(selected_by_level))
        ).alias("unit")
        sampled = checkpoint(
            groups.select(
                "origin", F.expr(f"node DIV {fan_in}").alias("node"), sampled_unit
            )
        )
        selected_by_level.append(sampled.filter("unit.mass = unit.capacity"))
        unresolved = sampled.filter("unit.mass < unit.capacity")
        max_units = math.ceil(max_units / fan_in)
    root_draw = _deterministic_uniform(
        F.lit(seed), F.lit(len(selected_by_level)), F.col("unit.row_key")
    )
    selected_at_root = unresolved.filter(
        root_draw * F.col("unit.capacity") < F.col("unit.mass")
    )
    return union_by_name(
        df.select("unit.row_key") for df in (*selected_by_level, selected_at_root)
    )


def _build_sampling_plan(
    documents: DataFrame,
    weights: Weights,
    share: float,
    max_repeats: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """For each `row_key`, compute the base `copies` for each of its `rows` and how many of them get an `extra` copy.

    Duplicate rows form one sampling unit. The integer part of their combined expected copies is guaranteed, and only
    the fractional part is sampled.
    """
    if not (0 <= share < math.inf and max_repeats >= 1 and fan_in >= 2):
        raise ConfigError(
            "the share must not be negative, max_repeats at least 1 and fan_in at least 2"
        )
    word_counts = documents.select(
        row_key("source"),
        _source_join_key(),
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).alias("size"),
    )
    size_aggs = (
        F.max("size").cast("long").alias("size"),
        F.sum("size").alias("words"),
        F.count("*").alias("rows"),
    )
    units = checkpoint(word_counts.groupBy("row_key", "origin").agg(*size_aggs))
    targets = _compute_source_targets(units, weights, share, max_repeats)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected_copies = F.when(F.col("size") > 0, rate).otherwise(F.floor(rate)) * F.col(
        "rows"
    )
    sampling_columns = {
        "certain": F.floor(expected_copies),
        "fraction": expected_copies % 1,
        "turn": F.xxhash64(F.lit(seed), "row_key"),
    }
    units = join_lookup(units, targets, ["origin"], ["row_key"]).withColumns(
        sampling_columns
    )
    rounded_up = _select_rounded_up_units(
        units, targets.agg(F.max("units")).first()[0] or 0, fan_in, seed
    )
    flagged_units = units.join(
        rounded_up.withColumn("won", F.lit(1)), "row_key", "left"
    )
    unit_totals = flagged_units.withColumn(
        "total", F.expr("certain + coalesce(won, 0)")
    )
    allocation_exprs = (
        "total DIV rows AS copies",
        "total % rows AS extra",
        "rows",
        "pmod(turn, rows) AS turn",
    )
    return checkpoint(
        unit_totals.selectExpr(
            "row_key", "size", "source_size", "target", *allocation_exprs
        )
    )


def _with_sampling_plan(
    documents: DataFrame, plan: DataFrame, plan_col: str, *plan_fields: str
) -> DataFrame:
    """Add a struct column with each row's `copies` and the given `plan_fields`. Rows not in the plan are dropped."""

    def join_plan(plan_subset: DataFrame, *fields: str) -> DataFrame:
        results = plan_subset.select(
            "row_key", "rows", F.struct(*fields).alias(plan_col)
        )
        return join_results(documents, row_key("source"), results)

    uniform_rows = join_plan(plan.filter("extra = 0"), "copies", *plan_fields)
    uneven_plan = plan.filter("extra > 0")
    if uneven_plan.isEmpty():
        return uniform_rows
    # Row numbers are consecutive within a unit, so each remainder modulo `rows` occurs exactly once.
    row_number_col = temp_column_name()
    unit = F.col(plan_col)
    numbered_rows = with_row_numbers(
        join_plan(uneven_plan, "copies", "extra", "rows", "turn", *plan_fields),
        row_number_col,
        row_key("source"),
    )
    copies = unit.copies + (
        (F.col(row_number_col) + unit.turn) % unit.rows < unit.extra
    ).cast("long")
    row_plan = F.struct(
        copies.alias("copies"), *(unit[field].alias(field) for field in plan_fields)
    )
    return uniform_rows.union(
        numbered_rows.withColumn(plan_col, row_plan).drop(row_number_col)
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Add each document's `size` in words, its `copies` in the mix, and its source's `source_size` and `target`.

    `weights` is a mapping or a DataFrame with `source` and `weight` columns. The targets sum to `share` times the total
    word count, subject to a cap of `max_repeats` copies per document. The result is deterministic for the same rows
    and `seed`.

    Texts are never truncated. A null or blank text has size 0 and gets the integer part of its source's sampling rate,
    which is 0 if the source has no words. Null is treated as a regular source, and sources without a positive weight
    get no copies. Every row has its own inclusion probability, even if it is a duplicate or has a null id. Existing
    columns with the output names are overwritten, and empty input produces empty output.
    """
    plan_col = temp_column_name()
    plan_fields = ("size", "source_size", "target")
    planned = _with_sampling_plan(
        documents,
        _build_sampling_plan(documents, weights, share, max_repeats, seed, fan_in),
        plan_col,
        *plan_fields,
    )
    return planned.withColumns(
        {field: F.col(plan_col)[field] for field in (*plan_fields, "copies")}
    ).drop(plan_col)


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Repeat each row by the number of `copies` that `plan_mix` assigns, leaving its id and other columns unchanged."""
    plan_col = temp_column_name()
    plan = _build_sampling_plan(documents, weights, share, max_repeats, seed, fan_in)
    sampled = _with_sampling_plan(
        documents, plan.filter("copies + extra > 0"), plan_col
    )
    return sampled.withColumn(
        plan_col,
        F.explode(F.array_repeat(F.lit(0), F.col(plan_col).copies.cast("int"))),
    ).drop(plan_col)
