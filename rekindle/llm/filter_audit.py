"""Audit how document filters interact by counting what each removes at every step of every possible ordering.

The texts are scanned once to write one table of failing ids per filter; the rest of the audit joins on those ids. The
result of applying a set of filters does not depend on their order, so a *prefix* is a set of filters stored as a
bitmask, and five filters need only 32 prefixes for their 600 steps. An anti-join with a prefix's failures gives the
remaining ids, and a semi-join gives the removed ids. Ids are shuffled before they are replicated for each prefix.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate, permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rekindle.errors import ConfigError
from rekindle.llm.documents import document_id
from rekindle.operators.rows import union_by_name
from rekindle.operators.skew import join_lookup
from rekindle.session import (
    checkpoint,
    create_scratch_folder,
    shuffle_partitions,
    create_local_df,
    run_concurrently,
)
from rekindle.sources.files import write_parquet
from rekindle.sources.location import Location

# Seven filters have 5,040 orderings, or 35,280 steps per part.
_MAX_FILTERS = 7
_FAILURES_PER_TASK = 500_000
_STEP_KEYS = ["part", "prefix", "bit"]


class DuplicateFilter(NamedTuple):
    """A filter that rejects a document if one with a smaller `doc_id` has the same non-null `content`."""

    content: Column


# A Column filter rejects the documents for which it is true.
Filter = Column | DuplicateFilter


class FilterFailures(NamedTuple):
    """The unique `id`, `doc_id` and `part` of all `documents`, and of those `failing` each filter."""

    documents: DataFrame
    failing: Mapping[str, DataFrame]

    def listed(self, doc_ids: DataFrame) -> DataFrame:
        """Return the `id` of each document whose `doc_id` appears in `doc_ids`."""
        distinct_ids = checkpoint(doc_ids.select(document_id()).distinct())
        return join_lookup(
            self.documents.select("id", "doc_id"), distinct_ids, ["doc_id"], ["id"]
        ).select("id")


def _find_duplicates(df: DataFrame) -> DataFrame:
    """Return rows that share a `verdict` digest with a smaller `doc_id`. Duplicates are combined before the shuffle."""
    id_ranges = df.groupBy("verdict").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_digests = checkpoint(id_ranges.filter("first < last").drop("last"))
    return join_lookup(df, duplicate_digests, ["verdict"], ["id"]).filter(
        "doc_id > first"
    )


def write_filter_failures(
    documents: DataFrame,
    filters: Mapping[str, Filter],
    part: Column | None = None,
    folder: str | None = None,
) -> FilterFailures:
    """Evaluate every filter on every document, and write each filter's failing ids to `<folder>/failing/<name>`.

    `part` groups the audit counts, for example by language; null becomes an empty string. `folder` must be new and
    defaults to a scratch folder. A document passes if the condition is null. Every row counts as a separate document,
    even with a null or duplicate `doc_id`, but neither makes it fail a `DuplicateFilter`. Other columns are ignored.
    """
    spark = documents.sparkSession
    output_dir = Location(spark, folder or create_scratch_folder(spark))
    verdicts = (
        (
            F.unhex(F.sha2(rule.content, 256))
            if isinstance(rule, DuplicateFilter)
            else rule
        )
        for rule in filters.values()
    )
    evaluated_df = documents.select(
        F.monotonically_increasing_id().alias("id"),
        document_id(),
        (
            F.lit("") if part is None else F.coalesce(part.cast("string"), F.lit(""))
        ).alias("part"),
        *(verdict.alias(f"verdict_{index}") for index, verdict in enumerate(verdicts)),
    )
    stored_df = write_parquet(evaluated_df, output_dir / "documents")
    key_columns = ["id", "doc_id", "part"]

    def write_failures(index: int, name: str) -> DataFrame:
        df = stored_df.select(*key_columns, F.col(f"verdict_{index}").alias("verdict"))
        failing_df = (
            _find_duplicates(df)
            if isinstance(filters[name], DuplicateFilter)
            else df.filter("verdict")
        )
        return write_parquet(
            failing_df.select(*key_columns), output_dir / "failing" / name
        )

    tables = run_concurrently(
        *(partial(write_failures, index, name) for index, name in enumerate(filters))
    )
    return FilterFailures(
        stored_df.select(*key_columns), dict(zip(filters, tables, strict=True))
    )


def _compute_prefix_counts(
    failures: FilterFailures, tracked_subsets: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the counts for each `part`, `prefix` and `bit`, where `bit` is any filter that could run next."""
    bits = [1 << index for index in range(len(failures.failing))]
    tables = zip(bits, failures.failing.values(), strict=True)
    # Without the checkpoint, Spark would push each join through the union and then infer the wrong partitioning.
    failing_df = checkpoint(
        union_by_name(
            df.select("id", "part", F.lit(bit).alias("bit")) for bit, df in tables
        )
    )
    num_partitions = max(
        shuffle_partitions(failing_df.sparkSession),
        math.ceil(failing_df.count() / _FAILURES_PER_TASK),
    )
    failing_df, documents = (
        df.repartition(num_partitions, "id")
        for df in (failing_df, failures.documents.select("id", "part"))
    )
    failure_lookup = failing_df.selectExpr("id AS blocked", "bit AS blocker").hint(
        "shuffle_hash"
    )
    fails_any = F.col("id") == F.col("blocked")
    fails_prefix = fails_any & F.expr("prefix & blocker != 0")

    def explode_values(df: DataFrame, name: str, values: Sequence[int]) -> DataFrame:
        return df.withColumn(name, F.explode(F.lit(list(values))))

    def explode_prefixes(df: DataFrame) -> DataFrame:
        return explode_values(df, "prefix", range(sum(bits) + 1))

    def count_by_step(df: DataFrame, how: str, name: str) -> DataFrame:
        steps = explode_prefixes(df).filter("prefix & bit = 0")
        return (
            steps.join(failure_lookup, fails_prefix, how)
            .groupBy(*_STEP_KEYS)
            .agg(F.count("*").alias(name))
        )

    # Documents that pass every filter pass every prefix, so count them once and reuse the count.
    passing_counts = (
        documents.join(failure_lookup, fails_any, "left_anti").groupBy("part").count()
    )
    flagged_df = explode_prefixes(
        documents.join(failure_lookup, fails_any, "left_semi")
    )
    remaining_counts = (
        flagged_df.join(failure_lookup, fails_prefix, "left_anti")
        .groupBy("part", "prefix")
        .count()
    )
    zero_counts = failures.documents.select("part", F.lit(0).alias("count")).distinct()
    prefix_counts = union_by_name(
        [
            remaining_counts,
            explode_prefixes(union_by_name([passing_counts, zero_counts])),
        ]
    )
    kept_counts = explode_values(prefix_counts, "bit", bits).filter("prefix & bit != 0")
    counts = {
        "kept": kept_counts.selectExpr(
            "part", "prefix - bit AS prefix", "bit", "count AS kept"
        ),
        "removed": count_by_step(failing_df, "left_anti", "removed"),
        "redundant": count_by_step(failing_df, "left_semi", "redundant"),
    }
    for name, doc_ids in tracked_subsets.items():
        counts[name] = count_by_step(
            failing_df.join(failures.listed(doc_ids), "id", "left_semi"),
            "left_anti",
            name,
        )
    totals = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts)
    return union_by_name(counts.values()).groupBy(*_STEP_KEYS).agg(*totals)


def audit_filter_orders(
    failures: FilterFailures, tracked_subsets: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return one row per `part`, `filter_order` (an array of names) and one-based `step`, with that step's `filter`.

    Document counts are per part and include zeros: `kept` after the step, `removed` by it, `redundant` (failing its
    filter but already removed) and `unique_fails` (failing only this filter). `shapley` sums the filter's removals over
    all orderings; divide it by the number of orderings to get the Shapley value. Each entry of `tracked_subsets`, a
    table of `doc_id`, adds a column of that name counting the removed documents in that table, ignoring duplicate
    entries. Empty input returns an empty result.
    """
    names = list(failures.failing)
    if not 1 <= len(names) <= _MAX_FILTERS:
        raise ConfigError(f"an audit of all orders takes 1 to {_MAX_FILTERS} filters")
    bit_by_name = {name: 1 << index for index, name in enumerate(names)}
    steps = []
    for order in permutations(names):
        prefixes = accumulate(map(bit_by_name.get, order), initial=0)
        steps += [
            (order, step, name, next(prefixes), bit_by_name[name])
            for step, name in enumerate(order, 1)
        ]
    schema = "filter_order array<string>, step int, filter string, prefix int, bit int"
    counts = _compute_prefix_counts(failures, tracked_subsets or {})
    report = counts.join(
        F.broadcast(create_local_df(counts.sparkSession, steps, schema)),
        ["prefix", "bit"],
    )
    # When a filter runs last, it removes only the documents that fail no other filter.
    filter_window = Window.partitionBy("part", "bit")
    removed_last = F.when(F.col("step") == len(names), F.col("removed"))
    return report.select(
        *("part", "filter_order", "step", "filter"),
        *counts.columns[len(_STEP_KEYS) :],
        F.max(removed_last).over(filter_window).alias("unique_fails"),
        F.sum("removed").over(filter_window).alias("shapley"),
    )
