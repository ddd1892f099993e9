"""The two stages shared by training and monthly scoring: raw table extraction and feature building."""

from __future__ import annotations

import logging
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from rekindle.months import Month
from rekindle.operators.extraction import (
    RAW_TABLES,
    Extraction,
    get_latest_product_counts,
)
from rekindle.operators.features import build_features
from rekindle.rules import DEFAULT_RULES, Rules
from rekindle.session import run_concurrently
from rekindle.sources.monthly_table import Origin
from rekindle.sources.tables import Sources
from rekindle.sources.workspace import Workspace

log = logging.getLogger(__name__)


def run_extraction(
    sources: Sources, workspace: Workspace, run_date: date, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Write the eleven raw tables to the run's period partition and return the stored tables.

    Nothing is written if a source is missing, a file is invalid, the population is empty or a snapshot cannot be
    resolved. A rerun overwrites only that period. If `workspace.record_reads` is set, `source_reads` is also written.
    """
    extraction = Extraction(sources, [run_date], rules)
    period, stored_tables = Month.of(run_date), {}

    def write_raw_table(name: str, df: DataFrame) -> None:
        table = workspace.raw(name)
        stored_tables[name] = table.replace(period, df).drop(table.column)

    def extract_table(name: str) -> None:
        write_raw_table(name, extraction.table(name))
        if name == "product_history":
            # Derive the current counts from the stored history to avoid rescanning the largest source.
            write_raw_table(
                "product_counts", get_latest_product_counts(stored_tables[name])
            )

    def record_source_reads() -> None:
        if workspace.record_reads:
            workspace.source_reads.replace(
                period, extraction.source_reads(), build_feature_origin(run_date, rules)
            )

    run_concurrently(
        record_source_reads,
        *(
            partial(extract_table, name)
            for name in RAW_TABLES
            if name != "product_counts"
        ),
    )
    log.info("stored the raw tables of %s in %s", period, workspace.folder)
    return {name: stored_tables[name] for name in RAW_TABLES}


def build_feature_origin(run_date: date, rules: Rules) -> Origin:
    """Build the lineage metadata that distinguishes a run's features from those of other runs in the same month."""
    return {"run_date": run_date, "rules": asdict(rules)}


def run_feature_build(
    sources: Sources, workspace: Workspace, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run extraction, write the feature table to the run's period partition and return the stored table."""
    period = Month.of(run_date)
    raw_tables = run_extraction(sources, workspace, run_date, rules)
    features_df = workspace.features.replace(
        period,
        build_features(raw_tables.get, rules),
        build_feature_origin(run_date, rules),
    )
    log.info("stored the features of %s in %s", period, workspace.folder)
    return features_df
