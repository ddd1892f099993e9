"""Extract the eleven raw tables of a run: its population and the source data for those members."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rekindle.functions.calendar import month_index
from rekindle.months import Month
from rekindle.operators.billing import build_ledger_lines, sum_by_snapshot
from rekindle.operators.broadcasts import fits_broadcast
from rekindle.operators.contacts import count_exit_intents, count_tickets
from rekindle.operators.demographics import (
    select_finance_rows,
    pair_with_every_tenure,
    pair_with_tenure,
)
from rekindle.operators.holdings import count_product_groups
from rekindle.operators.population import require_population, status_snapshot
from rekindle.operators.profiles import select_profile_rows
from rekindle.operators.records import compute_months_inactive
from rekindle.operators.rows import any_of, union_with_source
from rekindle.operators.runs import (
    MEMBER_RUN_KEYS,
    assign_to_runs,
    get_snapshot_months,
    filter_to_population,
    assign_snapshots_to_runs,
)
from rekindle.operators.savings import get_plan_snapshot_month, summarise_plans
from rekindle.operators.sheets import get_reactivation_months, get_clv_ratings
from rekindle.operators.sieve import BloomFilter
from rekindle.operators.skew import count_matching_rows, salted_join
from rekindle.operators.snapshots import GATED_TABLES, require_snapshots
from rekindle.rules import DEFAULT_RULES, Rules
from rekindle.session import checkpoint, create_local_df, run_concurrently
from rekindle.sources.tables import Sources

Snapshots = Mapping[date, Month]

RAW_TABLES = (
    "population",
    "product_counts",
    "product_history",
    "profile",
    "demographics",
    "billing",
    "reactivations",
    "plans",
    "tickets",
    "inactivity",
    "clv",
)


def extract_holdings(
    sources: Sources, latest_snapshots: Snapshots, months: int
) -> DataFrame:
    """Extract product counts from each run's last `months` snapshots, flagging the latest with `is_newest`."""
    counts = count_product_groups(
        sources.snapshots("holdings", get_snapshot_months(latest_snapshots, months)),
        sources["lookups"],
    )
    run_date = F.col("run_date")
    snapshot = F.col("snapshot")
    is_newest = any_of(
        (run_date == day) & (snapshot == str(month))
        for day, month in latest_snapshots.items()
    )
    return assign_snapshots_to_runs(counts, latest_snapshots, months).withColumn(
        "is_newest", is_newest
    )


def get_latest_product_counts(product_history: DataFrame) -> DataFrame:
    return product_history.filter("is_newest").drop("is_newest")


def extract_billing(
    sources: Sources, latest_snapshots: Snapshots, months: int
) -> DataFrame:
    """Extract invoice and payment totals from each run's last `months` snapshots."""
    invoices, payments = (
        sources.snapshots(name, get_snapshot_months(latest_snapshots, months))
        for name in ("invoices", "payments")
    )
    return assign_snapshots_to_runs(
        sum_by_snapshot(build_ledger_lines(invoices, payments, sources["lookups"])),
        latest_snapshots,
        months,
    )


def extract_profiles(sources: Sources, snapshots: Snapshots) -> DataFrame:
    """Extract the profile snapshot for each run."""
    return assign_snapshots_to_runs(
        select_profile_rows(sources.snapshots("member_profiles", snapshots.values())),
        snapshots,
    )


def extract_demographics(sources: Sources, snapshots: Snapshots) -> DataFrame:
    """Extract the finance and tenure snapshot for each run."""
    demographics, segments = (
        sources.snapshots(name, snapshots.values())
        for name in ("demographics", "segments")
    )
    return assign_snapshots_to_runs(
        pair_with_tenure(select_finance_rows(demographics), segments), snapshots
    )


def extract_population(
    sources: Sources, run_dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract and checkpoint each run's inactive members. Fails if any run's population is empty."""
    statuses = sources.snapshots("member_status", map(status_snapshot, run_dates))
    return require_population(statuses, sources["lookups"], run_dates, rules)


def extract_plans(
    sources: Sources, run_dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the savings plan summary for each run."""
    plans = sources.snapshots(
        "member_plans",
        (get_plan_snapshot_month(run_date, rules) for run_date in run_dates),
    )
    return summarise_plans(plans, run_dates, rules)


def extract_inactivity(
    sources: Sources, run_dates: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each run's population with `months_inactive`, using only the status tables and the membership log."""
    population = extract_population(sources, run_dates, rules)
    records = sources["member_records"]
    if fits_broadcast(population.select("id")):
        records = records.join(F.broadcast(population.select("id")), "id", "left_semi")
    inactivity = compute_months_inactive(records, run_dates)
    return population.join(inactivity, MEMBER_RUN_KEYS, "left").select(
        *population.columns, "months_inactive"
    )


def _extract_ungated_tables(
    sources: Sources, run_dates: Sequence[date], rules: Rules
) -> dict[str, DataFrame]:
    """Extract the tables that do not depend on the snapshot completeness check."""
    return {
        "exit_intents": count_exit_intents(sources["contacts"], run_dates, rules),
        "reactivations": get_reactivation_months(sources["sheet_rows"], run_dates),
        "plans": extract_plans(sources, run_dates, rules),
        "tickets": count_tickets(sources["contacts"], run_dates, rules),
        "inactivity": compute_months_inactive(sources["member_records"], run_dates),
        "clv": assign_to_runs(
            get_clv_ratings(sources["sheet_rows"]),
            dict.fromkeys(run_dates, F.lit(True)),
        ),
    }


def _get_source_months(
    run_dates: Sequence[date], snapshots: Mapping[str, Snapshots], rules: Rules
) -> dict[str, list[Month]]:
    """Return the snapshot months that the runs read from each monthly source."""
    billing_months = get_snapshot_months(snapshots["billing"], rules.billing_months)
    finance_months = get_snapshot_months(snapshots["demographics"])
    return {
        "member_status": sorted({status_snapshot(run_date) for run_date in run_dates}),
        "holdings": get_snapshot_months(snapshots["holdings"], rules.holdings_months),
        "invoices": billing_months,
        "payments": billing_months,
        "member_profiles": get_snapshot_months(snapshots["profiles"]),
        "demographics": finance_months,
        "segments": finance_months,
        "member_plans": sorted(
            {get_plan_snapshot_month(run_date, rules) for run_date in run_dates}
        ),
    }


def _prefilter_to_population(
    tables: dict[str, DataFrame], population: DataFrame, can_broadcast: bool
) -> dict[str, DataFrame]:
    """Prefilter scans to the population: with a semi join if `can_broadcast`, otherwise with a `BloomFilter`.

    This is only an optimisation, and the Bloom filter allows false positives. A large population is filtered exactly
    by a shuffle join after rows are aggregated per member, so a hot key cannot skew that join.
    """
    ids = population.select("id")
    monthly_tables = (*GATED_TABLES, "segments")
    if can_broadcast:
        return tables | {
            name: tables[name].join(F.broadcast(ids), "id", "left_semi")
            for name in monthly_tables
        }
    bloom_filter = BloomFilter(ids)
    tables_to_filter = (*monthly_tables, "member_plans", "member_records", "contacts")
    return tables | {name: bloom_filter.sift(tables[name]) for name in tables_to_filter}


class Extraction:
    """Query plans for the raw tables of one or more runs. Each table has `run_date` and `id`.

    The constructor resolves the population and the snapshots to read. It fails on a missing source, an empty
    population, a source with no complete snapshot or an invalid file, so a job stops before writing any output.
    """

    def __init__(
        self, sources: Sources, run_dates: Sequence[date], rules: Rules = DEFAULT_RULES
    ):
        def load_population() -> tuple[DataFrame, bool]:
            population = extract_population(sources, run_dates, rules)
            return population, fits_broadcast(population.select(*MEMBER_RUN_KEYS))

        sources.open_all()
        self._rules = rules
        (self._population, self._few_members), self._snapshots = run_concurrently(
            load_population, lambda: require_snapshots(sources, run_dates, rules=rules)
        )
        self._months = _get_source_months(run_dates, self._snapshots, rules)
        scans = run_concurrently(
            *(
                partial(sources.snapshots, name, months)
                for name, months in self._months.items()
            )
        )
        self._used = dict(zip(self._months, scans, strict=True))
        tables = _prefilter_to_population(
            sources.open_all() | self._used, self._population, self._few_members
        )
        self._sources = Sources(sources.spark, tables=tables)
        self._ungated = _extract_ungated_tables(self._sources, run_dates, rules)

    def source_reads(self) -> DataFrame:
        """Return `row_count` and `population_rows` for each `source_table` and `snapshot` read, defaulting to 0."""
        ids_by_source = {
            name: df.select(month_index("load_date").alias("month"), "id")
            for name, df in self._used.items()
        }
        keys = ["source_table", "month"]
        counts = count_matching_rows(
            union_with_source(ids_by_source),
            self._population.select("id").distinct(),
            keys,
            self._few_members,
        )
        source_snapshots = [
            (name, month.index, str(month))
            for name, months in self._months.items()
            for month in months
        ]
        expected_df = create_local_df(
            counts.sparkSession,
            source_snapshots,
            "source_table string, month int, snapshot string",
        )
        audit_df = expected_df.join(counts, keys, "left").fillna(0).drop("month")
        return audit_df.withColumnRenamed("listed_rows", "population_rows")

    def table(self, name: str) -> DataFrame:
        """Return one of `RAW_TABLES` filtered to the population, keeping duplicates. CLV ratings stay unfiltered and as entered."""
        if name == "demographics":
            return self._every_demographics_pair()
        df = self.unrestricted(name)
        if name == "profile":
            return self._join_members(df, self._population.select(*MEMBER_RUN_KEYS))
        if name in ("population", "clv"):
            return df
        return filter_to_population(
            df, F.broadcast(self._population) if self._few_members else self._population
        )

    def unrestricted(self, name: str) -> DataFrame:
        """Return a `table` as feature input: it may include other members, and keeps only the first demographics pair."""
        sources = self._sources
        snapshots = self._snapshots
        rules = self._rules
        match name:
            case "population":
                return self._population
            case "product_counts":
                return get_latest_product_counts(
                    extract_holdings(sources, snapshots["holdings"], months=1)
                )
            case "product_history":
                return extract_holdings(
                    sources, snapshots["holdings"], rules.holdings_months
                )
            case "billing":
                return extract_billing(
                    sources, snapshots["billing"], rules.billing_months
                )
            case "profile":
                return extract_profiles(sources, snapshots["profiles"])
            case "demographics":
                return self._with_exit_intents(
                    extract_demographics(sources, snapshots["demographics"])
                )
            case _:
                return self._ungated[name]

    def _every_demographics_pair(self) -> DataFrame:
        """Return every finance and tenure pair. Tenure is joined last to avoid shuffling the fanned-out rows."""
        finances = assign_snapshots_to_runs(
            select_finance_rows(self._sources["demographics"]),
            self._snapshots["demographics"],
        )
        members = self._join_members(
            finances, self._with_exit_intents(self._population.select(*MEMBER_RUN_KEYS))
        )
        # The tenure join reads `members` twice, so checkpoint a large population to avoid repeating its shuffles.
        return pair_with_every_tenure(
            members if self._few_members else checkpoint(members),
            self._sources["segments"],
        )

    def _join_members(self, df: DataFrame, members: DataFrame) -> DataFrame:
        """Join source rows, which may have duplicate keys, to a table with one row per run and population member."""
        if self._few_members:
            return df.join(F.broadcast(members), MEMBER_RUN_KEYS)
        return salted_join(df, members, MEMBER_RUN_KEYS, ["row_no"])

    def _with_exit_intents(self, df: DataFrame) -> DataFrame:
        return df.join(
            self._ungated["exit_intents"].hint("merge"), MEMBER_RUN_KEYS, "left"
        )
