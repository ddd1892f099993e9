"""Tests for writing many monthly partitions at once without buffering a task's rows in memory."""

import pytest

from rekindle.session import MAX_FILE_WRITERS_KEY, unsorted_writes
from rekindle.sources.monthly_table import MonthlyTable
from tests.builders import listed
from tests.stages import recorded_stages


def build_interleaved_months(spark, num_months: int):
    period_expr = f"date_format(add_months(DATE'2020-01-01', int(id % {num_months})), 'yyyyMM') AS period"
    return spark.range(0, 3 * num_months, 1, 1).selectExpr(period_expr, "id")


def test_partitioned_write_uses_no_sort_memory(spark, folder):
    df = build_interleaved_months(spark, 17)
    with recorded_stages(spark) as stages:
        written_df = MonthlyTable(folder).load(df)
    assert [(stage.written_rows, stage.task_memory) for stage in stages] == [(51, 0)]
    assert listed(written_df) == listed(df)


def test_writes_all_rows_when_partitions_exceed_max_file_writers(spark, folder):
    df = build_interleaved_months(spark, 52)
    assert listed(MonthlyTable(folder).load(df)) == listed(df)


def test_overlapping_writes_restore_config_after_last_exit(spark):
    first = unsorted_writes(spark)
    second = unsorted_writes(spark)
    first.__enter__()
    with pytest.raises(InterruptedError), second:
        first.__exit__(None, None, None)
        assert int(spark.conf.get(MAX_FILE_WRITERS_KEY)) > 1
        raise InterruptedError
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None


def test_existing_session_config_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(MAX_FILE_WRITERS_KEY, "2")
    with unsorted_writes(session):
        assert session.conf.get(MAX_FILE_WRITERS_KEY) == "2"
    assert session.conf.get(MAX_FILE_WRITERS_KEY) == "2"
