import math
import random
import re
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rekindle.functions import calendar, numbers, scaling, text
from rekindle.functions.ids import normalize_id
from rekindle.months import Month, year_before


def test_month_arithmetic_crosses_year_boundaries():
    january = Month.parse("202601")
    assert (str(january - 1), str(january + 12), january.first_day) == (
        "202512",
        "202701",
        date(2026, 1, 1),
    )
    assert [str(month) for month in (january - 1).through(january + 1)] == [
        "202512",
        "202601",
        "202602",
    ]


@pytest.mark.parametrize(
    "period", ["202613", "202600", "2026-05", "2605", "202605\n", "../../x"]
)
def test_rejects_invalid_period(period):
    with pytest.raises(ValueError):
        Month.parse(period)


def test_year_before_handles_leap_day():
    assert [year_before(date(2028, 2, day)) for day in (27, 29)] == [
        date(2027, 2, 27),
        date(2027, 2, 28),
    ]


def test_period_conversions_round_trip(make):
    days = [date(2025, 12, 31), date(2026, 1, 1), date(9999, 12, 31), None]
    round_trip = calendar.index_to_period(
        calendar.period_to_index(calendar.date_to_period("day"))
    )
    assert make.evaluate(round_trip, "day date", *days) == [
        "202512",
        "202601",
        "999912",
        None,
    ]
    assert make.evaluate(calendar.month_index("day"), "day date", days[0]) == [
        Month.of(days[0]).index
    ]


def test_valid_periods(make):
    periods = [
        "202605",
        "202612",
        "202613",
        "000000",
        "2026-05",
        "202605\n",
        " 202605",
        "",
        None,
    ]
    valid = make.evaluate(calendar.is_valid_period(F.col("p")), "p string", *periods)
    assert valid == [True, True, False, False, False, False, False, False, None]


def test_calendar_and_elapsed_months_differ(make):
    date_ranges = [
        (datetime(2026, 1, 31), date(2026, 2, 1)),
        (datetime(2026, 8, 15, 23, 59), date(2026, 9, 15)),
        (datetime(2026, 8, 16), date(2026, 9, 15)),
        (datetime(2026, 10, 14), date(2026, 9, 15)),
        (datetime(2026, 10, 15), date(2026, 9, 15)),
    ]
    schema = "a timestamp_ntz, b date"
    start = F.col("a")
    end = F.col("b")
    assert make.evaluate(
        calendar.calendar_months_between(start, end), schema, *date_ranges
    ) == [1, 1, 1, -1, -1]
    assert make.evaluate(
        calendar.whole_months_between(start, end), schema, *date_ranges
    ) == [0, 1, 0, 0, -1]


def test_normalizes_id_formats(make):
    cases = {
        "5204318.0": "5204318",
        " 007\t\r\n": "7",
        "1.23E2": "123",
        "+.5e1": "5",
        "-0.0": "0",
        "0e99999999999999999999": "0",
        "1" + "0" * 45 + "e-44": "10",
        "123456789012345678.000": "123456789012345678",
        "9223372036854775807": "9223372036854775807",
        "-9223372036854775808": "-9223372036854775808",
        "9223372036854775808": None,
        "1e2147483647": None,
        "7." + "0" * 45 + "1": None,
        "1.234.567": None,
        "1,234": None,
        "ID 7": None,
        "\N{ARABIC-INDIC DIGIT SEVEN}": None,
        ".": None,
        "": None,
        None: None,
    }
    assert make.evaluate(normalize_id(F.col("id")), "id string", *cases) == list(
        cases.values()
    )


def test_normalize_id_matches_exact_arithmetic(make):
    def reference_normalize_id(raw_id: str) -> str | None:
        if not re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", raw_id.strip()
        ):
            return None
        value = Fraction(raw_id.strip())
        return (
            str(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    def generate_digits(max_length: int) -> str:
        return "".join(rng.choices("000019", k=rng.randint(0, max_length)))

    rng = random.Random(1)
    raw_ids = [
        f"{rng.choice(['', ' ', '+', '-'])}{generate_digits(21)}{rng.choice(['', '.', '.', '..'])}{generate_digits(4)}"
        f"{rng.choice(['', 'e', 'E-', 'e+'])}{generate_digits(2)}"
        for _ in range(3000)
    ]
    normalized_ids = make.evaluate(normalize_id(F.col("id")), "id string", *raw_ids)
    assert normalized_ids == [reference_normalize_id(raw_id) for raw_id in raw_ids]
    assert (
        make.evaluate(normalize_id(F.col("id")), "id string", *normalized_ids)
        == normalized_ids
    )


def test_yes_flag_requires_exact_match(make):
    flags = make.evaluate(
        text.parse_yes_flag(F.col("f"), ["Si", "1"]),
        "f string",
        "Si",
        "1",
        "Sí",
        " Si",
        "No",
        None,
    )
    assert flags == [1, 1, 0, 0, 0, 0]


def test_alerts_ignore_case_and_leading_whitespace(make):
    notes = [
        " CON ALERTA ",
        "\N{NBSP}\tcon alerta: x",
        "Con  alerta",
        "Antes\ncon alerta",
        "Sin alerta",
        None,
    ]
    assert make.evaluate(
        text.starts_with_indicator(F.col("t"), "con alerta"), "t string", *notes
    ) == [1, 1, 0, 0, 0, 0]


def test_extracts_numbered_labels(make):
    ranges = ["3. High", "1. A. B", " 1.\N{NO-BREAK SPACE}Low\t", "2.", "High", None]
    assert make.evaluate(
        text.extract_numbered_label(F.col("r")), "r string", *ranges
    ) == ["High", "A", "Low", "", None, None]


def test_non_finite_values_become_null(make):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert make.evaluate(numbers.finite_or_null(F.col("x")), "x double", *values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_clip_preserves_nulls(make):
    assert make.evaluate(
        numbers.clip(F.col("x"), 1.0, 2.0), "x double", 0.0, 1.5, 3.0, None
    ) == [1.0, 1.5, 2.0, None]


def test_row_mean_skips_nulls(make):
    rows = [(0.25, None, 0.75), (None, None, None)]
    assert make.evaluate(
        numbers.mean_ignoring_nulls(["a", "b", "c"]),
        "a double, b double, c double",
        *rows,
    ) == [0.5, None]


@pytest.mark.parametrize(
    ("scaler", "expected"),
    [
        (scaling.scale_linear, [None, 0, 0, 0, 0.010050, 0.035176, 1]),
        (scaling.scale_log, [None, 0, 0, 0, 0.085777, 0.227052, 1]),
        (scaling.scale_zero_inflated, [0, 0, 0, 0.1, 0.177199, 0.304347, 1]),
    ],
)
def test_scalers(make, scaler, expected):
    scaled = make.evaluate(
        scaler(F.col("x"), 1.2, 80.8), "x double", None, -5.0, 0.0, 1.0, 2.0, 4.0, 100.0
    )
    assert scaled == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("scaler", [scaling.scale_linear, scaling.scale_log])
def test_equal_bounds_scale_to_zero(make, scaler):
    assert make.evaluate(
        scaler(F.col("x"), 5.0, 5.0), "x double", 1.0, 5.0, 9.0, None
    ) == [0, 0, 0, None]
