"""Test the column expressions shared by all operators."""

import math
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from statistics import pstdev

import pytest

from sparestock.functions import dates, numbers, text
from sparestock.sources.tables import create_small_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(function, values, data_type="string"):
        df = create_small_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(function("value")).collect()]

    return evaluate_expression


def test_text_key_uppercases_and_trims_unicode_whitespace(evaluate):
    raw_values = [
        "ñ-1",
        " Ñ-1",
        "\tñ-1\xa0",
        "　ñ-1\r\n",
        "a b",
        "~a~",
        "​a",
        " ",
        None,
    ]
    expected_keys = ["Ñ-1", "Ñ-1", "Ñ-1", "Ñ-1", "A B", "~A~", "​A", "", None]
    assert evaluate(text.text_key, raw_values) == expected_keys


def test_id_stem_strips_spreadsheet_decimal_suffix(evaluate):
    ids = ["12", "12.0", "1.2.3", ".5", None]
    assert evaluate(text.id_stem, ids) == ["12", "12", "1", "", None]


def test_ratio_rounding_matches_decimal_half_up(evaluate):
    def round_ratio(units, days, step):
        quantized = (Decimal(units) / days).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        return float(quantized.quantize(Decimal(step), ROUND_HALF_UP))

    ratios = [
        (units, days) for units in range(-300, 300) for days in (2, 8, 40, 90, 128, 200)
    ]
    values = [units / days for units, days in ratios]
    for function, step in [
        (numbers.settled, "1e-6"),
        (numbers.cents, ".01"),
        (numbers.whole, "1"),
    ]:
        assert evaluate(function, values, "double") == [
            round_ratio(*ratio, step) for ratio in ratios
        ]


def test_rounding_ignores_float_error_and_avoids_negative_zero(evaluate):
    assert evaluate(numbers.whole, [2.4999999999, 2.49999, None], "double") == [
        3,
        2,
        None,
    ]
    assert math.copysign(1, evaluate(numbers.cents, [-0.001], "double")[0]) == 1


def test_parse_number_accepts_only_json_numbers(evaluate):
    assert evaluate(numbers.parse_number, ["2.5", "-3", "1e2"]) == [2.5, -3, 100]
    invalid_values = ["2,5", "", " 2", "+2", "2d", "NaN", "1e999", "0x10", "2\n", None]
    assert evaluate(numbers.parse_number, invalid_values) == [None] * len(
        invalid_values
    )


def test_stddev_treats_missing_periods_as_zero(evaluate):
    (stddev,) = evaluate(
        lambda column: numbers.zero_padded_stddev(column, 5), [3.0, 9.0], "double"
    )
    assert stddev == pytest.approx(pstdev([3, 9, 0, 0, 0]))


def test_written_date_ignores_timezone_offset(evaluate):
    raw_dates = [
        "2026-07-14T23:30:00-03:00",
        "2026-07-14",
        "2026-02-30",
        "2026-7-1",
        "14/07/26",
        "",
    ]
    assert (
        evaluate(dates.written_date, raw_dates) == [date(2026, 7, 14)] * 2 + [None] * 4
    )


def test_utc_date_ignores_session_timezone(evaluate, setting):
    setting("spark.sql.session.timeZone", "America/Argentina/Buenos_Aires")
    run_at = datetime(2026, 7, 15, 1, tzinfo=timezone.utc)
    assert evaluate(dates.utc_date, [run_at], "timestamp") == [date(2026, 7, 15)]


def test_shift_months_clamps_to_month_end():
    assert dates.shift_months(date(2028, 2, 29), -24) == date(2026, 2, 28)
    assert dates.month_start(date(2026, 12, 31), 1) == date(2027, 1, 1)
