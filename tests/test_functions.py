from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import parse_timestamp, create_df
from zoneplan.functions import arithmetic, text, timeparts
from zoneplan.periods import DateRange, month_start


@pytest.fixture
def check(spark):
    """Return a helper that checks column expressions against ``(*inputs, *expected)`` cases."""

    def assert_cases(schema, columns, cases):
        n_inputs = schema.count(",") + 1
        result_df = create_df(
            spark, schema, [case[:n_inputs] for case in cases]
        ).select("*", *columns)
        assert [tuple(row) for row in result_df.collect()] == cases

    return assert_cases


def test_minutes_between_counts_wall_clock_minute_boundaries(check):
    cases = [
        (
            parse_timestamp("2024-01-01 10:00:59"),
            parse_timestamp("2024-01-01 10:01:01"),
            1,
        ),
        (
            parse_timestamp("2024-01-01 10:00:01"),
            parse_timestamp("2024-01-01 10:00:59"),
            0,
        ),
        (
            parse_timestamp("2024-01-01 10:01:01"),
            parse_timestamp("2024-01-01 10:00:59"),
            -1,
        ),
        (
            parse_timestamp("1969-12-31 23:59:30"),
            parse_timestamp("1970-01-01 00:00:10"),
            1,
        ),
        # 02:30 falls in a daylight saving gap in the session time zone.
        (
            parse_timestamp("2024-03-10 01:50:00"),
            parse_timestamp("2024-03-10 02:30:00"),
            40,
        ),
        (parse_timestamp("2024-01-01 10:00:00"), None, None),
    ]
    minutes = timeparts.minutes_between(col("a"), col("b"))
    check("a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", [minutes], cases)


def test_truncate_to_hour_ignores_daylight_saving(check):
    cases = [
        (parse_timestamp("2024-03-10 02:59:59.5"), parse_timestamp("2024-03-10 02:00"))
    ]
    check("t TIMESTAMP_NTZ", [timeparts.truncate_to_hour(col("t"))], cases)


def test_shift_labels(check):
    cases = [
        (11, "Mon", "Other"),
        (12, "Mon", "Peak Lunch"),
        (13, "Fri", "Peak Lunch"),
        (13, "Sat", "Other"),
        (19, "Thu", "Peak Dinner"),
        (20, "Fri", "Super Peak Dinner"),
        (19, "Sun", "Super Peak Dinner"),
        (21, "Sun", "Other"),
    ]
    check(
        "hour INT, day STRING", [timeparts.shift_label(col("hour"), col("day"))], cases
    )


def test_weekday_number_respects_week_start(check):
    cases = [("Mon", False, 1), ("Sun", False, 7), ("Sun", True, 1), ("Sat", True, 7)]
    number = timeparts.weekday_number(col("day"), col("sunday_first"))
    check("day STRING, sunday_first BOOLEAN", [number], cases)


def test_overnight_hours_map_to_previous_operating_date(check):
    march_first = date(2024, 3, 1)
    day = col("day")
    hour = col("hour")
    cases = [
        (march_first, 0, date(2024, 2, 29), 24),
        (march_first, 6, date(2024, 2, 29), 30),
        (march_first, 7, march_first, 7),
        (march_first, 23, march_first, 23),
    ]
    columns = [timeparts.operating_date(day, hour), timeparts.operating_hour(hour)]
    check("day DATE, hour INT", columns, cases)


def test_date_range_includes_entire_end_date(check):
    cases = [
        (parse_timestamp("2024-05-31 23:59:59.999999"), False),
        (parse_timestamp("2024-06-01 00:00"), True),
        (parse_timestamp("2024-06-30 23:59:59.999999"), True),
        (parse_timestamp("2024-07-01 00:00"), False),
        (None, False),
    ]
    check(
        "t TIMESTAMP_NTZ",
        [DateRange.months_before(date(2024, 7, 23), 1).covers("t")],
        cases,
    )


def test_date_arithmetic():
    assert month_start(date(2024, 2, 29), -6) == date(2023, 8, 1)
    assert month_start(date(2024, 12, 31), 1) == date(2025, 1, 1)
    assert DateRange.days_up_to(date(2024, 7, 23), 11).first == date(2024, 7, 13)
    with pytest.raises(ValueError, match="after its end"):
        DateRange(date(2024, 2, 1), date(2024, 1, 1))


def test_clip_preserves_nulls_and_prioritizes_lower_bound(check):
    cases = [
        (9.0, 8.0, 8.0),
        (6.0, 8.0, 6.0),
        (4.9, 8.0, 5.0),
        (9.0, 3.0, 5.0),
        (None, 8.0, None),
    ]
    check(
        "v DOUBLE, cap DOUBLE", [arithmetic.clip(col("v"), lit(5.0), col("cap"))], cases
    )


def test_exceeds_tolerance_ignores_floating_point_error(check):
    cases = [
        (15 + 1e-12, False),
        (15.001, True),
        (-15.0, False),
        (-15.001, True),
        (None, False),
    ]
    check("v DOUBLE", [arithmetic.exceeds_tolerance(col("v"), 15)], cases)


def test_integer_division_is_exact_beyond_64_bits(check):
    cases = [
        (2**62 + 1, 4704, 4704, 2**62 + 1),
        (-7, 1, 2, -3),
        (7, 1, 2, 3),
        (7, 1, 0, None),
    ]
    quotient = arithmetic.exact_integer_divide([col("a"), col("b")], [col("c")])
    check("a BIGINT, b BIGINT, c BIGINT", [quotient], cases)


def test_weighted_mean_includes_weights_of_null_values(spark):
    df = create_df(
        spark,
        "g INT, v DOUBLE, w DOUBLE",
        [(1, 4.0, 1.0), (1, None, 3.0), (2, 4.0, 0.0)],
    )
    means_df = df.groupBy("g").agg(arithmetic.weighted_mean("v", "w"))
    assert dict(means_df.collect()) == {1: 1.0, 2: None}


def test_first_word_splits_on_any_whitespace(check):
    cases = [
        ("  North 1", "North"),
        ("East\u00a0zone", "East"),
        ("\u3000south,\tside", "south,"),
        (" \n", None),
        (None, None),
    ]
    check("t STRING", [text.first_word("t")], cases)


def test_city_to_market_trims_and_uppercases(check):
    check(
        "t STRING",
        [text.city_to_market("t")],
        [(" Port Béla ", "PORT BÉLA"), (None, None)],
    )


def test_parse_equation_extracts_terms_or_returns_nulls(check):
    malformed = [
        "0.2 + 0.01 * X",
        "Y = 0.2 - 0.01 * X",
        "Y = 0,2 + 0.01 * X",
        "Y = 0.2 + X * 0.01",
        "Y = 0.2 + 0.01 * X + 1",
        "Y = 0.2 + 1e+2 * X",
        "Y = 0.2 + 0.01 * X * 2",
        "Y = Z = 0.2 + 0.01 * X",
        "Y = NaN + 1d * X",
        "",
        None,
    ]
    cases = [
        ("Y = 0.2011 + -0.0022 * X", "Y", 0.2011, -0.0022, "X"),
        ("\tU R=-.5+8.2e-03*\u00a0AOD \n", "U R", -0.5, 0.0082, "AOD"),
        *((equation, None, None, None, None) for equation in malformed),
    ]
    check("t STRING", text.parse_equation(col("t")), cases)


def test_format_equation_uses_four_decimal_places(check):
    cases = [
        (1234.5, -0.01234, "UR_ZONE_CORRECTED = 1234.5000 + -0.0123 * AOD_AVG"),
        (0.53125, 0.0, "UR_ZONE_CORRECTED = 0.5312 + 0.0000 * AOD_AVG"),
    ]
    check("a DOUBLE, b DOUBLE", [text.format_equation(col("a"), col("b"))], cases)
