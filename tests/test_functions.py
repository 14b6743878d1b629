"""Tests for column expressions, using Python's date, decimal and HTML escaping functions as the reference."""

import html
from calendar import monthrange
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
from pyspark.sql import functions as F

from rulewatch.functions import markup, numbers, periods, text
from tests.tables import INFINITY, NAN


def evaluate(spark, function, *inputs):
    df = spark.createDataFrame(
        pa.table({f"c{index}": values for index, values in enumerate(inputs)})
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def shift_months(day, months):
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


DAYS = [
    start + timedelta(days=offset)
    for start in (date(1969, 12, 1), date(1999, 1, 1))
    for offset in range(800)
]


def test_previous_week_is_last_full_sunday_to_saturday_week(spark):
    for day, (start, end) in zip(
        DAYS, evaluate(spark, lambda day: F.struct(*periods.previous_week(day)), DAYS)
    ):
        assert (start.strftime("%a"), (end - start).days) == ("Sun", 6)
        assert 1 <= (day - end).days <= 7


def test_month_baselines_end_with_previous_month(spark):
    actual = evaluate(
        spark,
        lambda day: F.array(
            *periods.previous_months(day, 6), *periods.volume_baseline_period(day)
        ),
        DAYS,
    )
    for day, bounds in zip(DAYS, actual):
        month_start = day.replace(day=1)
        one_day = timedelta(days=1)
        assert bounds == [
            shift_months(month_start, -6),
            month_start - one_day,
            shift_months(day, -3) + one_day,
            month_start - one_day,
        ]


def test_week_number_increments_on_sundays(spark):
    days = DAYS[:100]
    weeks = evaluate(spark, periods.week_number, days)
    assert [curr - prev for prev, curr in zip(weeks, weeks[1:])] == [
        day.weekday() == 6 for day in days[1:]
    ]


def test_ratios_round_half_away_from_zero(spark):
    ratios = [
        (num, denom)
        for num in (*range(-45, 46), 2**62 + 1, -(2**63))
        for denom in (1, 3, 8, 40, 200, 10**15)
    ]
    with localcontext(prec=60):
        expected = [
            float((Decimal(num) / denom).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for num, denom in ratios
        ]
    assert evaluate(spark, numbers.round_ratio, *zip(*ratios)) == expected
    assert evaluate(spark, numbers.round_ratio, [41, 1, None], [40, 0, 1]) == [
        1.03,
        None,
        None,
    ]


def test_sums_stay_exact_beyond_64_bits(spark):
    for counts in ([2**63 - 1] * 3 + [2**21, 2**42 - 1], [-(2**63)] * 2 + [-1, 5]):
        assert evaluate(spark, numbers.exact_sum, [*counts, None]) == [sum(counts)]


def test_unparseable_or_non_finite_percentages_become_null(spark):
    assert evaluate(spark, numbers.read_percent, ["4.5", "NA", "NaN", "4%", None]) == [
        4.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, numbers.read_percent, [-1.0, NAN, INFINITY, -INFINITY]) == [
        -1.0,
        None,
        None,
        None,
    ]


def test_parse_threshold_accepts_only_64_bit_integers(spark):
    valid = {
        "'600'": 600,
        " '6'0 ": 60,
        "-3": -3,
        "+4": 4,
        "007": 7,
        "9223372036854775807": 2**63 - 1,
    }
    invalid = [
        "9223372036854775808",
        "5.5",
        "5.0",
        "'1,000'",
        "10%",
        "",
        "1\n",
        "\t1",
        "1 1",
        "٣",
        None,
    ]
    assert evaluate(spark, text.parse_threshold, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_address_lists_are_split_on_commas_only(spark):
    address_lists = ["b@x, a@x,,b@x ,B@x", "a@x;b@x", " , ", None]
    assert evaluate(spark, text.split_recipients, address_lists) == [
        ["b@x", "a@x", "B@x"],
        ["a@x;b@x"],
        [],
        [],
    ]
    assert evaluate(spark, text.has_recipient, address_lists) == [
        True,
        True,
        False,
        False,
    ]


def test_alert_subject_treats_format_specifiers_as_literals(spark):
    actual = evaluate(
        spark,
        lambda key: text.alert_subject("rate", "50%s", key, date(2000, 3, 8)),
        ["%d $1"],
    )
    assert actual == ["<50%s> Spike Alert - %d $1 - 08 March 2000"]


def test_cells_are_escaped_and_numbers_have_two_decimals(spark):
    strings = ["<a href=\"x\">'&amp;'</a>", "é\n😀"]
    assert evaluate(spark, markup.escape, strings) == [
        html.escape(value) for value in strings
    ]
    values = [1.005, 0.125, 1e-7, 12345678.9, -2.5, 1e300]
    assert evaluate(spark, markup.two_decimals, values) == [
        "1.01",
        "0.13",
        "0.00",
        "12345678.90",
        "-2.50",
        "1.0E300",
    ]
