"""Tests for column expressions against literal values and the Python standard library."""

import csv
import io
from datetime import datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, size

from feira.functions import text
from feira.functions.columns import as_int, safe_cast
from feira.functions.moments import timestamp_literal, month_label, full_days_between
from feira.functions.money import percent, ratio, sum_cents, to_money
from feira.operators.frames import create_small_dataframe

fast_hypothesis_settings = settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def check_cases(column_fn, cases, data_type="string"):
        df = create_small_dataframe(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        assert dict(df.select("value", column_fn(col("value"))).collect()) == cases

    return check_cases


@fast_hypothesis_settings
@given(
    st.lists(
        st.lists(st.integers(-(10**11), 10**11), min_size=1, max_size=4), min_size=30
    )
)
def test_mean_amounts_match_decimal_rounding(spark, groups):
    rows = [
        (group_id, cents / 100)
        for group_id, group in enumerate(groups)
        for cents in group
    ]
    grouped = create_small_dataframe(spark, rows, "number int, amount double").groupBy(
        "number"
    )
    means_df = grouped.agg(
        sum_cents("amount").alias("cents"), F.count("*").alias("n")
    ).select(
        "number", to_money("cents", per="n"), to_money("cents", per="n", half_even=True)
    )
    for group_id, half_up, half_even in means_df.collect():
        exact_mean = Decimal(sum(groups[group_id])) / (100 * len(groups[group_id]))
        assert half_up == exact_mean.quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert half_even == exact_mean.quantize(Decimal("0.01"), ROUND_HALF_EVEN)


def test_half_cent_is_not_lost_to_floating_point_error(spark):
    amounts_df = create_small_dataframe(
        spark, [(1.005,), (0.001,), (-0.001,)], "amount double"
    )
    total_df = amounts_df.agg(sum_cents("amount").alias("cents")).select(
        to_money("cents")
    )
    assert total_df.first()[0] == Decimal("1.01")


def test_ratios_round_half_away_from_zero_and_return_null_for_zero_divisor(spark):
    expressions = [
        ratio("1", "8"),
        ratio("-1", "8"),
        percent("1", "800"),
        percent("1", "0"),
    ]
    assert tuple(spark.range(1).select(*expressions).first()) == (
        Decimal("0.13"),
        Decimal("-0.13"),
        Decimal("0.13"),
        None,
    )


def test_full_days_between_truncates_toward_zero(check):
    start = timestamp_literal(datetime(2017, 10, 14, 12))
    cases = {
        datetime(2017, 10, 15, 11, 59, 59, 999999): 0,
        datetime(2017, 10, 15, 12): 1,
        datetime(2017, 10, 13): -1,
        datetime(2017, 12, 14, 12): 61,
        None: None,
    }
    check(lambda end: full_days_between(start, end), cases, "timestamp_ntz")


def test_month_label_uses_calendar_year(check):
    check(month_label, {datetime(2017, 12, 31, 23, 30): "2017-12"}, "timestamp_ntz")


def test_safe_cast_rounds_half_even_and_returns_null_on_overflow(check):
    check(
        lambda v: safe_cast(v, "double", "int"),
        {2.5: 2, 2.7: 3, -3.5: -4, 3e9: None},
        "double",
    )


def test_as_int_raises_on_32_bit_overflow_unless_wide(check):
    check(as_int, {2**31 - 1: 2**31 - 1, None: None}, "bigint")
    check(lambda count: as_int(count, wide=True), {2**31: 2**31}, "bigint")
    with pytest.raises(PySparkException, match="does not fit 32 bits: 2147483648"):
        check(as_int, {2**31: None}, "bigint")


def test_timestamp_parsing_is_strict(check):
    invalid = [
        "2018-02-30 10:00:00",
        "2018-09-01",
        "2018-9-1 10:00:00",
        "2018-09-01 10:00:00\n",
    ]
    valid = {"2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59)}
    check(text.to_moment, {**valid, **dict.fromkeys(invalid)})


def test_timestamps_with_offset_are_converted_to_utc(check):
    cases = {
        "2018-08-31 22:00:00-03:00": datetime(2018, 9, 1, 1),
        "2018-09-01 00:00:00-00:30": datetime(2018, 9, 1, 0, 30),
        "2018-09-01 00:00:00": None,
        "2018-09-01 00:00:00Z": None,
    }
    check(text.to_utc_moment, cases)


def test_number_parsing_is_strict(check):
    check(
        text.to_amount,
        {"-1.50": -1.5, **dict.fromkeys(["1,5", "1e3", "+1", ".5", "NaN"])},
    )
    check(text.to_integer, {"007": 7, **dict.fromkeys(["1.0", "2147483648"])})


def test_to_nearest_int_rounds_half_even_without_precision_loss(check):
    just_over_half = "2.5" + "0" * 60 + "1"
    cases = {"2.5": 2, "3.5": 4, "-2.50": -2, just_over_half: 3, "2147483647.5": None}
    check(text.to_nearest_int, cases)


def test_text_normalization_lowercases_trims_and_strips_nfc_and_nfd_accents(check):
    check(text.folded, dict.fromkeys([" SÃO PAULO", "são paulo"], "sao paulo"))


@fast_hypothesis_settings
@given(st.lists(st.lists(st.text(' a",\n\\é'), min_size=3, max_size=3), min_size=30))
def test_csv_fields_round_trip(spark, records):
    def to_csv_row(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return (buffer.getvalue().removesuffix("\r\n"),)

    lines_df = create_small_dataframe(spark, map(to_csv_row, records), "line string")
    split_df = lines_df.select(text.split_csv_record(col("line")).alias("fields"))
    parsed_df = split_df.select(
        size("fields"), *[text.get_csv_field("fields", n) for n in range(3)]
    )
    expected = [
        (3, *[field.strip(" ") or None for field in fields]) for fields in records
    ]
    assert list(map(tuple, parsed_df.collect())) == expected


def test_csv_split_rejects_malformed_quoting_and_handles_long_fields(check):
    # Synthetic records that are deliberately malformed.
    malformed = ['a,"b', 'a,b"', 'a,"b"c', 'a, "b"', 'a,"b""', None]
    long_field = 'a,"' + 'x"",' * 100_000 + '"'
    check(
        lambda v: array_size(text.split_csv_record(v)),
        {**dict.fromkeys(malformed), long_field: 2},
    )
