"""Test the column expressions. The malformed dates and amounts are synthetic test data."""

import math
import random
import re
from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronlens.functions import calendar
from patronlens.functions.fingerprint import fingerprint
from patronlens.functions.money import money_add, money_sum
from patronlens.functions.parsing import finite_or_null, parse_date, parse_number
from tests.support import make_df


def parse_texts(spark, parser, texts) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", parser(F.col("text"))).collect())


def test_parse_date_accepts_only_supported_formats(spark):
    valid = dict.fromkeys(
        ["3/7/2023", "03/07/2023", "2023-03-07", "  3/07/2023 "], date(2023, 3, 7)
    )
    valid |= {
        "2/29/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date(1, 1, 1),
    }
    invalid = [
        None,
        "",
        " ",
        "2/29/2023",
        "2/30/2022",
        "13/1/2022",
        "0/1/2022",
        "6/7/22",
        "2022-07",
        "2022-7-1",
        "3/7/2023\n",
        "\t3/7/2023",
        "3/7/2023 10:00",
        "2023-03-07T00",
        "3/7/02023",
        "٣/٧/٢٠٢٣",
        "1/1/0000",
    ]
    assert parse_texts(spark, parse_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(r" ?[01]?[0-9]/[0-3]?[0-9]/[0-9]{3,5} ?", fullmatch=True),
        min_size=40,
    )
)
def test_parse_date_matches_python_date(spark, texts):
    def expected_date(text):
        month, day, year = re.findall(r"\d+", text)
        try:
            return date(int(year), int(month), int(day)) if len(year) == 4 else None
        except ValueError:
            return None

    assert parse_texts(spark, parse_date, texts) == {
        text: expected_date(text) for text in texts
    }


def test_amount_parsing_accepts_only_finite_decimals(spark):
    valid = {
        "7.5": 7.5,
        " +12.5000 ": 12.5,
        "1.25E+02": 125.0,
        "-3": -3.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e-2": 0.01,
    }
    invalid = [
        None,
        "",
        ".",
        "-",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "1,204.50",
        "$4",
        "1d",
        "1f",
        "0x1p3",
        "4\n",
    ]
    amounts = parse_texts(
        spark, lambda text: finite_or_null(parse_number(text)), [*valid, *invalid]
    )
    assert amounts == valid | dict.fromkeys(invalid)


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(3)
    amounts = [Decimal(rng.randrange(-(10**5), 10**9)) / 10_000 for _ in range(5000)]
    df = make_df(spark, "amount double", [(float(amount),) for amount in amounts])
    totals = {
        df.repartition(num_partitions).agg(money_sum("amount")).first()[0]
        for num_partitions in (1, 3, 17)
    }
    assert totals == {float(sum(amounts))}


def test_money_sum_preserves_small_amounts_in_large_totals(spark):
    df = make_df(spark, "amount double", [(5e11,)] * 8 + [(0.0001,)] * 5000)
    sort_orders = (F.asc("amount"), F.desc("amount"))
    # The limit keeps the optimizer from dropping the sort.
    totals = {
        df.orderBy(sort_order).limit(10_000).agg(money_sum("amount")).first()[0]
        for sort_order in sort_orders
    }
    assert totals == {4e12 + 0.5}


def test_money_sum_stays_accurate_beyond_integer_range(spark):
    assert spark.range(4096).agg(money_sum(F.lit(2.0**39))).first()[0] == 2.0**51


def test_money_sum_preserves_extreme_magnitudes(spark):
    df = make_df(
        spark,
        "size string, amount double",
        [
            ("tiny", 1e-300),
            ("tiny", 2e-300),
            ("huge", 1e307),
            ("huge", 1e307),
            ("none", None),
        ],
    )
    totals = dict(df.groupBy("size").agg(money_sum("amount")).collect())
    assert totals == {"tiny": 1e-300 + 2e-300, "huge": 2e307, "none": 0.0}
    assert df.select(money_add(F.lit(0.1), F.lit(0.2))).first()[0] == 0.3


def test_fingerprint_matches_distinct_semantics(spark):
    df = make_df(
        spark,
        "a string, b string, c double",
        [
            (None, "x", 1.0),
            ("x", None, 1.0),
            ("x", "", 1.0),
            ("", "x", 1.0),
            ("ab", "c", 1.0),
            ("a", "bc", 1.0),
            (None, None, None),
            (None, None, math.nan),
            (None, None, math.nan),
            ("z", "z", 0.0),
            ("z", "z", -0.0),
        ],
    )
    assert (
        df.select(fingerprint("a", "b", "c")).distinct().count()
        == df.distinct().count()
        == 9
    )


def test_month_serial_crosses_year_boundary(spark):
    df = make_df(spark, "day date", [(date(2020, 12, 31),)])
    next_month = calendar.month_start(calendar.month_serial(F.col("day")) + 1)
    labels = [
        calendar.year_month(next_month),
        calendar.month_label(next_month),
        calendar.day_name(next_month),
    ]
    assert tuple(df.select(next_month, *labels).first()) == (
        date(2021, 1, 1),
        "2021-01",
        "Jan 2021",
        "Friday",
    )
