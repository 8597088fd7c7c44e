"""Test column expressions against Python string methods and exact fraction arithmetic."""

from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from rxlantern.functions import amounts, scores, text
from rxlantern.runtime import create_local_df

TEXTS = st.lists(
    st.text(
        "abzABZéÉñÑøßǆж日 -/'.0129" + text.WHITE_SPACE + "\N{ZERO WIDTH SPACE}😀",
        max_size=12,
    ),
    min_size=50,
)


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(expression).collect()
    ]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(values=TEXTS)
def test_title_case_and_strip_match_python(spark, values):
    rows = [(value,) for value in values]
    expression = array(text.title_case(col("x")), text.strip(col("x")))
    assert evaluate(spark, expression, "x string", rows) == [
        [v.title(), v.strip()] for v in values
    ]


def test_title_case_and_strip_handle_long_text_and_preserve_null(spark):
    long_text = "\xa0" + "ob/gyn 24h " * 20_000
    normalized = text.title_case(text.strip(col("x")))
    assert evaluate(spark, normalized, "x string", [(long_text,), (None,)]) == [
        long_text.strip().title(),
        None,
    ]


def test_ratios_round_ties_half_even_and_half_up(spark):
    ratios = [
        (numerator, denominator)
        for denominator in (7, 32, 160, 800, 4000)
        for numerator in range(denominator + 1)
    ]
    numerator = col("top")
    denominator = col("bottom")
    expression = array(
        amounts.ratio_half_even(numerator, denominator, 4),
        amounts.ratio_half_up(numerator, denominator, 4),
    )
    exact = [Fraction(*ratio) * 10_000 for ratio in ratios]
    expected = [[round(x) / 10_000, floor(x + Fraction(1, 2)) / 10_000] for x in exact]
    assert evaluate(spark, expression, "top bigint, bottom bigint", ratios) == expected


def test_sum_dollars_is_exact(spark):
    costs_df = create_local_df(
        spark, [(0.1,), (0.2,), (1e12,), (0.07,), (-1e12,)], "cost double"
    )
    assert costs_df.agg(amounts.sum_dollars("cost")).first()[0] == 0.37
    assert costs_df.limit(0).agg(amounts.sum_dollars("cost")).first()[0] == 0


def test_format_plain_number_avoids_scientific_notation_and_precision_loss(spark):
    numbers = [998_393_460.0, 12_345_678.91, 1e22, 0.0001, -2.5e-12, 4.0, 0.0]
    rows = [(x,) for x in [*numbers, float("nan"), None]]
    *formatted, nan_result, null_result = evaluate(
        spark, text.format_plain_number(col("x")), "x double", rows
    )
    assert formatted[:2] == ["998393460.0", "12345678.91"] and "E" not in "".join(
        formatted
    )
    assert [Decimal(s) for s in formatted] == [Decimal(repr(x)) for x in numbers]
    assert nan_result is None and null_result is None


def test_percent_label_rounds_half_to_even(spark):
    rows = [(0.0,), (0.425,), (0.1225,), (0.1235,), (1.0,), (None,)]
    labels = evaluate(spark, text.percent_label(col("x")), "x double", rows)
    assert labels == ["0.0%", "42.5%", "12.2%", "12.4%", "100.0%", None]


def test_recency_score_defaults_to_one_outside_last_four_years(spark):
    years = [(y,) for y in (-(2**31), 2018, 2019, 2020, 2021, 2022, 2023)]
    year = col("year")
    assert evaluate(spark, scores.recency_score(year), "year int", years) == [
        1,
        1,
        1,
        2,
        3,
        4,
        1,
    ]
    assert evaluate(spark, scores.recency_score(year, 2023), "year int", years)[
        -3:
    ] == [2, 3, 4]


def test_brand_share_is_clipped_and_null_for_zero_claims(spark):
    share = scores.brand_share(col("brand"), col("claims"))
    rows = [(1, 32), (-1, 4), (5, 4), (0, 0)]
    assert evaluate(spark, share, "brand int, claims int", rows) == [
        0.0312,
        0.0,
        1.0,
        None,
    ]


def test_trend_thresholds_are_inclusive(spark):
    rows = [(10.0,), (9.99,), (-9.99,), (-10.0,), (None,)]
    trends = evaluate(spark, scores.classify_trend(col("x")), "x double", rows)
    assert trends == ["Growing", "Stable", "Stable", "Declining", "Single Year"]


@pytest.mark.parametrize(
    ("gap", "specialty", "cap", "rate"),
    [
        (-1, "Endocrinology", 0.35, 0.322),
        (2, "Cardiology", 0.3, 0.3),
        (3, "Family Practice", 0.35, 0.21),
        (3, "Neurology", 0.35, 0.18),
        (4, None, 0.35, 0.126),
    ],
)
def test_recovery_rate(spark, gap, specialty, cap, rate):
    expression = scores.recovery_rate(col("gap"), col("specialty"), cap)
    assert evaluate(
        spark, expression, "gap int, specialty string", [(gap, specialty)]
    ) == [rate]
