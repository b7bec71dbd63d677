from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions.numbers import (
    parse_integer,
    parse_money,
    meets_min_ratio,
    sum_money,
)
from tests.support.compare import rows
from tests.support.frames import evaluate_column_function, make_df


def test_parse_money_rounds_to_cents_half_away_from_zero(spark):
    expected = {
        " 2.35 ": "2.35",
        "11.125": "11.13",
        "-11.125": "-11.13",
        "0.005": "0.01",
        "0.0049": "0.00",
        "+.5": "0.50",
        "7.": "7.00",
        "1.5E2": "150.00",
        "0e99": "0.00",
        "1e-999999999": "0.00",
        "9999999999999999.99": "9999999999999999.99",
    }
    assert evaluate_column_function(spark, parse_money, expected) == {
        k: Decimal(v) for k, v in expected.items()
    }


def test_parse_money_returns_null_for_invalid_input(spark):
    # Synthetic malformed amounts.
    invalid = ["", ".", "abc", "$4", "1,5", "1 2", "1d", "5\n", None]
    invalid += ["NaN", "Infinity", "1e999999999"]
    too_large = ["1e16", "9999999999999999.995"]
    assert set(
        evaluate_column_function(spark, parse_money, invalid + too_large).values()
    ) == {None}


def test_parse_integer_accepts_only_signed_64_bit_integers(spark):
    expected = {
        " 12 ": 12,
        "+5": 5,
        "007": 7,
        str(-(2**63)): -(2**63),
        str(2**63 - 1): 2**63 - 1,
    }
    expected |= dict.fromkeys([str(2**63), "1.0", "1e3", "one", "", "-", "\t1", "١"])
    assert evaluate_column_function(spark, parse_integer, expected) == expected


def test_meets_min_ratio_threshold_is_inclusive(spark):
    def meets_threshold(count):
        return meets_min_ratio(count, F.lit(20), 0.95)

    assert evaluate_column_function(spark, meets_threshold, [18, 19, 20], "bigint") == {
        18: False,
        19: True,
        20: True,
    }


def test_sum_money_returns_zero_for_all_null_input(spark):
    costs = make_df(spark, "cost decimal(18,2)", [(None,)])
    assert rows(costs.agg(sum_money("cost"))) == [(Decimal("0.00"),)]
