import itertools
import random

import pytest

from starmart.operators.trends import (
    forecast_next_year,
    add_one_step_forecasts,
    fit_robust_trend,
)
from tests.support.compare import sorted_rows
from tests.support.frames import make_df


def run_forecast(spark, values_by_month: dict[int, float]) -> list[tuple]:
    series = [
        (f"2024-{month:02d}", float(value)) for month, value in values_by_month.items()
    ]
    monthly_df = make_df(spark, "month string, n double", series)
    return sorted_rows(forecast_next_year(monthly_df, "n", 2024).drop("points"))


def test_full_year_forecast_matches_least_squares_fit(spark):
    values = [53, 49, 34, 37, 59, 64, 71, 102, 123, 175, 247, 858]
    forecast = run_forecast(spark, dict(enumerate(values, start=1)))
    assert forecast[0] == ("2025-01", pytest.approx(433.0454545455, abs=1e-9))
    assert forecast[11] == ("2025-12", pytest.approx(901.8916083916, abs=1e-9))


def test_forecast_extrapolates_downward_trend(spark):
    first_half = [204.79, 156.82, 189.81, 102.88, 175.79, 138.83]
    second_half = [164.78, 87.86, 211.79, 178.85, 179.81, 138.84]
    forecast = run_forecast(spark, dict(enumerate(first_half + second_half, start=1)))
    first_and_last = (forecast[0][1], forecast[11][1])
    assert first_and_last == pytest.approx((154.3462121212, 143.2481351981), abs=1e-9)


def test_partial_year_forecast_ignores_gaps_and_starts_in_january(spark):
    forecast = run_forecast(spark, {1: 10, 3: 20, 8: 30})
    assert forecast == [
        (f"2025-{n:02d}", pytest.approx(30 + 10 * n)) for n in range(1, 13)
    ]


def test_negative_forecasts_are_clipped_to_zero(spark):
    assert [value for _, value in run_forecast(spark, {1: 30, 2: 20, 3: 10})] == [
        0.0
    ] * 12


def test_single_month_produces_no_forecast(spark):
    assert run_forecast(spark, {5: 10}) == []


def test_one_step_forecast_excludes_current_observation(spark):
    points_df = make_df(spark, "t int, n int", [(1, 1), (2, 2), (3, 1000)])
    assert sorted_rows(add_one_step_forecasts(points_df, "n")) == [
        (3, 1000, 2, pytest.approx(3))
    ]


def least_absolute_error(values: list[int]) -> float:
    """Return the minimum L1 error by trying every point pair; an optimal line passes through one."""
    return min(
        sum(
            abs(y - (y1 + (y2 - y1) / (t2 - t1) * (t - t1)))
            for t, y in enumerate(values)
        )
        for (t1, y1), (t2, y2) in itertools.combinations(enumerate(values), 2)
    )


def test_robust_trend_minimizes_absolute_error(spark):
    rng = random.Random(3)
    series = {
        None: [0] * 30 + [1],
        "constant": [4] * 20,
        "two points": [9, 2],
        "surge": [2 * t + 5 for t in range(27)] + [900, 950, 0],
        "step": [0] * 15 + [10**7] * 15,
        "ties": [rng.choice([0, 0, 1, 2]) for _ in range(40)],
        **{
            f"noise {n}": [rng.randrange(60) + 3 * t for t in range(n)]
            for n in (3, 24, 25)
        },
    }
    points = [
        (name, t, y) for name, values in series.items() for t, y in enumerate(values)
    ]
    fits = fit_robust_trend(
        make_df(spark, "name string, t int, y int", points), "y", ["name"]
    ).collect()
    assert len(fits) == len(series)
    for name, total, slope, intercept, error in fits:
        values = series[name]
        assert total == sum(values)
        recomputed_error = sum(
            abs(y - slope * t - intercept) for t, y in enumerate(values)
        )
        assert error == pytest.approx(recomputed_error, abs=1e-6)
        assert error == pytest.approx(least_absolute_error(values), abs=1e-6)
