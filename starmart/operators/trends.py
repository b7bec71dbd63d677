"""Linear trend fitting and forecasting. Use `by` columns to fit many series in one job."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_label
from starmart.functions.numbers import snap_to_zero

MIN_POINTS = 2
_BISECTION_ITERATIONS = 64


def add_period_index(
    series: DataFrame, period: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number each series' observed periods consecutively as `t` = 1..n, ignoring gaps."""
    return series.withColumn(
        "t", F.row_number().over(Window.partitionBy(*by).orderBy(period))
    )


def fit_linear_trend(
    points: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit `value = slope * t + intercept` by least squares to each series of two or more points.

    Also returns the number of `points` and the `total` of their values.
    """
    y, t = F.col(value).cast("double"), F.col("t")
    return (
        points.groupBy(*by)
        .agg(
            F.count("*").cast("int").alias("points"),
            F.sum(value).alias("total"),
            F.regr_slope(y, t).alias("slope"),
            F.regr_intercept(y, t).alias("intercept"),
        )
        .filter(F.col("points") >= MIN_POINTS)
    )


def _predict_non_negative(slope: Column, intercept: Column, t: Column) -> Column:
    return snap_to_zero(F.greatest(slope * t + intercept, F.lit(0.0)))


def project_trend(
    fits: DataFrame, output_col: str, first_month: date, horizon: int = 12
) -> DataFrame:
    """Extrapolate each fitted trend into one row per `month`, with `output_col` floored at 0.

    The step after the last observed point is always labelled `first_month`, even if the series
    ended earlier.
    """
    step = F.col("_step")
    forecast = _predict_non_negative(
        F.col("slope"), F.col("intercept"), F.col("points") + step
    )
    return (
        fits.withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("month", month_label(F.add_months(F.lit(first_month), step - 1)))
        .withColumn(output_col, forecast)
        .drop("_step")
    )


def forecast_next_year(
    monthly: DataFrame, value: str, year: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return `forecast_<value>` for the 12 months after `year`, with each series' `points`."""
    output_col = f"forecast_{value}"
    fits = fit_linear_trend(add_period_index(monthly, "month", by), value, by)
    return project_trend(fits, output_col, date(year + 1, 1, 1)).select(
        *by, "month", "points", output_col
    )


def add_one_step_forecasts(
    points: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each series from its third point on, with `previous` and a one-step `forecast`."""
    y, t = F.col(value).cast("double"), F.col("t")
    window = Window.partitionBy(*by).orderBy("t")
    history = window.rowsBetween(Window.unboundedPreceding, -1)
    forecast = _predict_non_negative(
        F.regr_slope(y, t).over(history), F.regr_intercept(y, t).over(history), t
    )
    predicted = points.withColumns(
        {"previous": F.lag(value).over(window), "forecast": forecast}
    )
    return predicted.filter(t > MIN_POINTS)


def fit_robust_trend(
    points: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a least absolute deviations (LAD) line, which is robust to outliers.

    Returns `total`, `slope`, `intercept` and `total_abs_error`. Each series has one point per
    integer `t` in a calendar range, and is collected into an array of that length.

    For any slope, the optimal intercept is the median residual, and the resulting error is convex
    in the slope. The error decreases as long as the points above the line are later in time than
    those below it, so the slope is found by bisection on that condition.
    """
    series = F.col("_series")
    median_index = F.floor(F.size("_series") / 2).cast("int")

    def sorted_residuals(slope: Column) -> Column:
        return F.sort_array(
            F.transform(
                series,
                lambda p: F.struct((p.y - slope * p.t).alias("r"), p.t.alias("t")),
            )
        )

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def make_bounds(low: Column, high: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"))

    def bisect_bounds(bounds: Column, _: Column) -> Column:
        midpoint = (bounds.low + bounds.high) / 2
        signed_times = F.transform(
            sorted_residuals(midpoint),
            lambda p, rank: F.signum(2 * rank + 1 - F.size(series)) * p.t,
        )
        upper_half = F.when(
            sum_array(signed_times) > 0, make_bounds(midpoint, bounds.high)
        )
        return upper_half.otherwise(make_bounds(bounds.low, midpoint))

    y = F.col(value).cast("double")
    y_range = F.col("_reach")
    iterations = F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS))
    abs_errors = F.transform(
        series, lambda p: F.abs(p.y - F.col("slope") * p.t - F.col("intercept"))
    )
    return (
        points.groupBy(*by)
        .agg(
            F.sum(value).alias("total"),
            (F.max(y) - F.min(y)).alias("_reach"),
            F.sort_array(F.collect_list(F.struct("t", y.alias("y")))).alias("_series"),
        )
        .filter(F.size(series) >= MIN_POINTS)
        .withColumn(
            "slope",
            F.aggregate(iterations, make_bounds(-y_range, y_range), bisect_bounds).high,
        )
        .withColumn(
            "intercept", F.get(sorted_residuals(F.col("slope")), median_index).r
        )
        .select(
            *by,
            "total",
            "slope",
            "intercept",
            sum_array(abs_errors).alias("total_abs_error"),
        )
    )
