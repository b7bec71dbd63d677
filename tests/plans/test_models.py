"""Test models against holdout months and simple baselines, and check for data leakage."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.plans.forecasting.queries import (
    robust_session_trend,
    seasonal_sessions_forecast,
)
from starmart.plans.models import queries
from starmart.plans.models.snapshots import fit_logistic_regression
from starmart.sources.layouts import REGISTRATIONS, SESSIONS, SUBSCRIPTIONS
from tests.support.compare import assert_same_rows, sort_nulls_first, rows, sorted_rows
from tests.support.frames import make_df
from tests.support.landing import select, write_landing
from tests.support.odd_rows import generate_edge_case_extracts

CHURN_SQL = """
    SELECT user_id, DATE '2025-01-01' - max(day) FILTER (day < '2025-01-01') AS idle,
           max(day) < '2025-01-01'
    FROM sessions WHERE user_id IS NOT NULL AND day BETWEEN '2024-10-01' AND '2025-01-31'
    GROUP BY user_id HAVING idle IS NOT NULL ORDER BY user_id
"""
PROSPECTS_SQL = """
    SELECT user_id, DATE '2025-01-01' - registered, coalesce(paid < '2025-03-01', false)
    FROM (SELECT user_id, min(registration_date) AS registered FROM registrations GROUP BY 1)
    LEFT JOIN (SELECT user_id, min(start_date) AS paid
               FROM subscriptions JOIN owners USING (user_registration_id)
               GROUP BY 1) USING (user_id)
    WHERE user_id IS NOT NULL AND year(registered) < 2025 AND coalesce(year(paid) > 2024, true)
    ORDER BY user_id
"""
USAGE_FEATURES_SQL = """
    SELECT user_id, count(*), coalesce(avg(played), 0), avg((isodow(day) > 5)::INT),
           avg((hour(start_datetime) >= 18)::INT)
    FROM sessions WHERE user_id IS NOT NULL AND year(day) = 2024 GROUP BY user_id ORDER BY user_id
"""
NEXT_PLANS_SQL = """
    SELECT user_registration_id,
           first(plan_id ORDER BY start_date, plan_id) FILTER (year(start_date) > 2024)
    FROM current_periods GROUP BY 1 HAVING year(min(start_date)) < 2025
"""
DAILY_COUNTS_SQL = """
    SELECT channel_name, day - DATE '2024-01-01', count(*) FROM named_sessions
    WHERE play_session_id IS NOT NULL AND day BETWEEN '2024-01-01' AND '2025-01-31' GROUP BY ALL
"""


def area_under_curve(scores, labels) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative (ties count half)."""
    scores, labels = np.array(scores), np.array(labels)
    negatives = np.sort(scores[~labels])
    ranks = [
        np.searchsorted(negatives, scores[labels], side) for side in ("left", "right")
    ]
    return np.mean(ranks) / len(negatives)


def load_daily_series(folder: str) -> dict:
    """Return daily session counts per channel for 2024 (366 days) and January 2025 (31 days)."""
    series = {}
    for channel, day, count in select(folder, DAILY_COUNTS_SQL):
        series.setdefault(channel, np.zeros(366 + 31))[day] = count
    return {channel: counts for channel, counts in series.items() if counts[:366].any()}


@pytest.fixture(scope="module")
def odd_without_future(tmp_path_factory):
    extracts = generate_edge_case_extracts(seed=1)
    for name, start_col in (
        (SESSIONS, "start_datetime"),
        (SUBSCRIPTIONS, "start_date"),
    ):
        extracts[name] = [
            row for row in extracts[name] if (row[start_col] or "").strip() < "2025"
        ]
    return write_landing(tmp_path_factory.mktemp("past"), extracts)


def test_churn_model_beats_idle_days_baseline_and_is_calibrated(spark, large_sample):
    users, idle_days, probs, labels = zip(
        *sorted_rows(queries.player_lapse_model(spark, large_sample))
    )
    assert list(zip(users, idle_days, labels)) == select(large_sample, CHURN_SQL)
    assert area_under_curve(probs, labels) >= area_under_curve(idle_days, labels)
    assert np.mean(probs) == pytest.approx(np.mean(labels), abs=0.1)


def test_propensity_model_matches_recency_baseline_and_is_calibrated(
    spark, large_sample
):
    predictions = sorted_rows(queries.subscription_propensity(spark, large_sample))
    users, days, probs, labels = zip(*predictions)
    assert list(zip(users, days, labels)) == select(large_sample, PROSPECTS_SQL)
    assert (
        area_under_curve(probs, labels)
        >= area_under_curve(np.negative(days), labels) - 0.01
    )
    assert np.mean(probs) == pytest.approx(np.mean(labels), abs=0.05)


@pytest.mark.parametrize(
    ("query", "facts"),
    [
        (queries.player_lapse_model, CHURN_SQL),
        (queries.subscription_propensity, PROSPECTS_SQL),
    ],
    ids=["lapse", "propensity"],
)
def test_edge_case_users_get_valid_probabilities(spark, odd, query, facts):
    users, days, probs, labels = zip(*sorted_rows(query(spark, odd)))
    assert list(zip(users, days, labels)) == select(odd, facts)
    assert all(0 <= prob <= 1 for prob in probs)


def test_logistic_regression_is_stable_with_heavily_duplicated_rows(spark):
    rng = Random(0)
    samples = [(x, rng.random() < x / 200) for x in range(200)]
    copy_index = F.explode(F.sequence(F.lit(1), F.lit(10_000)))
    df = make_df(spark, "x int, outcome boolean", samples)
    baseline_probs, duplicated_probs = (
        [
            prob
            for (prob,) in rows(
                df.select(fit_logistic_regression(train_df, [F.col("x")]))
            )
        ]
        for train_df in (df, df.withColumn("copy", copy_index))
    )
    assert duplicated_probs == pytest.approx(baseline_probs, abs=0.01)


def test_churn_probability_is_one_half_without_training_data(spark, tmp_path):
    folder = write_landing(
        tmp_path, {SESSIONS: [{"user_id": 1, "start_datetime": "2024-12-30"}]}
    )
    assert sorted_rows(queries.player_lapse_model(spark, folder)) == [(1, 2, 0.5, True)]


def test_churn_and_propensity_models_train_on_multi_year_history(spark, tmp_path):
    user_dates = {1: "2024-12-30", 2: "2021-03-10"}
    extracts = {
        SESSIONS: [
            {"user_id": user, "start_datetime": day} for user, day in user_dates.items()
        ],
        REGISTRATIONS: [
            {"user_registration_id": user, "user_id": user, "registration_date": day}
            for user, day in user_dates.items()
        ],
        SUBSCRIPTIONS: [
            {"user_registration_id": 2, "plan_id": 1, "start_date": "2021-04-15"}
        ],
    }
    folder = write_landing(tmp_path, extracts)
    # User 2 churned at 3 of 3 training cutoffs and subscribed at 1 of 1.
    assert sorted_rows(queries.player_lapse_model(spark, folder)) == [
        (1, 2, 4 / 5, True)
    ]
    assert sorted_rows(queries.subscription_propensity(spark, folder)) == [
        (1, 2, 2 / 3, False)
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.player_lapse_model,
        queries.subscription_propensity,
        queries.next_plan_recommendation,
        seasonal_sessions_forecast,
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, odd, odd_without_future, query
):
    with_future, past_only = (
        sorted_rows(query(spark, path)) for path in (odd, odd_without_future)
    )
    assert [row[:-1] for row in with_future] == [row[:-1] for row in past_only]


def within_cluster_sse(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def reference_k_means(points: np.ndarray, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 5, replace=False
    )
    for _ in range(60):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


def test_segment_sse_is_close_to_best_of_ten_k_means_runs(spark, sample):
    actual = sorted_rows(queries.player_segments(spark, sample))
    assert_same_rows([row[:-1] for row in actual], select(sample, USAGE_FEATURES_SQL))
    matrix = np.array(actual)
    points = np.column_stack([np.log1p(matrix[:, 1:3]), matrix[:, 3:5]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    min_sse = min(
        within_cluster_sse(points, reference_k_means(points, seed))
        for seed in range(10)
    )
    assert set(matrix[:, 5]) == set(range(5))
    assert within_cluster_sse(points, matrix[:, 5]) <= 1.2 * min_sse


def test_segments_do_not_depend_on_row_order(spark, odd, tmp_path):
    reversed_dir = write_landing(
        tmp_path, {SESSIONS: generate_edge_case_extracts(seed=1)[SESSIONS][::-1]}
    )
    first, second = (
        sorted_rows(queries.player_segments(spark, path))
        for path in (odd, reversed_dir)
    )
    assert_same_rows([row[:-1] for row in first], select(odd, USAGE_FEATURES_SQL))
    assert_same_rows(first, second)


@pytest.mark.parametrize("hours", [(10, 10, 10), (10, 10, 20)])
def test_fewer_distinct_players_than_segments(spark, tmp_path, hours):
    sessions = [
        {"user_id": n, "start_datetime": f"2024-05-01 {h}:00:00"}
        for n, h in enumerate(hours)
    ]
    actual = sorted_rows(
        queries.player_segments(spark, write_landing(tmp_path, {SESSIONS: sessions}))
    )
    assert [row[-1] for row in actual] == [int(hour == 20) for hour in hours]


def collect_recommendations(spark, folder: str) -> dict[int, list[int]]:
    actual = sorted_rows(queries.next_plan_recommendation(spark, folder))
    next_plans = select(folder, NEXT_PLANS_SQL)
    expected = [
        (key, rank, next_plan) for key, next_plan in next_plans for rank in (1, 2, 3)
    ]
    assert [
        (key, rank, next_plan) for key, rank, _, next_plan in actual
    ] == sort_nulls_first(expected)
    recommendations = {}
    for key, _, plan, _ in actual:
        recommendations.setdefault(key, []).append(plan)
    assert all(len(set(plans)) == 3 for plans in recommendations.values())
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, large_sample):
    recommended = collect_recommendations(spark, large_sample)
    history = select(
        large_sample, "SELECT plan_id FROM current_periods WHERE month < '2025'"
    )
    popular = [plan for (plan,), _ in Counter(history).most_common(3)]
    holdout = [
        (key, plan)
        for key, plan in select(large_sample, NEXT_PLANS_SQL)
        if plan is not None
    ]
    assert (
        np.mean(
            [(plan in recommended[key]) - (plan in popular) for key, plan in holdout]
        )
        >= 0.05
    )


def test_edge_case_registrations_get_three_distinct_plans(spark, odd):
    assert collect_recommendations(spark, odd)


def test_recommends_all_known_plans_with_few_plans_and_no_transitions(spark, tmp_path):
    past, future = "2024-01-01", "2025-01-01"
    periods = [(1, 7, past), (2, 8, past), (3, 8, past), (1, 9, future)]
    records = [
        dict(zip(("user_registration_id", "plan_id", "start_date"), row))
        for row in periods
    ]
    actual = queries.next_plan_recommendation(
        spark, write_landing(tmp_path, {SUBSCRIPTIONS: records})
    )
    assert sorted_rows(actual)[:3] == [(1, 1, 8, 9), (1, 2, 7, 9), (2, 1, 8, None)]


def test_seasonal_forecast_beats_linear_trend_baseline(spark, large_sample):
    series = load_daily_series(large_sample)
    days = np.arange(366 + 31)
    results = sorted_rows(seasonal_sessions_forecast(spark, large_sample))
    assert len(results) == 31 * len(series)
    assert all(
        actual == series[channel][365 + day.day] for channel, day, _, actual in results
    )
    baseline_error = sum(
        np.abs(
            np.polyval(np.polyfit(days[:366], counts[:366], 1), days[366:])
            - counts[366:]
        ).sum()
        for counts in series.values()
    )
    assert min(forecast for _, _, forecast, _ in results) >= 0
    assert (
        sum(abs(forecast - actual) for _, _, forecast, actual in results)
        <= 0.8 * baseline_error
    )


@pytest.mark.parametrize("extracts", ["sample", "odd"])
def test_robust_trend_minimizes_absolute_error_per_channel(spark, request, extracts):
    folder = request.getfixturevalue(extracts)
    t = np.arange(1, 367)
    series = load_daily_series(folder)
    trends = sorted_rows(robust_session_trend(spark, folder))
    assert len(trends) == len(series)
    for channel, session_count, slope, intercept, error in trends:
        counts = series[channel][:366]
        assert session_count == counts.sum()
        assert error == pytest.approx(np.abs(counts - slope * t - intercept).sum())
        i, j = np.triu_indices(366, 1)
        slopes = np.unique((counts[j] - counts[i]) / (j - i))
        residuals = counts - slopes[:, None] * t
        errors = np.abs(residuals - np.median(residuals, axis=1, keepdims=True)).sum(
            axis=1
        )
        assert error == pytest.approx(errors.min())


def test_flags_bots_but_not_humans_shared_accounts_or_duplicates(spark, tmp_path):
    rng = Random(5)

    def make_sessions(user_id: int, count: int, hour_fn, duration_fn) -> list[dict]:
        starts = [
            datetime(2024, 5, 1) + timedelta(days=rng.randrange(30), hours=hour_fn())
            for _ in range(count)
        ]
        ends = [start + timedelta(minutes=duration_fn()) for start in starts]
        return [
            {"user_id": user_id, "start_datetime": str(start), "end_datetime": str(end)}
            for start, end in zip(starts, ends)
        ]

    def sample_evening_hour() -> float:
        return rng.gauss(20, 2)

    def sample_any_hour() -> float:
        return rng.uniform(0, 24)

    def sample_duration() -> float:
        return rng.lognormvariate(3, 0.8)

    bots = make_sessions(1, 60, sample_any_hour, lambda: rng.gauss(1, 0.01))
    bots += make_sessions(2, 25, lambda: 4, lambda: 9)
    shared_account = make_sessions(3, 2000, sample_any_hour, sample_duration)
    duplicates = make_sessions(4, 1, sample_evening_hour, sample_duration) * 50
    humans = [
        row
        for user in range(10, 90)
        for row in make_sessions(user, user - 9, sample_evening_hour, sample_duration)
    ]
    folder = write_landing(
        tmp_path, {SESSIONS: bots + shared_account + duplicates + humans}
    )
    scores = queries.automated_play_detection(spark, folder).collect()
    assert {row.user_id for row in scores if row.is_automated} == {1, 2}
    assert len(scores) == 84


def test_edge_case_players_get_valid_automation_scores(spark, odd):
    users_sql = "SELECT DISTINCT user_id FROM sessions WHERE user_id IS NOT NULL AND day IS NOT NULL"
    scores = sorted_rows(
        queries.automated_play_detection(spark, odd).select("user_id", "score")
    )
    assert [row[:1] for row in scores] == sorted(select(odd, users_sql))
    assert all(0 <= score <= 1 for _, score in scores)


def test_monthly_sessions_are_split_by_automation_flag(spark, sample):
    scores_df = queries.automated_play_detection(spark, sample)
    flagged = [row.user_id for row in scores_df.filter("is_automated").collect()]
    expected_sql = f"""
        SELECT month, count(*), count(*) FILTER (NOT script), count(*) FILTER (script),
               count(DISTINCT user_id) FILTER (script)
        FROM (SELECT *, coalesce(user_id IN {flagged}, false) AS script FROM sessions)
        WHERE play_session_id IS NOT NULL AND year(day) = 2024 GROUP BY month ORDER BY month
    """
    actual = sorted_rows(queries.sessions_without_automation(spark, sample))
    assert flagged and actual == select(sample, expected_sql)
