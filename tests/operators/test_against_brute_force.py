"""Compare operators that split skewed groups against brute-force reference implementations."""

import itertools
import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starmart.functions.times import minutes_interval
from starmart.operators.components import (
    components_by_shared_value,
    connected_components,
)
from starmart.operators.intervals import (
    lookup_covering_span,
    daily_peak_overlap,
    merge_spans,
)
from starmart.operators.medians import exact_median
from starmart.operators.sequences import collapse_runs, with_previous
from tests.support.compare import assert_same_rows, sort_nulls_first, sorted_rows
from tests.support.frames import make_df
from tests.support.groups import find_connected_components

# Start just before the Unix epoch, where day and hour offsets change sign.
BASE_TIMESTAMP = datetime(1969, 12, 30, 20)


@pytest.fixture(params=[0, 1])
def draw(request):
    return random.Random(request.param)


def to_test_timestamp(tens_of_minutes: int) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=10 * tens_of_minutes)


def random_spans(rng, count: int) -> list[tuple[datetime, datetime]]:
    starts = [rng.randrange(600) for _ in range(count)]
    return [
        (
            to_test_timestamp(start),
            to_test_timestamp(start + rng.choices([1, 2, 150], [30, 30, 1])[0]),
        )
        for start in starts
    ]


def group_by_first(items) -> dict:
    groups = defaultdict(list)
    for key, *rest in items:
        groups[key].append(rest)
    return groups


def test_exact_median(spark, draw):
    groups = {
        None: [draw.lognormvariate(3, 1) for _ in range(500)],
        "one bucket": [100 + draw.random() / 100 for _ in range(51)],
        "far apart": [-1e9, 1e-9],
        "ties": [draw.choice([None, -1.0, 0.0, 2.0]) for _ in range(40)],
        "single": [7.0, None],
        "nothing": [None, None],
    }
    expected = []
    for name, values in groups.items():
        non_null_values = [value for value in values if value is not None]
        expected.append(
            (
                name,
                len(values),
                statistics.median(non_null_values) if non_null_values else None,
            )
        )
    data = [(name, value) for name, values in groups.items() for value in values]
    medians_df = exact_median(
        make_df(spark, "name string, v double", data), ["name"], "v"
    )
    assert_same_rows(sorted_rows(medians_df), sort_nulls_first(expected))


def test_with_previous_across_block_boundaries(spark, draw):
    data = [
        (key, position, draw.choice([None, 1, 2]))
        for key in "ab"
        for position in draw.sample(range(90), 40)
    ]
    expected = [
        (key, position, value, previous[1])
        for key, items in group_by_first(data).items()
        for previous, (position, value) in itertools.pairwise(
            [(None, None), *sorted(items)]
        )
    ]
    df = make_df(spark, "key string, at int, value int", data)
    result_df = with_previous(df, ["key"], F.floor(F.col("at") / 4), ["at"], "value")
    assert sorted_rows(result_df) == sort_nulls_first(expected)


def test_collapse_runs(spark, draw):
    data = [
        (key, to_test_timestamp(offset), draw.choice([None, None, None, "x"]))
        for key, count in enumerate([120, 10, 1])
        for offset in draw.sample(range(200), count)
    ]
    expected = []
    for key, items in group_by_first(data).items():
        runs = [
            next(run)
            for _, run in itertools.groupby(sorted(items), lambda item: item[1])
        ]
        ends = [start for start, _ in runs[1:]] + [None]
        expected += [
            (key, i + 1, value, start, ends[i]) for i, (start, value) in enumerate(runs)
        ]
    df = make_df(spark, "key int, at timestamp_ntz, value string", data)
    assert sorted_rows(collapse_runs(df, "key", "at", ["value"])) == sort_nulls_first(
        expected
    )


def test_merge_spans(spark, draw):
    data = [(draw.choice([1, 1, 1, 2]), *span, 1) for span in random_spans(draw, 120)]
    expected = []
    for key, spans in group_by_first(data).items():
        merged = []
        for start, end, _ in sorted(spans):
            if merged and start <= merged[-1][2] + timedelta(minutes=30):
                merged[-1] = (
                    key,
                    merged[-1][1],
                    max(merged[-1][2], end),
                    merged[-1][3] + 1,
                )
            else:
                merged.append((key, start, end, 1))
        expected += merged
    df = make_df(spark, "key int, start timestamp_ntz, end timestamp_ntz, n int", data)
    assert sorted_rows(merge_spans(df, "key", "n", minutes_interval(30))) == sorted(
        expected
    )


def test_daily_peak_overlap(spark, draw):
    spans = random_spans(draw, 300)
    negated_overlaps = [
        (ts.date(), -sum(start <= ts < end for start, end in spans), ts)
        for ts, _ in spans
    ]
    expected = [
        (day, len(starts), -min(starts)[0], min(starts)[1])
        for day, starts in group_by_first(negated_overlaps).items()
    ]
    df = make_df(spark, "start timestamp_ntz, end timestamp_ntz", spans)
    assert sorted_rows(daily_peak_overlap(df)) == sorted(expected)


def test_lookup_covering_span(spark, draw):
    def to_date(offset: int) -> date:
        return date(2024, 1, 1) + timedelta(days=offset)

    starts = [10 * draw.randrange(-5, 40) for _ in range(60)]
    spans = [
        (
            draw.choice([None, 1, 1, 2]),
            to_date(start),
            to_date(start + draw.choice([-3, 0, 1, 9, 70])),
            value,
        )
        for value, start in enumerate(starts)
    ] + [(2, to_date(-400), None, -1)]
    points = [
        (key, to_date(offset)) for key in (None, 1, 2, 3) for offset in range(366)
    ]

    def get_expected_value(key: int | None, as_of: date) -> int | None:
        matches = [
            (s, v) for k, s, e, v in spans if k == key and s <= as_of < (e or date.max)
        ]
        return max(matches)[1] if matches and key is not None else None

    result_df = lookup_covering_span(
        make_df(spark, "key int, day date", points),
        make_df(spark, "key int, start date, end date, value int", spans),
        "key",
        "value",
        2024,
    )
    assert sorted_rows(result_df) == sort_nulls_first(
        (*point, get_expected_value(*point)) for point in points
    )


def test_connected_components_on_chains_stars_and_random_edges(spark, draw):
    shuffled_nodes = draw.sample(range(1000, 1200), 200)
    edges = [
        *itertools.pairwise(range(200)),
        *itertools.pairwise(shuffled_nodes),
        *((2999, leaf) for leaf in range(2900, 2999)),
        *((draw.randrange(-150, 0), draw.randrange(-150, 0)) for _ in range(70)),
        (5000, 5000),
    ]
    expected = [
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    ]
    result_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert sorted_rows(result_df) == sorted(expected)


def test_components_by_shared_value(spark, draw):
    node_value_pairs = [
        *((node, -1) for node in range(100, 200)),
        *((draw.randrange(130), draw.randrange(90)) for _ in range(160)),
        *[(500, -2), (500, -2), (501, None), (502, None), (None, -1), (None, -2)],
    ]
    nodes_by_value = group_by_first(
        pair[::-1] for pair in set(node_value_pairs) if None not in pair
    )
    linked_groups = [
        [node for (node,) in nodes]
        for nodes in nodes_by_value.values()
        if len(nodes) > 1
    ]
    df = make_df(spark, "holder int, value int", node_value_pairs)
    result_df = components_by_shared_value(df, "holder", "value")
    assert sorted_rows(result_df) == sorted(
        find_connected_components(linked_groups).items()
    )
