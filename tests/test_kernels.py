"""Test the NumPy kernels against slow, exact reference implementations."""

import statistics
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rulewatch.operators import kernels

deterministic_settings = settings(derandomize=True, deadline=None, database=None)


@deterministic_settings
@given(st.lists(st.sampled_from([0, 1, 5, 30, 100]), min_size=1, max_size=40))
def test_change_points_match_exhaustive_search(values):
    def split(start, end):
        def mean_shift(cut):
            return Fraction(sum(values[start:cut]), cut - start) - Fraction(
                sum(values[cut:end]), end - cut
            )

        cut = max(
            range(start + 3, end - 2),
            key=lambda i: (i - start) * (end - i) * mean_shift(i) ** 2,
            default=None,
        )
        return (
            split(start, cut) + split(cut, end)
            if cut and abs(mean_shift(cut)) > 10.000001
            else [(start, end - start)]
        )

    segments = kernels.detect_change_points(np.array(values, dtype=float), 3, 10.000001)
    assert [(segment["start"], segment["size"]) for segment in segments] == split(
        0, len(values)
    )


@deterministic_settings
@given(
    st.dictionaries(
        st.integers(0, 12).map(lambda power: 2.0**power),
        st.sampled_from([1, 2, 60]),
        min_size=1,
    )
)
def test_weighted_clipping_matches_clipping_individual_values(counts):
    inliers, previous = [
        value for value, count in counts.items() for _ in range(count)
    ], None
    while inliers != previous:
        mean, stddev, previous = (
            statistics.fmean(inliers),
            statistics.pstdev(inliers),
            inliers,
        )
        inliers = [value for value in inliers if abs(value - mean) <= 3 * stddev + 1e-6]
    actual = kernels.clip_outliers(
        np.array(list(counts)), np.array(list(counts.values())), 3, 1e-6
    )
    assert actual == pytest.approx((len(inliers), mean, stddev))


@deterministic_settings
@given(
    st.lists(
        st.dictionaries(st.integers(0, 7), st.integers(0, 2), min_size=1),
        min_size=2,
        max_size=6,
    ),
    st.sampled_from([(0, 1), (0.1, 0.01), (99.99, 1e-9)]),
)
def test_correlations_handle_gaps_constant_values_and_low_variance(steps, scale):
    series = [
        {day: scale[0] + step * scale[1] for day, step in sorted(points.items())}
        for points in steps
    ]
    expected = {}
    for (i, left), (j, right) in combinations(enumerate(series), 2):
        x, y = (
            [side[day] - scale[0] for day in sorted(left.keys() & right)]
            for side in (left, right)
        )
        if (
            len(x) >= 3
            and len(set(x)) > 1
            and len(set(y)) > 1
            and statistics.correlation(x, y) >= 0.7
        ):
            expected[i, j, len(x)] = statistics.correlation(x, y)
    tile = {
        "rule_id": range(len(series)),
        "days": [
            [date(2000, 1, 1) + timedelta(days=day) for day in points]
            for points in series
        ],
        "values": [list(map(float, points.values())) for points in series],
        **dict.fromkeys(["block", "low_block", "high_block"], [0] * len(series)),
    }
    actual = [
        tuple(row.values())
        for row in kernels.find_correlated_pairs(pa.table(tile), 3, 0.7).to_pylist()
    ]
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected)


def test_forecast_preserves_trend_and_seasonality_despite_spikes_and_gaps():
    days = np.arange(-70, 14)
    expected = 1e6 * 1.01**days * np.where(days % 7 < 2, 0.4, 1)
    is_observed = (days < 0) & (days % 10 != 0)
    counts = np.where(days == -3, 0, np.where(days == -22, expected * 9, expected))[
        is_observed
    ].astype(np.int64)
    assert kernels.forecast_counts(
        days[is_observed], counts, 14, 14, 56
    ) == pytest.approx(expected[-14:], rel=1e-3)


def test_old_observations_can_affect_forecast():
    days = np.array([day for day in range(-400, 0) if day % 7 or day < -300])
    forecasts = [
        kernels.forecast_counts(days, np.where(days % 7, 100, old_count), 1, 14, 56)[0]
        for old_count in (100, 20)
    ]
    assert forecasts == pytest.approx([100, 20])
