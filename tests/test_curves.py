"""Daily cases without gaps, and growth phases, against brute force. All curves are made up."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations
from math import log

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from counterflow.operators.curves import gapless_daily_cases, growth_phases, rising, split_phases

FIRST = date(2022, 1, 1)


@given(st.lists(st.integers(0, 50), min_size=1, max_size=14))
def test_rising_is_the_closest_series_that_never_falls(values):
    sums = np.concatenate([[0], np.cumsum(values)])
    expected = [max(min((sums[end + 1] - sums[start]) / (end + 1 - start) for end in range(i, len(values)))
                    for start in range(i + 1)) for i in range(len(values))]
    assert rising(np.array(values)) == pytest.approx(expected)


def every_split(size, least):
    for count in range(1, size // least + 1):
        for starts in combinations(range(least, size - least + 1), count - 1):
            starts = [0, *starts]
            if all(b - a >= least for a, b in zip(starts, starts[1:])):
                yield starts


def cost(y, starts):
    total = 0.0
    for start, end in zip(starts, [*starts[1:], len(y)]):
        line = np.polyfit(np.arange(start, end), y[start:end], 1)
        total += ((y[start:end] - np.polyval(line, np.arange(start, end))) ** 2).sum() + 1
    return total


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(-3, 3), min_size=1, max_size=16))
def test_phases_cost_least_then_are_fewest_then_begin_earliest(steps):
    y = np.cumsum(steps).astype(float)
    splits = [(cost(y, starts), starts) for starts in every_split(len(y), 3)]
    if not splits:
        assert split_phases(y, least=3) == []
        return
    least = min(splits)[0]
    expected = min((len(starts), starts) for total, starts in splits if total <= least + 1e-6)[1]
    assert split_phases(y, least=3) == expected


def readings(spark, rows):
    return spark.createDataFrame([(area, FIRST + timedelta(days=day), total) for area, day, total in rows],
                                 "area_id long, day date, total long")


def test_gaps_are_bridged_and_falls_levelled(spark):
    rows = [(1, 0, 10), (1, 0, 8), (1, 1, 20), (1, 2, 14), (1, 5, 23), (2, 0, 5), (None, 0, 1), (3, 0, None), (3, 1, None)]
    found = [(r.area_id, (r.day - FIRST).days, r.reported_total, r.corrected_total, r.new_cases)
             for r in gapless_daily_cases(readings(spark, rows)).orderBy("area_id", "day").collect()]
    assert found == [(1, 1, 20, 17.0, 7.0), (1, 2, 14, 17.0, 0.0), (1, 3, None, 19.0, 2.0), (1, 4, None, 21.0, 2.0),
                     (1, 5, 23, 23.0, 2.0)]
    assert gapless_daily_cases(readings(spark, rows).limit(0)).count() == 0


def test_a_wave_turns_where_cases_stop_doubling(spark):
    new = [round(100 * 2 ** (min(day, 60 - day) / 5)) for day in range(61)]
    rows = [(1, day, sum(new[:day + 1])) for day in range(61)] + [(2, day, 7) for day in range(30)] + [(3, 0, 1), (3, 12, 9)]
    found = growth_phases(gapless_daily_cases(readings(spark, rows))).orderBy("area_id", "first_day").collect()
    assert {r.area_id for r in found} == {1, 2}
    wave = [r for r in found if r.area_id == 1]
    assert wave[0].doubling_days == pytest.approx(5, rel=0.05) and wave[-1].doubling_days == pytest.approx(-5, rel=0.05)
    assert wave[0].first_day == FIRST + timedelta(days=7) and wave[-1].last_day == FIRST + timedelta(days=60)
    assert all(b.first_day - a.last_day == timedelta(days=1) for a, b in zip(wave, wave[1:]))
    assert all(r.doubling_days == pytest.approx(log(2) / r.slope) for r in wave)
    still = [r for r in found if r.area_id == 2]
    assert [(r.slope, r.doubling_days) for r in still] == [(0.0, None)]
