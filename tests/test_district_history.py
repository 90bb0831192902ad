"""Countrywide incidence, spells and revisions against plain Python that goes through the stored readings."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import pandas as pd
import pytest

from counterflow.plans import forecast, incidence, ingest
from tests.oracle import assert_same_rows

DAY = timedelta(days=1)


class Districts:
    """Daily maxima per district code, and the sums of the gains in the week before each day."""

    def __init__(self, readings: pd.DataFrame):
        self.days = defaultdict(dict)
        latest = {}
        for r in readings.itertuples():
            if r.rate > 0:
                day = r.observed_at.date()
                values = self.days[r.area_id].setdefault(day, [0, 0.0, 0, None])
                for i, value in enumerate((r.total, r.rate, round(r.total / r.rate * 100_000))):
                    values[i] = max(values[i], value)
                if r.observed_at >= latest.get((r.area_id, day), r.observed_at):
                    latest[r.area_id, day] = r.observed_at
                    values[3] = r.area_name
        self.week = defaultdict(dict)
        for code, days in self.days.items():
            gains = {d: (v[0] - days[d - DAY][0], v[1] - days[d - DAY][1]) for d, v in days.items() if d - DAY in days}
            for day in sorted(days):
                past = [gains[day - n * DAY] for n in range(1, 8) if day - n * DAY in gains]
                if past:
                    rate = round(sum(g[1] for g in past) + 0.0, 1)
                    self.week[code][day] = (days[day][3], sum(g[0] for g in past), rate)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def readings(tables):
    return pd.read_parquet(f"{tables}/district_counts.parquet")


def check(actual, rows):
    assert len(rows) > 0
    assert_same_rows(actual, pd.DataFrame(rows, columns=actual.columns))


def test_countrywide_incidence(spark, tables, readings):
    areas, rows = Districts(readings).days, []
    for day in sorted(set().union(*areas.values())):
        count = cases = people = 0
        for days in areas.values():
            past = [d for d in days if d < day - 7 * DAY]
            if past:
                now = days[max(d for d in days if d < day)]
                count, cases, people = count + 1, cases + now[0] - days[max(past)][0], people + now[2]
        if count:
            rows.append((day, count, cases, people, cases * 100_000 / people if people else None))
    check(incidence.countrywide_incidence(spark, tables).toPandas(), rows)


def test_high_incidence_spells(spark, tables, readings):
    rows = []
    for code, week in Districts(readings).week.items():
        spell = []
        for day, (name, _, value) in [*week.items(), (date.max, (None, 0, 0.0))]:
            if value >= 100:
                spell.append((day, value, name))
            elif spell:
                peak = max(v for _, v, _ in spell)
                first, last = spell[0][0], spell[-1][0]
                rows.append((code, first, last, (last - first).days + 1, spell[-1][2], peak,
                             min(d for d, v, _ in spell if v == peak), last == max(week)))
                spell = []
    check(incidence.high_incidence_spells(spark, tables).toPandas(), rows)


def test_incidence_revisions(spark, tables, readings):
    landed = ingest.load_district_archives(spark, tables).toPandas()
    before, after = Districts(readings).week, Districts(pd.concat([readings, landed])).week
    rows = []
    for code, week in after.items():
        for day, (name, cases, value) in week.items():
            if code in before and before[code] and day <= max(before[code]):
                _, old_cases, old_value = before[code].get(day, (None, None, None))
                if (old_cases, old_value) != (cases, value):
                    rows.append((code, day, name, old_cases, cases, old_value, value))
    check(incidence.incidence_revisions(spark, tables).toPandas(), rows)


def test_forecast_report_accuracy(spark, tables):
    history = pd.read_parquet(f"{tables}/progress_history.parquet").sort_values("reported_at")
    daily, reached, rows = defaultdict(dict), {}, []
    for r in history.itertuples():
        values = [None if pd.isna(v) else int(v) for v in (r.population, r.started)]
        daily[r.region_id][r.reported_at.date()] = values
        if None not in values and values[1] >= values[0]:
            reached.setdefault(r.region_id, r.reported_at.date())
    for region, days in daily.items():
        for day, (population, started) in days.items():
            if day - 28 * DAY in days:
                before, left, done = days[day - 28 * DAY][1], None, None
                if None not in (population, started, before) and started != before:
                    top, gain = (population - started) * 28, started - before
                    left = abs(top) // abs(gain) * (1 if (top < 0) == (gain < 0) else -1)
                    number = day.toordinal() + 1 + left
                    done = date.fromordinal(number) if 1 <= number <= date.max.toordinal() else None
                met = reached.get(region)
                rows.append((region, day, left, str(done), met, (done - met).days if done and met else None))
    actual = forecast.forecast_report_accuracy(spark, tables).toPandas()
    check(actual.assign(done_date=actual["done_date"].map(str)), rows)  # pandas has no times that far ahead
