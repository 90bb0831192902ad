"""Epidemic curves of the districts: daily cases without gaps or negative days, and phases of steady growth.

Readings are first combined to one total per district and day, so a district's curve holds one value per calendar day
however often its counter was read. Each curve is then worked on by one task.
"""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

PHASE_DAYS = 7
PHASE_COST = 1.0
EQUAL_COSTS = 1e-6


def rising(values: np.ndarray) -> np.ndarray:
    """The non-decreasing series with the least sum of squared differences from ``values``.

    Neighbouring stretches whose means fall are joined until none does; each stretch then takes its mean.
    """
    sums, counts = [], []
    for value in values.tolist():
        sums.append(value)
        counts.append(1)
        while len(sums) > 1 and sums[-2] * counts[-1] >= sums[-1] * counts[-2]:
            total, count = sums.pop(), counts.pop()
            sums[-1] += total
            counts[-1] += count
    return np.repeat(np.array(sums, float) / np.array(counts, float), counts)


def _by_district(rows: DataFrame) -> GroupedData:
    """The rows grouped by district, over as many tasks as the session sets: few bytes can be much work here."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "area_id").groupBy("area_id")


def _without_gaps(curve: pd.DataFrame) -> pd.DataFrame:
    curve = curve.sort_values("day")
    number = np.array(curve["day"], "datetime64[D]").astype(int)
    every = np.arange(number[0], number[-1] + 1)
    corrected = np.interp(every, number, rising(curve["total"]))
    reported = pd.Series(curve["total"].to_numpy(), number, "Int64").reindex(every)
    return pd.DataFrame({"area_id": curve["area_id"].iloc[0], "day": every.astype("datetime64[D]").astype(object),
                         "reported_total": reported.to_numpy(), "corrected_total": corrected,
                         "new_cases": np.diff(corrected, prepend=corrected[0])}).iloc[1:]


def gapless_daily_cases(with_population: DataFrame) -> DataFrame:
    """New cases of each district for every calendar day after its first daily total, up to its last; none is negative.

    A counter that was corrected downwards is levelled by the closest series that never falls (least squares); days
    without a reading lie on the straight line between their neighbours. ``reported_total`` is the day's highest
    reading, NULL on days without one. Readings without a district code or total are left out.
    """
    daily = (with_population.where(F.col("area_id").isNotNull() & F.col("total").isNotNull() & F.col("day").isNotNull())
             .groupBy("area_id", "day").agg(F.max("total").alias("total")))
    return _by_district(daily).applyInPandas(
        _without_gaps, "area_id bigint, day date, reported_total bigint, corrected_total double, new_cases double")


def _line(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distance from the least-squares line, and its slope, for each stretch that begins with ``y``."""
    y, x = y - y[0], np.arange(len(y), dtype=float)
    n = x + 1
    spread = np.maximum(n * (n * n - 1) / 12, 1)
    common = np.cumsum(x * y) - x / 2 * np.cumsum(y)
    distance = np.cumsum(y * y) - np.cumsum(y) ** 2 / n - common ** 2 / spread
    return np.maximum(distance, 0), common / spread


def split_phases(y: np.ndarray, least: int = PHASE_DAYS, each: float = PHASE_COST) -> list[int]:
    """Starts of the stretches of at least ``least`` values that cost least in total.

    A stretch costs its squared distance from its own line plus ``each``. Among splits whose costs are equal, up to
    rounding, the one with the fewest stretches counts, then the one whose starts come earliest.
    """
    size = len(y)
    if size < least:
        return []
    best, stretches = np.full(size + 1, np.inf), np.zeros(size + 1, int)
    best[size] = 0
    for start in range(size - least, -1, -1):
        costs = _line(y[start:])[0][least - 1:] + each + best[start + least:]
        end = int(costs.argmin())
        best[start], stretches[start] = costs[end], stretches[start + least + end] + 1
    # The same once more for each number of stretches, to find the fewest that cost no more.
    exact = np.full((stretches[0] + 1, size + 1), np.inf)
    exact[0, size] = 0
    for start in range(size - least, -1, -1):
        exact[1:, start] = (_line(y[start:])[0][least - 1:] + each + exact[:-1, start + least:]).min(axis=1)
    left = best[0] + EQUAL_COSTS
    count = int(np.argmax(exact[:, 0] <= left))
    starts = [0]
    for more in range(count - 1, 0, -1):
        costs = _line(y[starts[-1]:])[0][least - 1:] + each
        end = int(np.argmax(costs + exact[more, starts[-1] + least:] <= left))
        left -= costs[end]
        starts.append(starts[-1] + least + end)
    return starts


def _phases(curve: pd.DataFrame) -> pd.DataFrame:
    curve = curve.sort_values("day")
    weeks = np.convolve(curve["new_cases"], np.ones(7), "valid") if len(curve) >= 7 else np.zeros(0)
    y, days = np.log(np.maximum(weeks, 1)), curve["day"].to_numpy()[6:]
    starts = split_phases(y)
    found = [(curve["area_id"].iloc[0], days[start], days[end - 1], _line(y[start:end])[1][-1])
             for start, end in zip(starts, starts[1:] + [len(y)])]
    return pd.DataFrame(found, columns=["area_id", "first_day", "last_day", "slope"], dtype=object)


def growth_phases(daily_cases: DataFrame) -> DataFrame:
    """Phases of steady growth or decline of each district's weekly cases, from its gapless daily cases.

    Within a phase the logarithm of the last seven days' cases keeps to a line. ``slope`` is that line's rise per day,
    ``doubling_days`` the days in which cases double at this pace: negative where they halve, NULL where they stay.
    Districts with fewer than 13 days of cases have no phase.
    """
    phases = _by_district(daily_cases.select("area_id", "day", "new_cases")).applyInPandas(
        _phases, "area_id bigint, first_day date, last_day date, slope double")
    slope = F.round("slope", 6)
    return phases.select("area_id", "first_day", "last_day", slope.alias("slope"),
                         (F.lit(log(2)) / F.when(slope != 0, slope)).alias("doubling_days"))
