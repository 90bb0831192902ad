"""Incidence: from cumulative district readings to daily deltas and windowed sums.

The chain is ``implied_population -> daily_peak -> daily_delta`` followed by
either trailing totals up to a report day or the rolling seven-day incidence.

Two families of operators exist:

* the *per-name* forms (``daily_delta``, ``preceding_days``, ``rolling_incidence``)
  group by district name and code but pair days by code only. A renamed district
  therefore splits its sums by name, and two names on one day multiply pairs.
  The pairings are range frames over daily rows partitioned by ``area_id``
  (previous day; seven preceding days) rather than self-joins, so the readings
  are scanned and aggregated once and the work stays linear in the deltas.
* the *per-code* forms (``daily_delta_by_code``, ``rolling_incidence_by_code``)
  ignore names and use one window partitioned by ``area_id``: a lag for the
  delta and a range frame for the rolling sums, sharing one shuffle and one sort.

Daily rows are a pre-aggregate of the raw readings (one row per district and
day), so even a district that publishes every few seconds contributes only one
row per day to every shuffle after the first, map-side combined, aggregation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterflow.functions import day_of, round_even

DAILY_COLUMNS = ["total", "rate", "population", "area_name", "area_id", "day"]
INCIDENCE_COLUMNS = ["area_name", "area_id", "population", "total_diff", "incidence", "day"]


def population_of_reading(per: int = 100_000) -> Column:
    """The population that a reading's total and positive rate imply."""
    return round_even(F.col("total") / F.col("rate") * per).cast("bigint")


def implied_population(readings: DataFrame, per: int = 100_000) -> DataFrame:
    """Keep readings with a positive rate and add the population they imply.

    ``population = total / rate * per`` in double precision, rounded half to
    even; ``day`` is the calendar date of ``observed_at`` as written (no zone).
    """
    return (
        readings.where(F.col("rate") > 0)
        .select(
            "area_name", "total", "rate", "area_id", "observed_at", "batch_id",
            population_of_reading(per).alias("population"),
            day_of("observed_at").alias("day"),
        )
    )


def daily_peak(with_population: DataFrame) -> DataFrame:
    """One row per ``(area_name, area_id, day)``: the day's maxima, taken separately.

    A downward correction within a day is ignored, and the three maxima may come
    from different readings.
    """
    return (
        with_population.groupBy("area_name", "area_id", "day")
        .agg(F.max("total").alias("total"), F.max("rate").alias("rate"),
             F.max("population").alias("population"))
        .select(*DAILY_COLUMNS)
    )


def _area_window() -> Window:
    return Window.partitionBy("area_id").orderBy(F.unix_date("day"))


def _with_deltas(daily: DataFrame) -> DataFrame:
    """Each daily row with ``_deltas``: one struct per daily row of the previous calendar day.

    The previous day's rows of the same code (any name) are collected with a
    range frame, so the pairing is a window over daily rows partitioned by
    ``area_id``, not a self-join that would read the readings twice.
    """
    previous = F.collect_list(F.struct("total", "rate")).over(_area_window().rangeBetween(-1, -1))
    deltas = F.transform(previous, lambda e: F.struct(
        (F.col("total") - e["total"]).alias("total_diff"),
        (F.col("rate") - e["rate"]).alias("rate_diff"),
        F.col("population").alias("population"),
        F.col("day").alias("day"),
        F.col("area_name").alias("area_name"),
    ))
    return daily.select("area_name", "area_id", "day", deltas.alias("_deltas"))


def daily_delta(daily: DataFrame) -> DataFrame:
    """Difference each daily row against the daily rows of the previous calendar day.

    Pairs are matched on ``area_id`` only, so names may differ; name, day and
    population come from the later day. Without a row on the previous day there
    is no delta; negative differences are kept.
    """
    return (
        _with_deltas(daily).select("area_id", F.explode("_deltas").alias("_d"))
        .select("_d.total_diff", "_d.rate_diff", "_d.population", "_d.day", "_d.area_name", "area_id")
    )


def _pairs(daily: DataFrame, days: int) -> DataFrame:
    """Each daily row with every delta of its code from the ``days`` days before it.

    A second range frame over the same partitioning gathers the deltas the
    rows of ``d - days .. d - 1`` carry; one output per daily row, so two
    names on ``d`` pair each delta twice.
    """
    rows = _with_deltas(daily)
    gathered = F.flatten(F.collect_list("_deltas").over(_area_window().rangeBetween(-days, -1)))
    return rows.select("area_id", "day", gathered.alias("_window")).select(
        "area_id", "day", F.explode("_window").alias("_d"))


def preceding_days(daily: DataFrame, days: int = 7) -> DataFrame:
    """Pair each daily row with the deltas of the ``days`` days before it.

    One row per pair; the daily row contributes only its code and day, so two
    names on that day produce each pair twice.
    """
    return _pairs(daily, days).select(
        "area_id", "day", F.col("_d.day").alias("delta_day"), "_d.area_name", "_d.total_diff", "_d.rate_diff",
        "_d.population")


def rolling_incidence(daily: DataFrame, days: int = 7) -> DataFrame:
    """Seven-day incidence per delta name, code and observed day.

    Sums the deltas of ``d - days .. d - 1`` for every day ``d`` with a daily
    row of that code; the day's own delta is excluded, partial windows are kept
    and empty ones produce no row. ``population`` is the maximum over the
    contributing deltas and ``incidence`` the sum of their rate differences.

    Plan: one shuffle of the daily rows by ``area_id``, two window frames over
    it, and an aggregation by (name, code, day) that the same partitioning
    already satisfies.
    """
    return (
        _pairs(daily, days)
        .groupBy(F.col("_d.area_name").alias("area_name"), "area_id", "day")
        .agg(F.max("_d.population").alias("population"),
             F.sum("_d.total_diff").alias("total_diff"),
             F.sum("_d.rate_diff").alias("incidence"))
        .select(*INCIDENCE_COLUMNS)
    )


def recent_days(rows: DataFrame, days: int, today: date, column: str = "day") -> DataFrame:
    """Rows at most ``days`` days before ``today``: ``days + 1`` dates, and any later ones."""
    return rows.where(F.col(column) >= F.date_sub(F.lit(today), days))


def trailing_totals(deltas: DataFrame, days: int, today: date) -> DataFrame:
    """Sum each name and code's deltas from ``today - days`` on.

    ``days + 1`` dates count, and later dates have no upper bound. Districts
    without a delta in range have no row.
    """
    return (
        recent_days(deltas, days, today)
        .groupBy("area_name", "area_id")
        .agg(F.sum("total_diff").alias("total_diff"), F.sum("rate_diff").alias("rate_diff"))
    )


def incidence_replay(deltas: DataFrame, first_day: date, last_day: date, days: int = 7) -> DataFrame:
    """Trailing ``days``-day totals as a run on each day ``t`` would have shown them.

    A delta on day ``x`` counts for every ``t`` with ``x <= t <= x + days``
    inside ``first_day .. last_day``; later deltas are invisible to earlier runs.
    """
    lo = F.greatest(F.col("day"), F.lit(first_day))
    hi = F.least(F.date_add("day", days), F.lit(last_day))
    return (
        deltas.where(hi >= lo)
        .select("area_name", "area_id", "total_diff", "rate_diff",
                F.explode(F.sequence(lo, hi)).alias("as_of_day"))
        .groupBy("as_of_day", "area_name", "area_id")
        .agg(F.sum("total_diff").alias("total_diff"), F.sum("rate_diff").alias("rate_diff"))
    )


def daily_by_code(with_population: DataFrame) -> DataFrame:
    """One row per ``(area_id, day)`` over all names; the name of the day's latest reading.

    The readings are first combined per name with plain maxima, so that only a row per name and day is left to
    pick the name from.
    """
    per_name = with_population.groupBy("area_id", "day", "area_name").agg(
        F.max("total").alias("total"), F.max("rate").alias("rate"), F.max("population").alias("population"),
        F.max("observed_at").alias("observed_at"))
    return per_name.groupBy("area_id", "day").agg(
        F.max("total").alias("total"),
        F.max("rate").alias("rate"),
        F.max("population").alias("population"),
        F.max_by("area_name", "observed_at").alias("area_name"),
    )


def _code_window() -> Window:
    return Window.partitionBy("area_id").orderBy(F.unix_date("day"))


def _with_code_deltas(daily_code: DataFrame) -> DataFrame:
    w = _code_window()
    follows = F.datediff("day", F.lag("day").over(w)) == 1
    return daily_code.select(
        "area_id", "area_name", "day", "population",
        F.when(follows, F.col("total") - F.lag("total").over(w)).alias("total_diff"),
        F.when(follows, F.col("rate") - F.lag("rate").over(w)).alias("rate_diff"),
    )


def daily_delta_by_code(daily_code: DataFrame) -> DataFrame:
    """Daily deltas per district code, regardless of renames, as a gap-aware lag."""
    return (
        _with_code_deltas(daily_code)
        .where(F.col("total_diff").isNotNull())
        .select("area_id", "area_name", "day", "total_diff", "rate_diff", "population")
    )


def rolling_incidence_by_code(daily_code: DataFrame, days: int = 7) -> DataFrame:
    """Rolling incidence per code as a range frame ``d - days .. d - 1``.

    Every daily row stays in the frame input, including days without a delta;
    rows whose frame holds no delta are dropped only after the window.
    """
    frame = _code_window().rangeBetween(-days, -1)
    with_deltas = _with_code_deltas(daily_code)
    delta_population = F.when(F.col("total_diff").isNotNull(), F.col("population"))
    return (
        with_deltas.select(
            "area_id", "area_name", "day",
            F.max(delta_population).over(frame).alias("population"),
            F.sum("total_diff").over(frame).alias("total_diff"),
            F.sum("rate_diff").over(frame).alias("incidence"),
            F.count("total_diff").over(frame).alias("_deltas"),
        )
        .where(F.col("_deltas") > 0)
        .drop("_deltas")
    )


def latest_per_area(incidence: DataFrame) -> DataFrame:
    """The incidence row of each name and code's latest day."""
    latest = F.max_by(F.struct("population", "total_diff", "incidence", "day"), "day").alias("_latest")
    return (
        incidence.groupBy("area_name", "area_id").agg(latest)
        .select("area_name", "area_id", "_latest.population", "_latest.total_diff",
                "_latest.incidence", "_latest.day")
    )


def top_areas(incidence: DataFrame, day: date, k: int = 20) -> DataFrame:
    """The ``k`` highest incidences of one day, ranked; ties by code, then name."""
    order = [F.col("incidence").desc(), F.col("area_id").asc(), F.col("area_name").asc()]
    top = incidence.where(F.col("day") == F.lit(day)).orderBy(*order).limit(k)
    # The window below sees at most k rows, so its single partition is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *INCIDENCE_COLUMNS)


def unusual_deltas(deltas: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Deltas more than ``threshold`` median absolute deviations from the code's median.

    Medians are exact (the mean of the two middle values for even counts). Both
    run as window aggregates over one partitioning by ``area_id``; a code holds
    at most one delta per day and name, so each partition stays small.
    """
    w = Window.partitionBy("area_id")
    with_median = deltas.select(
        "area_id", "area_name", "day", "total_diff",
        F.median("total_diff").over(w).alias("median_diff"),
    )
    deviation = F.abs(F.col("total_diff") - F.col("median_diff"))
    with_mad = with_median.withColumn("mad_diff", F.median(deviation).over(w))
    return with_mad.where((F.col("mad_diff") > 0) & (deviation > threshold * F.col("mad_diff")))


def week_over_week(incidence: DataFrame, days: int = 7) -> DataFrame:
    """Each incidence row with the same district's incidence ``days`` days earlier.

    ``change`` is the difference and ``ratio`` the quotient (NULL without an
    earlier row or when it is 0). A single-day range frame per name and code
    finds the earlier row, so no self-join is needed.
    """
    w = Window.partitionBy("area_name", "area_id").orderBy(F.unix_date("day")).rangeBetween(-days, -days)
    earlier = F.first("incidence").over(w)
    with_earlier = incidence.select(*INCIDENCE_COLUMNS, earlier.alias("incidence_before"))
    return with_earlier.select(
        "area_name", "area_id", "day", "incidence", "incidence_before",
        (F.col("incidence") - F.col("incidence_before")).alias("change"),
        (F.col("incidence") / F.when(F.col("incidence_before") != 0, F.col("incidence_before"))).alias("ratio"),
    )


def countrywide_incidence(with_population: DataFrame, days: int = 7, per: int = 100_000) -> DataFrame:
    """Incidence of all districts together for each observed day, over the ``days`` days before it.

    Each district counts with its latest values before the day, less those from before the week, so growth over
    missing days is kept. A district without values from before the week doesn't count yet.

    A daily row is in force from the next day until the district's next row. So each row adds its values on one day
    and takes them back on another, and running sums over the days give the result: the work grows with the daily
    rows, and the last window sees one row per calendar day.
    """
    daily = with_population.groupBy("area_id", "day").agg(
        F.max("total").alias("total"), F.max("population").alias("population"))
    w = _code_window()
    rows = daily.select("day", "total", "population", F.lead("day").over(w).alias("until"),
                        F.date_add(F.min("day").over(w), days + 1).alias("counted_from"))
    sums, total, people = ["areas", "new_cases", "population"], F.col("total"), F.col("population")

    def change(day, areas: int, cases, population, seen: bool = False):
        return F.struct(day.alias("day"), F.lit(areas).cast("bigint").alias("areas"), cases.cast("bigint").alias("new_cases"),
                        population.cast("bigint").alias("population"), F.lit(seen).alias("seen"))

    nothing, begin = F.lit(0), F.greatest(F.date_add("day", 1), "counted_from")
    end = F.when(F.col("until").isNotNull(), F.greatest(begin, F.date_add("until", 1)))
    changes = rows.select(F.explode(F.array(
        change(F.col("day"), 0, nothing, nothing, seen=True),
        change(begin, 1, total, people), change(end, -1, -total, -people),
        change(F.date_add("day", days + 1), 0, -total, nothing), change(F.date_add("until", days + 1), 0, total, nothing),
    )).alias("c")).select("c.*")
    per_day = changes.where(F.col("day").isNotNull()).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in sums], F.bool_or("seen").alias("seen"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.select("day", "seen", *[F.sum(c).over(so_far).alias(c) for c in sums])
    incidence = F.col("new_cases") * F.lit(float(per)) / F.when(people != 0, people)
    return running.where(F.col("seen") & (F.col("areas") > 0)).select("day", *sums, incidence.alias("incidence"))


def high_incidence_spells(by_code: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Runs of successive incidence rows of a district at ``threshold`` or more, after rounding to one decimal.

    Only a lower row ends a spell, a missing day doesn't. ``peak_day`` is the earliest day with the highest incidence;
    ``ongoing`` tells that the spell reaches the district's latest row.
    """
    w = _code_window()
    rows = by_code.select("area_id", "area_name", "day", F.round("incidence", 1).alias("incidence"))
    low = F.when(F.col("incidence") < threshold, 1).otherwise(0)
    marked = rows.select("*", F.sum(low).over(w).alias("spell"), F.lead("day").over(w).isNull().alias("latest"))
    spells = marked.where(F.col("incidence") >= threshold).groupBy("area_id", "spell").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.max_by("area_name", "day").alias("area_name"),
        F.max(F.struct("incidence", (-F.unix_date("day")).alias("back"))).alias("top"), F.bool_or("latest").alias("ongoing"))
    return spells.select(
        "area_id", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("length_days"), "area_name",
        F.col("top.incidence").alias("peak"), F.date_from_unix_date(-F.col("top.back")).alias("peak_day"), "ongoing")


def incidence_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Incidence rows per district code that late readings changed or made computable.

    Compares two runs, rounded to one decimal, up to the latest day that the earlier run had for the district.
    """
    def figures(rows: DataFrame, suffix: str, *more: str) -> DataFrame:
        return rows.select("area_id", "day", *more, F.col("total_diff").alias(f"total_diff_{suffix}"),
                           F.round("incidence", 1).alias(f"incidence_{suffix}"))

    earlier = figures(before, "before")
    latest = before.groupBy("area_id").agg(F.max("day").alias("latest"))
    both = figures(after, "after", "area_name").join(latest, "area_id").where(F.col("day") <= F.col("latest")).join(
        earlier, ["area_id", "day"], "left")
    same = (F.col("total_diff_before").eqNullSafe(F.col("total_diff_after"))
            & F.col("incidence_before").eqNullSafe(F.col("incidence_after")))
    return both.where(~same).select("area_id", "day", "area_name", "total_diff_before", "total_diff_after",
                                    "incidence_before", "incidence_after")
