"""Progress forecast: compare two report days and extrapolate to the target.

"Now" is the local day before ``as_of``; a period of ``days`` compares it with
the day ``days`` earlier. Slices match exact calendar days with no fallback, a
region missing from either slice drops out, and two readings on one day
multiply the pairs, as a join of the two slices on ``region_id`` does.

Each slice carries both an exact day test and a plain range predicate on
``reported_at``; only the latter can reach Parquet row-group statistics, so a
slice reads one day of a large timeline, not all of it.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterflow.functions import (
    add_fractional_days,
    at_utc,
    day_of,
    format_day,
    format_minute,
    instant_micros,
    int_div,
    safe_divide,
    utc_bounds_of_local_days,
)
from counterflow.schemas import PCT_MEASURES, PROGRESS_MEASURES, TOTAL_MEASURES

# Days between 1970-01-01 and 0001-01-01 / 9999-12-31, the representable dates.
MIN_UNIX_DAY = -719_162
MAX_UNIX_DAY = 2_932_896


def local_date(as_of: datetime, tz: str = "UTC") -> date:
    """The calendar date of an instant in ``tz`` (naive means UTC)."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(ZoneInfo(tz)).date()


def instant(value: datetime) -> Column:
    """A timestamp literal for an instant, independent of the Python process zone."""
    return F.timestamp_micros(F.lit(instant_micros(value)))


def report_day(as_of: datetime, tz: str = "UTC", lag_days: int = 1) -> date:
    """The day whose data a run at ``as_of`` reports on: by default yesterday."""
    return local_date(as_of, tz) - timedelta(days=lag_days)


def on_local_days(progress: DataFrame, first: date, last: date, tz: str = "UTC") -> DataFrame:
    """Rows whose local day of ``reported_at`` lies in ``first .. last``."""
    start, end = utc_bounds_of_local_days(first, last, tz)
    start, end = start.replace(tzinfo=timezone.utc), end.replace(tzinfo=timezone.utc)
    day = day_of("reported_at", tz)
    return progress.where(
        (F.col("reported_at") >= instant(start)) & (F.col("reported_at") < instant(end))
        & day.between(F.lit(first), F.lit(last))
    )


def snapshot_at(progress: DataFrame, days_back: int, as_of: datetime, tz: str = "UTC",
                lag_days: int = 1) -> DataFrame:
    """Rows of the local day ``as_of - lag_days - days_back`` (exact day, no fallback)."""
    target = report_day(as_of, tz, lag_days) - timedelta(days=days_back)
    return on_local_days(progress, target, target, tz)


def period_diff(progress: DataFrame, days: int, as_of: datetime, tz: str = "UTC",
                measures: list[str] | None = None) -> DataFrame:
    """Pair each region's "now" rows with its rows ``days`` days earlier.

    Wide output: ``region_id``, ``region_name`` and ``reported_at`` of the now
    row, ``reported_at_diff`` (elapsed time), ``past_reported_at``, then for each
    measure ``m``: ``m`` (now), ``m_diff`` (now - past) and ``past_m``.
    """
    measures = list(measures or PROGRESS_MEASURES)
    now = snapshot_at(progress, 0, as_of, tz).select("region_id", "region_name", "reported_at", *measures)
    past = snapshot_at(progress, days, as_of, tz).select(
        "region_id", F.col("reported_at").alias("past_reported_at"),
        *[F.col(m).alias(f"past_{m}") for m in measures],
    )
    pairs = now.join(past, "region_id")
    return pairs.select(
        "region_id", "region_name", "reported_at",
        (F.col("reported_at") - F.col("past_reported_at")).alias("reported_at_diff"),
        "past_reported_at",
        *[c for m in measures
          for c in (F.col(m), (F.col(m) - F.col(f"past_{m}")).alias(f"{m}_diff"), F.col(f"past_{m}"))],
    )


def period_diff_long(diff: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """One row per pair and measure: ``measure``, ``value`` and ``value_diff`` as doubles."""
    measures = list(measures or PROGRESS_MEASURES)
    cells = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"),
                 F.col(f"{m}_diff").cast("double").alias("value_diff"))
        for m in measures
    ])
    return (
        diff.select("region_id", "region_name", "reported_at", "reported_at_diff",
                    F.explode(cells).alias("_cell"))
        .select("region_id", "region_name", "reported_at", "reported_at_diff",
                "_cell.measure", "_cell.value", "_cell.value_diff")
    )


def _no_gain_check(estimate: Column, gain: Column, measure: str, strict: bool) -> Column:
    """With ``strict``, a zero gain fails the query instead of giving NULL."""
    if not strict:
        return estimate
    message = F.concat(F.lit(f"no gain in {measure} for region "), F.col("region_id").cast("string"))
    return F.when(gain == 0, F.raise_error(message)).otherwise(estimate)


def snapshot_long(progress: DataFrame, days_back: int, as_of: datetime, tz: str = "UTC",
                  measures: list[str] | None = None) -> DataFrame:
    """``snapshot_at`` in long form: one row per selected row and measure, values as doubles."""
    measures = list(measures or PROGRESS_MEASURES)
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                      for m in measures])
    rows = snapshot_at(progress, days_back, as_of, tz)
    return (rows.select("region_id", "region_name", "reported_at", F.explode(cells).alias("_c"))
            .select("region_id", "region_name", "reported_at", "_c.measure", "_c.value"))


def period_diff_measures(progress: DataFrame, days: int, as_of: datetime, tz: str = "UTC",
                         measures: list[str] | None = None) -> DataFrame:
    """The long form of ``period_diff`` built narrow: each slice is unpivoted first.

    Joining the two unpivoted slices on ``(region_id, measure)`` keeps every row
    a handful of columns wide, where the wide pairing carries three columns per
    measure (beyond what whole-stage code generation handles). Values and
    differences are doubles; pairs multiply exactly as in ``period_diff``.
    """
    measures = list(measures or PROGRESS_MEASURES)
    now = snapshot_long(progress, 0, as_of, tz, measures)
    past = snapshot_long(progress, days, as_of, tz, measures).select(
        "region_id", "measure", F.col("reported_at").alias("_past_at"), F.col("value").alias("_past_value"))
    return now.join(past, ["region_id", "measure"]).select(
        "region_id", "region_name", "reported_at",
        (F.col("reported_at") - F.col("_past_at")).alias("reported_at_diff"),
        "measure", "value", (F.col("value") - F.col("_past_value")).alias("value_diff"),
    )


def days_to_target(diff: DataFrame, days: int, measures: list[str] | None = None,
                   target: str = "population", strict: bool = False) -> DataFrame:
    """Add ``m_est_days = (target - m) * days / m_diff`` in integer arithmetic.

    Multiplied first, then divided and truncated toward zero; NULL when an
    operand is NULL or the gain is 0 (``strict`` raises on a zero gain
    instead). Nothing is clamped, so a falling counter or a passed target gives
    a negative estimate.
    """
    measures = list(measures or TOTAL_MEASURES)
    return diff.select("*", *[
        _no_gain_check(int_div((F.col(target) - F.col(m)) * days, F.col(f"{m}_diff")),
                       F.col(f"{m}_diff"), m, strict).alias(f"{m}_est_days")
        for m in measures
    ])


def days_to_percent(diff: DataFrame, days: int, measures: list[str] | None = None,
                    target: float = 100.0, strict: bool = False) -> DataFrame:
    """Add ``m_est_days = (target - m) * days / m_diff`` as a fraction, for per-100 shares."""
    measures = list(measures or PCT_MEASURES)
    return diff.select("*", *[
        _no_gain_check(safe_divide((F.lit(target) - F.col(m)) * days, F.col(f"{m}_diff")),
                       F.col(f"{m}_diff"), m, strict).alias(f"{m}_est_days")
        for m in measures
    ])


ESTIMATE_MEASURES = ["doses", "doses_pct", "started", "started_pct", "completed", "completed_pct"]


def estimates(progress: DataFrame, days: int, as_of: datetime, tz: str = "UTC") -> DataFrame:
    """The period diff with all six day estimates (counts and per-100 shares)."""
    diff = period_diff(progress, days, as_of, tz)
    return days_to_percent(days_to_target(diff, days), days)


def completion_dates(est: DataFrame, as_of: datetime,
                     measures: list[str] | None = None) -> DataFrame:
    """Add ``m_est_date = as_of + m_est_days x 24 hours``, counted from the run, not the data."""
    start = instant_micros(as_of)
    measures = list(measures or ESTIMATE_MEASURES)
    return est.select("*", *[
        add_fractional_days(start, F.col(f"{m}_est_days")).alias(f"{m}_est_date") for m in measures
    ])


REGION_FIGURES = ["region_id", "reported_at", "reported_at_diff", "started_est_date", "started_est_days",
                  "population", "started", "started_diff"]


def select_regions(done: DataFrame, ids: list[int] | None = None, columns: list[str] | None = None) -> DataFrame:
    """The figures a published forecast page reads, for some regions (all when ``ids`` is None)."""
    rows = done if ids is None else done.where(F.col("region_id").isin(list(ids)))
    return rows.select(*(columns or REGION_FIGURES))


def date_after(start: date | Column, days: Column) -> Column:
    """``start + days`` as a date; NULL outside the years 1 to 9999."""
    target = F.unix_date(start if isinstance(start, Column) else F.lit(start)) + days
    return F.when(target.between(MIN_UNIX_DAY, MAX_UNIX_DAY), F.date_from_unix_date(target.cast("int")))


def latest_pair(diff: DataFrame) -> DataFrame:
    """One pair per region: the latest now reading, then the latest past reading."""
    order = F.struct("reported_at", "past_reported_at")
    picked = F.max_by(F.struct(*[F.col(c) for c in diff.columns if c != "region_id"]), order)
    return diff.groupBy("region_id").agg(picked.alias("_p")).select("region_id", "_p.*")


def summary_figures(measure: str, days: int, as_of: datetime | Column) -> list[Column]:
    """Reached, remaining, start value, gain, gain per day, days left and done date.

    The done date is the UTC date of ``as_of`` plus the whole days left.
    """
    start = day_of(as_of, "UTC") if isinstance(as_of, Column) else local_date(as_of, "UTC")
    reached = F.col(measure)
    remaining = F.col("population") - reached
    start_value = F.col(f"past_{measure}")
    gain = reached - start_value
    days_left = int_div(remaining * days, gain)
    return [
        F.col("population"),
        reached.alias("reached"),
        remaining.alias("remaining"),
        start_value.alias("start_value"),
        gain.alias("gain"),
        (gain.cast("double") / days).alias("gain_per_day"),
        days_left.alias("days_left"),
        date_after(start, days_left).alias("done_date"),
    ]


def progress_summary(progress: DataFrame, days: int, as_of: datetime, tz: str = "UTC",
                     measures: list[str] | None = None) -> DataFrame:
    """Per region and measure: what a published report states about the period."""
    measures = list(measures or TOTAL_MEASURES)
    pair = latest_pair(period_diff(progress, days, as_of, tz, ["population", *measures]))
    parts = [
        pair.select("region_id", F.lit(m).alias("measure"), *summary_figures(m, days, as_of))
        for m in measures
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def forecast_report(progress: DataFrame, as_of: datetime, tz: str = "UTC", days: int = 28,
                    measure: str = "started") -> DataFrame:
    """The published completion forecast: one row per region for the report day."""
    pair = latest_pair(period_diff(progress, days, as_of, tz, ["population", measure]))
    figures = summary_figures(measure, days, as_of)
    return pair.select(
        F.lit(report_day(as_of, tz)).alias("report_day"), "region_id", "region_name", *figures,
    ).withColumn("done_text", format_day("done_date"))


def first_reports(progress: DataFrame, runs: DataFrame, tz: str = "UTC", days: int = 28,
                  measure: str = "started") -> DataFrame:
    """Each region's forecast report for a day, as made by the first run that could make it.

    ``runs`` has a row ``(as_of, path)`` for each run, in that order; ``progress`` the rows known, with ``arrived``, the
    run that brought each, or NULL for rows that were there before. A run reports on the day before it, from the
    rows that had arrived by then, as ``forecast_report`` does; ``published_at`` is its ``as_of``. All runs are worked
    out in one pass, however many there are.
    """
    run = F.struct("as_of", "path")
    asked = runs.select(run.alias("run"), F.date_sub(day_of("as_of", tz), 1).alias("report_day"))
    rows = progress.select("region_id", "region_name", "reported_at", "population", measure, "arrived",
                           day_of("reported_at", tz).alias("day"))

    def latest(days_back: int, name: str, *columns: str) -> DataFrame:
        met = asked.withColumn("day", F.date_sub("report_day", days_back)).join(rows, "day")
        return (met.where(F.col("arrived").isNull() | (F.col("arrived") <= F.col("run")))
                .groupBy("run", "report_day", "region_id").agg(F.max_by(F.struct(*columns), "reported_at").alias(name)))

    pairs = latest(0, "now", "region_name", "population", measure).join(
        latest(days, "past", measure), ["run", "report_day", "region_id"])
    first = pairs.groupBy("report_day", "region_id").agg(F.min_by(F.struct("run", "now", "past"), "run").alias("p"))
    figures = first.select("report_day", "region_id", "p.now.*", F.col(f"p.past.{measure}").alias(f"past_{measure}"),
                           F.col("p.run.as_of").alias("published_at"))
    return (figures.select("report_day", "region_id", "region_name", *summary_figures(measure, days, F.col("published_at")),
                           "published_at")
            .withColumn("done_text", format_day("done_date")))


def freshness(progress: DataFrame, as_of: datetime, tz: str = "UTC",
              periods: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Whether each region has both compared days stored, per period."""
    now = report_day(as_of, tz)
    day = day_of("reported_at", tz)
    flags = [F.bool_or(day == F.lit(now)).alias("has_now")]
    flags += [F.bool_or(day == F.lit(now - timedelta(days=p))).alias(f"has_{p}") for p in periods]
    grouped = progress.select("region_id", "reported_at").groupBy("region_id").agg(*flags)
    return grouped.select(
        "region_id", "has_now", *[f"has_{p}" for p in periods],
        *[(F.col("has_now") & F.col(f"has_{p}")).alias(f"fresh_{p}") for p in periods],
    )


def forecast_page(report: DataFrame, days: int = 28) -> DataFrame:
    """The page of each published report: ``(region_id, report_day, published_at, done_text, updated_text, page)``.

    Figures are plain digits; what isn't known reads ``unknown``.
    """
    def shown(column: Column | str) -> Column:
        return F.coalesce((F.col(column) if isinstance(column, str) else column).cast("string"), F.lit("unknown"))

    updated = format_minute(at_utc("published_at"))
    page = F.format_string(
        "%s\n\nExpected to be done: %s\n"
        f"This date extrapolates the last {days} days linearly.\n\n"
        "Inhabitants: %s\nReached: %s\nRemaining: %s\n"
        f"Reached {days} days earlier: %s\nGain since then: %s\nGain per day: %s\nDays left at that pace: %s\n\n"
        "Updated: %s UTC\n",
        shown("region_name"), shown("done_text"), shown("population"), shown("reached"), shown("remaining"),
        shown("start_value"), shown("gain"), shown(F.round("gain_per_day", 1)), shown("days_left"), shown(updated))
    return report.select("region_id", "report_day", "published_at", "done_text", updated.alias("updated_text"),
                         page.alias("page"))


def report_text(report: DataFrame, days: int = 28) -> DataFrame:
    """Render each region's forecast as one readable paragraph."""
    text = F.format_string(
        "%s (region %d), report of %s: %d of %d inhabitants have started, %d remain. "
        + f"{days} days ago the count was %d; the gain of %d is %.1f per day. "
        + "At that pace the rest takes about %s days, done by %s.",
        F.coalesce(F.col("region_name"), F.lit("unnamed")),
        F.col("region_id"),
        format_day("report_day"),
        F.col("reached"), F.col("population"), F.col("remaining"),
        F.col("start_value"), F.col("gain"), F.col("gain_per_day"),
        F.coalesce(F.col("days_left").cast("string"), F.lit("unknown")),
        F.coalesce(F.col("done_text"), F.lit("an unknown date")),
    )
    return report.select("region_id", "report_day", "region_name", text.alias("text"))
