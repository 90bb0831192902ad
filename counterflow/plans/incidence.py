"""Incidence jobs over the stored district snapshot table.

Each job takes a session and the folder holding the stored tables and returns
a lazy DataFrame. The report day they use is the one of the daily run they
reproduce (``REPORT_DAY``); every operator takes it as a parameter.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterflow.functions import within_days
from counterflow.operators import curves
from counterflow.operators import incidence as inc
from counterflow.operators import quality, retention
from counterflow.plans.loading import plan_district_load
from counterflow.schemas import SNAPSHOT_COLUMNS
from counterflow.sources.tables import DISTRICT_ARCHIVES, DISTRICT_COUNTS, read_table

# The daily run these jobs reproduce reports on 2022-05-31; replays cover every
# day from the first with a full week of deltas up to it.
REPORT_DAY = date(2022, 5, 31)
REPLAY_FIRST_DAY = date(2022, 1, 8)
ROLLING_DAYS = 7
TOP_K = 20
UNUSUAL_THRESHOLD = 5.0
HIGH_INCIDENCE = 100.0


LAST_DAY = date(9000, 1, 1)


def _readings(spark: SparkSession, tables_dir: str, first: date | None = None, last: date = LAST_DAY) -> DataFrame:
    """The stored readings; with ``first``, only those days are read from the table."""
    readings = read_table(spark, tables_dir, DISTRICT_COUNTS)
    return readings if first is None else readings.where(within_days("observed_at", [(first, last)]))


def _daily(spark: SparkSession, tables_dir: str, first: date | None = None, last: date = LAST_DAY) -> DataFrame:
    return inc.daily_peak(inc.implied_population(_readings(spark, tables_dir, first, last)))


def _deltas(spark: SparkSession, tables_dir: str, first: date | None = None, last: date = LAST_DAY) -> DataFrame:
    """Daily deltas; with ``first``, from that day on, which takes the readings of the day before."""
    return inc.daily_delta(_daily(spark, tables_dir, first and first - timedelta(days=1), last))


def _incidence(spark: SparkSession, tables_dir: str, first: date | None = None, last: date = LAST_DAY) -> DataFrame:
    """Rolling incidence; with ``first``, right from that day on, which takes the deltas of the days before."""
    reach = timedelta(days=ROLLING_DAYS + 1)
    return inc.rolling_incidence(_daily(spark, tables_dir, first and first - reach, last), ROLLING_DAYS)


def implied_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a positive rate, with their implied population and day."""
    return inc.implied_population(_readings(spark, tables_dir))


def daily_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per district name, code and day: the day's maxima."""
    return _daily(spark, tables_dir)


def daily_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases per district and day against the previous calendar day."""
    return _deltas(spark, tables_dir)


def preceding_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observed district day paired with the deltas of the seven days before it."""
    return inc.preceding_days(_daily(spark, tables_dir), ROLLING_DAYS)


def rolling_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day incidence of every district for every observed day."""
    return _incidence(spark, tables_dir)


def _trailing(spark: SparkSession, tables_dir: str, days: int) -> DataFrame:
    return inc.trailing_totals(_deltas(spark, tables_dir, REPORT_DAY - timedelta(days=days)), days, REPORT_DAY)


def trailing_totals_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deltas of the report day and the day before, summed per district."""
    return _trailing(spark, tables_dir, 1)


def trailing_totals_5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deltas of the last five days before the report day and the day itself."""
    return _trailing(spark, tables_dir, 5)


def trailing_totals_7(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deltas of the last seven days before the report day and the day itself."""
    return _trailing(spark, tables_dir, 7)


def trailing_totals_14(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deltas of the last fourteen days before the report day and the day itself."""
    return _trailing(spark, tables_dir, 14)


def _daily_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.daily_by_code(inc.implied_population(_readings(spark, tables_dir)))


def daily_delta_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new cases per district code regardless of renames."""
    return inc.daily_delta_by_code(_daily_code(spark, tables_dir))


def rolling_incidence_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day incidence per district code regardless of renames."""
    return inc.rolling_incidence_by_code(_daily_code(spark, tables_dir), ROLLING_DAYS)


def latest_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's incidence row of its latest day."""
    return inc.latest_per_area(_incidence(spark, tables_dir))


def top_incidence_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty districts with the highest incidence on the report day."""
    return inc.top_areas(_incidence(spark, tables_dir, REPORT_DAY, REPORT_DAY), REPORT_DAY, TOP_K)


def incidence_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day totals as the daily run showed them on each past day."""
    deltas = _deltas(spark, tables_dir, REPLAY_FIRST_DAY - timedelta(days=ROLLING_DAYS), REPORT_DAY)
    return inc.incidence_replay(deltas, REPLAY_FIRST_DAY, REPORT_DAY, ROLLING_DAYS)


def unusual_daily_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deltas far from their district's median, in median absolute deviations."""
    return inc.unusual_deltas(_deltas(spark, tables_dir), UNUSUAL_THRESHOLD)


def incidence_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of incidence per day."""
    return quality.incidence_quantiles(_incidence(spark, tables_dir))


def incidence_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's seven-day incidence against the same district a week earlier."""
    return inc.week_over_week(_incidence(spark, tables_dir))


def countrywide_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day incidence of all districts together, keeping growth across missing days."""
    return inc.countrywide_incidence(inc.implied_population(_readings(spark, tables_dir)), ROLLING_DAYS)


def high_incidence_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each district's incidence rose to 100 or more, for how long and how high."""
    return inc.high_incidence_spells(rolling_incidence_window(spark, tables_dir), HIGH_INCIDENCE)


def incidence_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidence known before that the landed archives change or make computable."""
    stored = _readings(spark, tables_dir)
    landed = plan_district_load(read_table(spark, tables_dir, DISTRICT_ARCHIVES), stored).appended
    grown = stored.select(*SNAPSHOT_COLUMNS).unionByName(landed.select(*SNAPSHOT_COLUMNS))
    after = inc.rolling_incidence_by_code(inc.daily_by_code(inc.implied_population(grown)), ROLLING_DAYS)
    return inc.incidence_revisions(rolling_incidence_window(spark, tables_dir), after)


def _daily_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves.gapless_daily_cases(inc.implied_population(_readings(spark, tables_dir)))


def gapless_daily_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's new cases for every calendar day, ready for charts and models: no gaps, no negative days."""
    return _daily_cases(spark, tables_dir).select(
        "area_id", "day", "reported_total", *[F.round(c, 6).alias(c) for c in ("corrected_total", "new_cases")])


def growth_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each district's waves turned, and how fast cases doubled or halved in between."""
    return curves.growth_phases(_daily_cases(spark, tables_dir))


def thin_stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored readings that daily figures still need. ``loading.write_thinned`` makes a table of them."""
    return retention.needed_readings(_readings(spark, tables_dir))
