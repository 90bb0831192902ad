"""Properties of the incidence operators on generated counter histories."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from counterflow.operators import incidence as inc
from counterflow.schemas import SNAPSHOT_SCHEMA

START = date(2022, 1, 1)

histories = st.lists(
    st.tuples(st.integers(0, 40), st.integers(1, 500), st.integers(0, 23)),  # day offset, total, hour
    min_size=1, max_size=25,
)


def _frame(spark, history, area_id=7, name="Made-up"):
    rows = [(name, total, total / 10.0, area_id, datetime.combine(START + timedelta(days=d), datetime.min.time())
             + timedelta(hours=h), None) for d, total, h in history]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA).dropDuplicates(["area_id", "observed_at"])


def _model(frame):
    """Daily maxima, deltas against the previous calendar day, and 7-day sums, in plain Python."""
    daily = {}
    for r in frame.collect():
        daily[r.observed_at.date()] = max(daily.get(r.observed_at.date(), 0), r.total)
    deltas = {d: daily[d] - daily[d - timedelta(days=1)] for d in daily if d - timedelta(days=1) in daily}
    rolling = {}
    for d in daily:
        window = [v for x, v in deltas.items() if 1 <= (d - x).days <= 7]
        if window:
            rolling[d] = sum(window)
    return daily, deltas, rolling


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=histories)
def test_deltas_and_rolling_sums_match_a_plain_model(spark, history):
    frame = _frame(spark, history)
    _, deltas, rolling = _model(frame)
    daily = inc.daily_peak(inc.implied_population(frame))
    got_deltas = {r.day: r.total_diff for r in inc.daily_delta(daily).collect()}
    assert got_deltas == deltas
    got_rolling = {r.day: r.total_diff for r in inc.rolling_incidence(daily).collect()}
    assert got_rolling == rolling
    # With one name per code, the per-code window forms give the same answers.
    code_daily = inc.daily_by_code(inc.implied_population(frame))
    assert {r.day: r.total_diff for r in inc.daily_delta_by_code(code_daily).collect()} == deltas
    assert {r.day: r.total_diff for r in inc.rolling_incidence_by_code(code_daily).collect()} == rolling


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(totals=st.lists(st.integers(1, 10_000), min_size=2, max_size=30))
def test_without_gaps_deltas_sum_to_last_minus_first(spark, totals):
    history = [(i, t, 12) for i, t in enumerate(totals)]
    daily = inc.daily_peak(inc.implied_population(_frame(spark, history)))
    assert sum(r.total_diff for r in inc.daily_delta(daily).collect()) == totals[-1] - totals[0]


readings = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 72 * 60), st.integers(0, 50)),  # key, minute offset, value
    min_size=1, max_size=40,
)
