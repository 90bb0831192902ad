"""Approximate queries stay within their stated bounds of the exact answers."""

from __future__ import annotations
from counterflow.plans import incidence


def test_quantiles_within_rank_error(spark, medium_dir):
    inc = incidence.rolling_incidence(spark, medium_dir)
    quantiles = {r.day: r for r in incidence.incidence_quantiles_approx(spark, medium_dir).collect()}
    values = {}
    for r in inc.select("day", "incidence").collect():
        values.setdefault(r.day, []).append(r.incidence)
    assert set(values) == set(quantiles)
    for day, xs in values.items():
        n = len(xs)
        row = quantiles[day]
        assert row.rows == n
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank = sum(1 for x in xs if x <= v)
            assert p * n - 0.01 * n - 1 <= rank <= p * n + 0.01 * n + 1
