"""Learning from a stream of rentals against a plain fit before each day."""

from __future__ import annotations

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.plans.bikes import BIKE_FEATURES
from millrace.streaming.demand import  stream_demand_learning


def plain_report(rows):
    rows = {r["instant"]: r for r in rows if r["temp"] is not None}.values()
    x = np.array([[1.0, *(r[c] for c in BIKE_FEATURES)] for r in rows])
    y, day = np.array([float(r["cnt"]) for r in rows]), np.array([r["dteday"] for r in rows])
    out = {}
    for d in sorted(set(day)):
        old, now = day < d, day == d
        # ridge as least squares: one more row for each weight
        w = np.linalg.lstsq(np.vstack([x[old], np.eye(x.shape[1])]), np.append(y[old], np.zeros(x.shape[1])), rcond=None)[0]
        e, b = y[now] - x[now] @ w, y[now] - (y[old].mean() if old.any() else 0)
        out[d] = (int(now.sum()), np.sqrt((e * e).mean()), np.abs(e).mean(), np.sqrt((b * b).mean()))
    return out


def assert_same(report, want):
    got = {r.dteday: (r.rows, r.rmse, r.mae, r.baseline_rmse) for r in report.collect()}
    assert got.keys() == want.keys()
    for day, values in want.items():
        assert got[day] == pytest.approx(values, rel=1e-6, abs=1e-6)


@pytest.fixture(scope="module")
def hours(odd):
    return pq.read_table(f"{odd}/bike_hours.parquet").to_pylist()


def test_whole_table(spark, odd, hours):
    assert_same(stream_demand_learning(spark, odd), plain_report(hours))
