from __future__ import annotations

import numpy as np
import pytest

from millrace.plans import bikes as K
from tests.conftest import assert_matches_sql, duck

CASES = [(K.load_bike_hours, K.LOAD_BIKE_HOURS_SQL), (K.bike_regression_report, K.BIKE_REGRESSION_REPORT_SQL)]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def _design(data_dir):
    rows = duck(data_dir).execute(f"SELECT * FROM ({K.LOAD_BIKE_HOURS_SQL}) ORDER BY instant").fetchall()
    cols = ["instant", "station_id", *K.BIKE_FEATURES, "cnt"]
    data = np.array([[r[cols.index(c)] for c in K.BIKE_FEATURES + ["cnt"]] for r in rows if r[cols.index("temp")] is not None], dtype=float)
    x, y = data[:, :-1], data[:, -1]
    for j in range(x.shape[1]):
        values = np.unique(x[:, j])
        if len(values) <= 4:
            x[:, j] = np.searchsorted(values, x[:, j])
    return x, y


def test_linear_regression_matches_numpy(spark, sf001):
    x, y = _design(sf001)
    a = np.hstack([np.ones((len(x), 1)), x])
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    got = {r.term: r.value for r in K.bike_linear_regression(spark, sf001).collect()}
    rmse = np.sqrt(np.mean((a @ beta - y) ** 2))
    assert got["rmse"] == pytest.approx(rmse, rel=1e-6)
    assert got["intercept"] == pytest.approx(beta[0], rel=1e-5, abs=1e-6)
    for name, b in zip(K.BIKE_FEATURES, beta[1:]):
        assert got[name] == pytest.approx(b, rel=1e-5, abs=1e-6)


def test_log_target_errors(spark, sf001):
    x, y = _design(sf001)
    a = np.hstack([np.ones((len(x), 1)), x])
    beta, *_ = np.linalg.lstsq(a, np.log1p(y), rcond=None)
    pred = np.expm1(a @ beta)
    got = {r.term: r.value for r in K.bike_log_target_regression(spark, sf001).collect()}
    assert got["rmse"] == pytest.approx(np.sqrt(np.mean((pred - y) ** 2)), rel=1e-6)
    assert got["mae"] == pytest.approx(np.mean(np.abs(pred - y)), rel=1e-6)


def test_poisson_deviance_beats_intercept_only(spark, sf001):
    _, y = _design(sf001)
    got = {r.term: r.value for r in K.bike_poisson_regression(spark, sf001).collect()}
    mu = y.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        null_dev = 2 * np.sum(np.where(y > 0, y * np.log(y / mu), 0) - (y - mu))
    assert 0 < got["deviance"] < null_dev


def test_penalized_grid_shape(spark, sf001):
    rows = K.bike_penalized_regression(spark, sf001).collect()
    assert len(rows) == 3 * 2 * (1 + len(K.BIKE_FEATURES) + 1)
    lasso = [r for r in rows if r.reg == 1.0 and r.l1_ratio == 1.0 and r.term in K.BIKE_FEATURES]
    ridge = [r for r in rows if r.reg == 1.0 and r.l1_ratio == 0.0 and r.term in K.BIKE_FEATURES]
    assert sum(abs(r.value) for r in lasso) <= sum(abs(r.value) for r in ridge) * 10


def test_trees_beat_the_training_mean(spark, sf001):
    rows = {r.kind: r for r in K.bike_tree_regression(spark, sf001).collect()}
    assert set(rows) == {"tree", "forest", "boosted"}
    x, y = _design(sf001)
    baseline = np.std(y)
    for r in rows.values():
        assert r.test_rows > 0 and r.rmse < baseline


def _pav(values, weights):
    blocks = []
    for v, w in zip(values, weights):
        blocks.append([v * w, w, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s, wt, n = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += wt
            blocks[-1][2] += n
    out = []
    for s, wt, n in blocks:
        out.extend([s / wt] * n)
    return out


def test_isotonic_matches_pool_adjacent_violators(spark, sf001):
    rows = duck(sf001).execute(
        f"SELECT temp, count(*), avg(cnt) FROM ({K.LOAD_BIKE_HOURS_SQL}) WHERE temp IS NOT NULL GROUP BY temp ORDER BY temp"
    ).fetchall()
    want = _pav([r[2] for r in rows], [r[1] for r in rows])
    got = {r.temp: (r.rows, r.fitted) for r in K.bike_isotonic_by_temp(spark, sf001).collect()}
    assert len(got) == len(rows)
    for (t, n, _), w in zip(rows, want):
        assert got[t][0] == n
        assert got[t][1] == pytest.approx(w, rel=1e-9)
    fitted = [got[t][1] for t, _, _ in rows]
    assert all(b >= a - 1e-12 for a, b in zip(fitted, fitted[1:]))


def test_ridge_minimises_the_stated_objective(spark, sf001):
    rows = K.regression_rows(spark, sf001).select("features", K.TARGET).collect()
    x, y = np.array([r.features.toArray() for r in rows]), np.array([float(r[1]) for r in rows])
    deviation = x.std(0)
    z = (x - x.mean(0)) / np.where(deviation > 0, deviation, 1)
    got = K.bike_penalized_regression(spark, sf001, regs=(1.0,), l1_ratios=(0.0,)).collect()
    want = np.linalg.solve(z.T @ z / len(y) + np.eye(z.shape[1]), z.T @ (y - y.mean()) / len(y)) / np.where(deviation > 0, deviation, 1)
    values = [r.value for r in got if r.term not in ("intercept", "rmse")]
    assert np.allclose(values, want, rtol=1e-3, atol=1e-6)
