from __future__ import annotations

import os

import numpy as np
import pytest

from millrace.plans import bandits as B
from tests.conftest import assert_matches_sql, data_root, duck

CASES = [(B.arm_scores, B.ARM_SCORES_SQL), (B.cumulative_regret, B.CUMULATIVE_REGRET_SQL)]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_probabilities_sum_to_one(spark, sf001):
    rows = B.arm_scores(spark, sf001).collect()
    assert sum(r.probability for r in rows) == pytest.approx(1.0)
    assert sum(r.greedy for r in rows) == 1


def test_regret_is_non_decreasing(spark, sf001):
    rows = B.cumulative_regret(spark, sf001).orderBy("shown_at", "log_id").collect()
    values = [r.cumulative_regret for r in rows]
    assert all(b >= a - 1e-12 for a, b in zip(values, values[1:]))


def test_thompson_shares_follow_posteriors(spark):
    sf = os.path.join(data_root(), "sf0.1")
    out = B.thompson_assign(spark, sf, seed=11)
    again = B.thompson_assign(spark, sf, seed=11).repartition(5)
    assert out.exceptAll(again).count() == 0
    params = B._beta_params(B.arm_log(spark, sf))
    rng = np.random.default_rng(0)
    draws = np.stack([rng.beta(a, b, 400000) for _, a, b in params], axis=1)
    expected = np.bincount(draws.argmax(axis=1), minlength=len(params)) / len(draws)
    counts = {r.arm: r["count"] for r in out.groupBy("arm").count().collect()}
    total = sum(counts.values())
    assert total >= 10000
    for (arm, _, _), p in zip(params, expected):
        assert abs(counts.get(arm, 0) / total - p) <= 0.02


def test_linucb_matches_numpy(spark, sf001):
    rows = duck(sf001).execute(
        "SELECT log_id, any_value(lower(trim(arm))), any_value(reward), any_value(context) FROM arm_log GROUP BY log_id"
    ).fetchall()
    arms = sorted({r[1] for r in rows if r[2] is not None})
    est = {}
    for arm in arms:
        xs = np.array([r[3] for r in rows if r[1] == arm and r[2] is not None])
        ys = np.array([r[2] for r in rows if r[1] == arm and r[2] is not None], dtype=float)
        a_inv = np.linalg.inv(np.eye(5) + xs.T @ xs)
        est[arm] = (a_inv @ (xs.T @ ys), a_inv)
    got = {r.log_id: (r.arm, r.score) for r in B.linucb_choice(spark, sf001).collect()}
    assert len(got) == len(rows)
    for log_id, _, _, ctx in rows[:500]:
        x = np.array(ctx)
        scores = [est[a][0] @ x + np.sqrt(x @ est[a][1] @ x) for a in arms]
        best = int(np.argmax(scores))
        assert got[log_id][1] == pytest.approx(scores[best], rel=1e-9)


def _log_rows(data_dir):
    return duck(data_dir).execute(
        """SELECT log_id, lower(trim(any_value(arm))) AS arm, any_value(context) AS context, any_value(reward) AS reward, any_value(propensity) AS propensity,
                  epoch_us(any_value(shown_at)) AS shown, epoch_us(any_value(rewarded_at)) AS rewarded FROM arm_log GROUP BY log_id"""
    ).fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_survival_model_is_the_likeliest(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = _log_rows(data_dir)
    end = max(r[5] for r in rows)
    arms = sorted({r[1] for r in rows})
    pending = [r[3] is None or r[6] is None for r in rows]
    hours = np.maximum([((end if p else r[6]) - r[5]) / 3.6e9 for r, p in zip(rows, pending)], 1 / 3600)
    event = np.array([0.0 if p else float(r[3] == 1) for r, p in zip(rows, pending)])
    x = np.array([[*r[2], *(float(r[1] == a) for a in arms)] for r in rows])

    def likelihood(point):
        e = (np.log(hours) - x @ point[:-1]) / np.exp(point[-1])
        return (event * (e - point[-1]) - np.exp(e)).sum()

    got = {r.term: r.value for r in B.reward_survival_regression(spark, data_dir).collect()}
    assert list(got) == [f"context_{i}" for i in range(1, 6)] + arms + ["scale"]
    found = np.array([*list(got.values())[:-1], np.log(got["scale"])])
    # a separate climb, with slopes and curvature by differences of the plain likelihood
    point, h = found + np.random.default_rng(1).normal(0, 0.1, len(found)), 1e-4
    unit = np.eye(len(point)) * h
    for _ in range(30):
        slope = np.array([likelihood(point + u) - likelihood(point - u) for u in unit]) / (2 * h)
        bend = np.array([[likelihood(point + u + v) - likelihood(point + u - v) - likelihood(point - u + v) + likelihood(point - u - v) for u in unit] for v in unit]) / (4 * h * h)
        point = point - np.linalg.solve(bend, slope)
    assert np.abs(point - found).max() < 1e-3


def plain_policy_values(rows):
    rows = sorted((r for r in rows if r[3] is not None and r[4] and r[4] > 0), key=lambda r: (r[5], r[0]))
    taught, judging = rows[: len(rows) // 2], rows[len(rows) // 2 :]
    arms = sorted({r[1] for r in taught})
    n = {a: sum(r[1] == a for r in taught) for a in arms}
    mean = {a: sum(r[3] == 1 for r in taught if r[1] == a) / n[a] for a in arms}
    greedy = max(arms, key=lambda a: mean[a])
    upper = max(arms, key=lambda a: mean[a] + np.sqrt(2 * np.log(len(taught)) / n[a]))
    fits = []
    for a in arms:
        x, y = np.array([r[2] for r in taught if r[1] == a]), np.array([r[3] for r in taught if r[1] == a])
        inverse = np.linalg.inv(np.eye(5) + x.T @ x)
        fits.append((inverse @ x.T @ y, inverse))

    def linucb(context):
        x = np.array(context)
        return arms[int(np.argmax([t @ x + np.sqrt(x @ i @ x) for t, i in fits]))]

    chance = {
        "greedy": lambda r: r[1] == greedy,
        "upper_bound": lambda r: r[1] == upper,
        "epsilon_greedy": lambda r: (0.1 / len(arms) if r[1] in arms else 0) + 0.9 * (r[1] == greedy),
        "linucb": lambda r: r[1] == linucb(r[2]),
        "uniform": lambda r: (r[1] in arms) / len(arms),
        "logged": lambda r: r[4],
    }
    gains = {p: np.array([f(r) * r[3] / r[4] for r in judging]) for p, f in chance.items()}
    return {p: (len(g), g.mean(), g.std(ddof=1) / np.sqrt(len(g))) for p, g in gains.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_policy_values_equal_a_plain_computation(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    want = plain_policy_values(_log_rows(data_dir))
    got = {r.policy: (r.rows, r.value, r.std_error) for r in B.policy_value_report(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for policy, values in want.items():
        assert got[policy] == pytest.approx(values, rel=1e-9), policy


def test_policies_without_rows(spark, odd):
    log = B.arm_log(spark, odd)
    assert [tuple(r)[1:] for r in B.policy_values(log.limit(0)).collect()] == [(0, None, None)] * 6
    one = B.policy_values(log.where("reward = 1 AND propensity > 0").limit(1)).collect()
    assert {r.policy: r.value for r in one} == {p: float(p == "logged") for p in B.POLICIES} and all(r.std_error is None for r in one)
