"""Logged-recommendation (bandit) jobs: arm scores, Thompson assignment, LinUCB,
regret, the value of policies, and time-to-reward survival regression.

The log holds one row per shown recommendation (rows equal in ``log_id`` are
copies); ``reward`` is null while pending.  Arm names compare trimmed and
lower-cased.  Per-arm statistics are aggregates over the log; what reaches
the driver is one row per arm (six arms), never the log.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.scalar import normalized_text
from millrace.operators.clean import dedupe_on
from millrace.operators.ranking import ordered_row_number, ordered_running_sum
from millrace.session import run_dir, shared_dir
from millrace.sources.tables import read_table

CONTEXT_DIM = 5


def arm_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log_id with the arm name normalised."""
    log = read_table(spark, data_dir, "arm_log").select(
        "log_id", "request_id", "member_id", "arm", "propensity", "context", "shown_at", "reward", "rewarded_at"
    )
    return dedupe_on(log, ["log_id"]).withColumn("arm", normalized_text("arm"))


def rewarded(log: DataFrame) -> DataFrame:
    return log.where(F.col("reward").isNotNull())


def arm_statistics(log: DataFrame, epsilon: float = 0.1) -> DataFrame:
    """n, wins, mean, confidence bounds, greedy flag and epsilon-greedy probability per arm."""
    per_arm = rewarded(log).groupBy("arm").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum(F.when(F.col("reward") == 1, 1).otherwise(0)).cast("bigint").alias("wins"),
    )
    # one row per arm: a window over the whole arm table is bounded by the number of arms
    everything = Window.partitionBy()
    stats = per_arm.select(
        "*",
        (F.col("wins") / F.col("n")).alias("mean"),
        F.sum("n").over(everything).alias("_t"),
        F.count(F.lit(1)).over(everything).alias("_k"),
        F.row_number().over(Window.orderBy(F.col("wins") / F.col("n") * -1, "arm")).alias("_order"),
    )
    width = F.sqrt(2.0 * F.log(F.col("_t")) / F.col("n"))
    greedy = F.col("_order") == 1
    return stats.select(
        "arm",
        "n",
        "wins",
        "mean",
        (F.col("mean") + width).alias("upper"),
        (F.col("mean") - width).alias("lower"),
        greedy.alias("greedy"),
        (F.lit(epsilon) / F.col("_k") + F.when(greedy, F.lit(1.0 - epsilon)).otherwise(F.lit(0.0))).alias(
            "probability"
        ),
    )


def arm_scores(spark: SparkSession, data_dir: str, epsilon: float = 0.1) -> DataFrame:
    """Mean reward, confidence bounds, greedy choice and epsilon-greedy probability of each arm."""
    return arm_statistics(arm_log(spark, data_dir), epsilon)


def cumulative_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running regret of the logged choices against the best arm's mean, in time order.

    Regrets are summed as 18-digit decimals, so the running total does not
    depend on how the rows are split across partitions.
    """
    log = arm_log(spark, data_dir)
    stats = arm_statistics(log).select("arm", "mean")
    best = stats.agg(F.max("mean").alias("_best"))
    rows = rewarded(log).select("log_id", "shown_at", "arm").join(F.broadcast(stats), "arm").join(
        F.broadcast(best), how="inner"
    )
    rows = rows.select(
        "log_id", "shown_at", (F.col("_best") - F.col("mean")).cast("decimal(38,18)").alias("_regret")
    )
    summed = ordered_running_sum(rows, [F.col("shown_at").asc(), F.col("log_id").asc()], "_regret", "_cum")
    return summed.select(
        "log_id", "shown_at", F.col("_regret").cast("double").alias("regret"),
        F.col("_cum").cast("double").alias("cumulative_regret"),
    )


def _beta_params(log: DataFrame) -> list[tuple[str, float, float]]:
    stats = rewarded(log).groupBy("arm").agg(
        F.sum(F.when(F.col("reward") == 1, 1).otherwise(0)).alias("wins"),
        F.sum(F.when(F.col("reward") == 1, 0).otherwise(1)).alias("losses"),
    )
    return sorted((r.arm, float(r.wins) + 1.0, float(r.losses) + 1.0) for r in stats.collect())


def thompson_assign(
    spark: SparkSession, data_dir: str, requests: DataFrame | None = None, seed: int = 2024
) -> DataFrame:
    """One arm per request: the largest of one Beta(wins+1, losses+1) draw per arm.

    Each request's draws come from a generator seeded by (seed, request_id),
    so a request gets the same arm on any partitioning or rerun.  The per-arm
    posteriors (one pair of numbers per arm) travel with the task closure.
    """
    log = arm_log(spark, data_dir)
    params = _beta_params(log)
    arms = [p[0] for p in params]
    a = np.array([p[1] for p in params])
    b = np.array([p[2] for p in params])
    if requests is None:
        requests = log.select("request_id").distinct()

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["request_id"].to_numpy()
            chosen = []
            for rid in ids:
                rng = np.random.default_rng([seed, int(rid) & 0xFFFFFFFFFFFFFFFF])
                chosen.append(arms[int(np.argmax(rng.beta(a, b)))] if arms else None)
            yield pd.DataFrame({"request_id": ids, "arm": chosen})

    return requests.select("request_id").mapInPandas(draw, "request_id long, arm string")


def _context_sums(log: DataFrame) -> DataFrame:
    x = F.col("context")
    return rewarded(log).groupBy("arm").agg(
        F.array(*[F.sum(x[i] * x[j]) for i in range(CONTEXT_DIM) for j in range(CONTEXT_DIM)]).alias("xx"),
        F.array(*[F.sum(F.col("reward") * x[i]) for i in range(CONTEXT_DIM)]).alias("rx"),
    )


def linucb_estimates(log: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """``arm, theta, A^-1`` of each arm by name, where A = I + sum x x^T and theta = A^-1 sum r x."""
    estimates = []
    for r in sorted(_context_sums(log).collect(), key=lambda r: r.arm):
        a_inv = np.linalg.inv(np.eye(CONTEXT_DIM) + np.array(r.xx, dtype=float).reshape(CONTEXT_DIM, CONTEXT_DIM))
        estimates.append((r.arm, a_inv @ np.array(r.rx, dtype=float), a_inv))
    return estimates


def linucb_best(estimates: list[tuple[str, np.ndarray, np.ndarray]], alpha: float = 1.0) -> Column:
    """The arm with the highest upper-confidence score for a row's ``context``, and ``neg``, the score negated."""
    x = F.col("context")
    scores = []
    for arm, theta, a_inv in estimates:
        mean = sum(F.lit(float(theta[i])) * x[i] for i in range(CONTEXT_DIM))
        quad = sum(F.lit(float(a_inv[i, j])) * x[i] * x[j] for i in range(CONTEXT_DIM) for j in range(CONTEXT_DIM))
        score = mean + F.lit(alpha) * F.sqrt(F.greatest(quad, F.lit(0.0)))
        # negated score first so array_min picks the largest score, then the first arm name
        scores.append(F.struct((-score).alias("neg"), F.lit(arm).alias("arm")))
    return F.array_min(F.array(*scores))


def linucb_choice(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Per-arm ridge estimates of reward from context; every logged request's best upper-confidence arm.

    The sums behind the estimates are per-arm aggregates (d x d numbers per
    arm); theta is solved on the driver, written out, and each row is scored
    with the resulting literals.  Ties go to the alphabetically first arm.
    """
    log = arm_log(spark, data_dir)
    estimates = linucb_estimates(log)
    out = run_dir(spark, "linucb")
    spark.createDataFrame(
        [(arm, [float(v) for v in theta]) for arm, theta, _ in estimates], "arm string, theta array<double>"
    ).write.mode("overwrite").parquet(f"{out}/theta")
    if not estimates:
        return spark.createDataFrame([], "log_id long, arm string, score double")
    return log.select("log_id", linucb_best(estimates, alpha).alias("_b")).select(
        "log_id", F.col("_b.arm").alias("arm"), (-F.col("_b.neg")).alias("score")
    )


POLICIES = ["greedy", "upper_bound", "epsilon_greedy", "linucb", "uniform", "logged"]


def policy_values(log: DataFrame, epsilon: float = 0.1) -> DataFrame:
    """``policy, rows, value, std_error``: what each way of choosing arms would have earned per recommendation.

    The earlier half of the rewarded rows teaches the policies, and the later
    half judges them: a reward counts as often as the policy would show the
    row's arm, over how often the log did.
    """
    usable = rewarded(log).where(F.col("propensity") > 0)
    rows = ordered_row_number(usable, ["shown_at", "log_id"], name="_place", kind="bigint").checkpoint()
    half = rows.count() // 2
    taught, judging = rows.where(F.col("_place") <= half), rows.where(F.col("_place") > half)
    # one row for each arm
    arms = sorted(arm_statistics(taught, epsilon).collect(), key=lambda r: r.arm)
    estimates = linucb_estimates(taught)

    def shown(chosen: Column | str | None) -> Column:
        return F.coalesce((F.col("arm") == chosen).cast("double"), F.lit(0.0)) if chosen is not None else F.lit(0.0)

    def among(chances: dict[str, float]) -> Column:
        return sum((F.when(F.col("arm") == arm, chance).otherwise(0.0) for arm, chance in chances.items()), F.lit(0.0))

    chances = {
        "greedy": shown(next((F.lit(r.arm) for r in arms if r.greedy), None)),
        "upper_bound": shown(F.lit(max(arms, key=lambda r: r.upper).arm) if arms else None),  # the first of equals
        "epsilon_greedy": among({r.arm: r.probability for r in arms}),
        "linucb": shown(linucb_best(estimates)["arm"] if estimates else None),
        "uniform": among({r.arm: 1.0 / len(arms) for r in arms}),
        "logged": F.col("propensity"),
    }
    gain = {policy: chance * F.col("reward") / F.col("propensity") for policy, chance in chances.items()} | {"logged": F.col("reward").cast("double")}
    each = judging.select(F.inline(F.array(*(F.struct(F.lit(p).alias("policy"), gain[p].alias("gain")) for p in POLICIES))))
    found = each.groupBy("policy").agg(F.count(F.lit(1)).alias("rows"), F.avg("gain").alias("value"), (F.stddev_samp("gain") / F.sqrt(F.count(F.lit(1)))).alias("std_error"))
    names = log.sparkSession.createDataFrame([(p,) for p in POLICIES], "policy string")
    return names.join(found, "policy", "left").select("policy", F.coalesce("rows", F.lit(0)).alias("rows"), "value", "std_error")


def policy_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value of six ways to choose recommendation arms, told from logged rewards alone."""
    return policy_values(arm_log(spark, data_dir))


def survival_times(log: DataFrame) -> DataFrame:
    """``arm, context, log_hours, event``: how long each recommendation waited for its reward.

    A row that lacks the reward or its time is pending, and has waited until
    the log's latest showing.  Times below a second count as one.
    """
    # a single row
    latest = F.broadcast(log.agg(F.max("shown_at").alias("_end")))
    pending = F.col("reward").isNull() | F.col("rewarded_at").isNull()
    end = F.when(pending, F.col("_end")).otherwise(F.col("rewarded_at"))
    hours = F.greatest((F.unix_micros(end) - F.unix_micros("shown_at")) / 3.6e9, F.lit(1 / 3600))
    return log.join(latest, how="inner").select("arm", "context", F.log(hours).alias("log_hours"), (~pending & (F.col("reward") == 1)).cast("double").alias("event"))


def fit_weibull(times: DataFrame, tolerance: float = 1e-8, max_steps: int = 100) -> tuple[dict[str, float], np.ndarray, float]:
    """Each arm's constant, the weights of the context and the scale of a Weibull model of log time.

    Maximum likelihood by Newton steps.  With the inverse scale and the
    weights divided by the scale as unknowns, the likelihood has a single
    peak.  A step reads one row of sums per arm.  Arms without any event are
    left out: the longer their rewards take, the likelier the log.
    """
    spark, d = times.sparkSession, CONTEXT_DIM
    z = [*(-F.col("context")[i] for i in range(d)), F.lit(-1.0), F.col("log_hours")]
    starts = times.groupBy("arm").agg(F.sum("event").alias("n"), F.sum(F.exp("log_hours")).alias("t")).where("n > 0").collect()
    arms = {r.arm: i for i, r in enumerate(sorted(starts, key=lambda r: r.arm))}
    if not arms:
        return {}, np.full(d, np.nan), np.nan
    size = d + len(arms) + 1
    point = np.zeros(size)
    point[-1] = 1.0
    for r in starts:
        point[d + arms[r.arm]] = np.log(r.t / r.n)

    def measure(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The log likelihood at a point, its slope and its curvature."""
        table = F.broadcast(spark.createDataFrame([(arm, [*map(float, at[:d]), float(at[d + i]), float(at[-1])]) for arm, i in arms.items()], "arm string, at array<double>"))
        rows = times.join(table, "arm")
        e = sum((z[i] * F.col("at")[i] for i in range(1, d + 2)), z[0] * F.col("at")[0])
        weight = F.exp(e)
        sums = rows.groupBy("arm").agg(
            F.sum(F.col("event") * (e + F.log(F.col("at")[d + 1])) - weight).alias("value"),
            F.sum("event").alias("n"),
            F.array(*(F.sum((F.col("event") - weight) * x) for x in z)).alias("slope"),
            F.array(*(F.sum(weight * x * y) for x in z for y in z)).alias("bend"),
        )
        value, slope, bend = 0.0, np.zeros(size), np.zeros((size, size))
        for r in sorted(sums.collect(), key=lambda r: r.arm):
            own = [*range(d), d + arms[r.arm], size - 1]
            value += r.value
            slope[own] += r.slope
            slope[-1] += r.n / at[-1]
            bend[np.ix_(own, own)] += np.array(r.bend).reshape(d + 2, d + 2)
            bend[-1, -1] += r.n / at[-1] ** 2
        return value, slope, bend

    value, slope, bend = measure(point)
    for _ in range(max_steps):
        step = np.linalg.lstsq(bend, slope, rcond=None)[0]
        rise = slope @ step
        if rise <= tolerance * tolerance * max(1.0, abs(value)):
            scale = 1.0 / point[-1]
            return {arm: float(point[d + i] * scale) for arm, i in arms.items()}, point[:d] * scale, float(scale)
        share = 1.0
        while True:
            tried = point + share * step
            new = measure(tried) if tried[-1] > 0 else (-np.inf,)
            if new[0] >= value + 1e-4 * share * rise - 1e-11 * abs(value):
                break
            share /= 2
        point, (value, slope, bend) = tried, new
    raise RuntimeError(f"the survival fit did not settle in {max_steps} steps")


def reward_survival_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How context and arm stretch the time from a recommendation to its reward (log hours, Weibull).

    An arm that never earned a reward has no finite coefficient; its value is null.
    """
    log = arm_log(spark, data_dir)
    shared_dir(spark)
    times = survival_times(log).checkpoint()
    arms, context, scale = fit_weibull(times)
    names = sorted(r.arm for r in times.select("arm").distinct().collect())
    rows = [(f"context_{i + 1}", float(v)) for i, v in enumerate(context)] + [(arm, arms.get(arm)) for arm in names] + [("scale", scale)]
    return spark.createDataFrame(rows, "term string, value double")


_LOG = """
l AS (SELECT log_id, any_value(lower(trim(arm))) AS arm, any_value(reward) AS reward,
             any_value(shown_at) AS shown_at FROM arm_log GROUP BY log_id),
r AS (SELECT * FROM l WHERE reward IS NOT NULL),
a AS (SELECT arm, count(*)::BIGINT AS n, sum(CASE WHEN reward = 1 THEN 1 ELSE 0 END)::BIGINT AS wins
      FROM r GROUP BY arm),
t AS (SELECT sum(n) AS t, count(*) AS k FROM a),
s AS (SELECT a.*, wins / n AS mean, t.t, t.k FROM a CROSS JOIN t),
g AS (SELECT arm AS garm FROM s ORDER BY mean DESC, arm LIMIT 1)
"""

ARM_SCORES_SQL = f"""
WITH {_LOG}
SELECT arm, n, wins, mean, mean + sqrt(2 * ln(t) / n) AS upper, mean - sqrt(2 * ln(t) / n) AS lower,
       arm = garm AS greedy, 0.1 / k + CASE WHEN arm = garm THEN 1.0 - 0.1 ELSE 0 END AS probability
FROM s CROSS JOIN g
"""

CUMULATIVE_REGRET_SQL = f"""
WITH {_LOG},
m AS (SELECT max(mean) AS best FROM s),
x AS (SELECT r.log_id, r.shown_at, CAST(best - s.mean AS DECIMAL(38, 18)) AS regret
      FROM r JOIN s USING (arm) CROSS JOIN m)
SELECT log_id, shown_at, CAST(regret AS DOUBLE) AS regret,
       CAST(sum(regret) OVER (ORDER BY shown_at, log_id ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS cumulative_regret
FROM x
"""

