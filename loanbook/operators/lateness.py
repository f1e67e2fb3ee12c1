"""A fitted model of late payment: logistic regression on past lateness and present arrears."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions import dates
from loanbook.functions import ledger as L
from loanbook.operators import ledger
from loanbook.operators.propensity import GRACE_DAYS, later_outcomes
from loanbook.rules import DEFAULT_RULES, Rules

FEATURES = ("late_share", "overdue_terms")
MOST_STEPS = 100


def lateness_features(schedule: DataFrame, day, rules: Rules = DEFAULT_RULES, grace_days: int = GRACE_DAYS) -> DataFrame:
    """What was known of each loan as ``day`` began: its share of late instalments, and how many terms are overdue."""
    known = L.as_known_before(schedule, day)
    due = (F.col("seqno") > 0) & L.is_instalment(rules) & (F.col("repaydate") < dates.day_start(day))
    late = L.is_unpaid() | (F.datediff(L.due_day("realpaiddate"), L.due_day()) > grace_days)
    shares = known.where(due & F.col("applyid").isNotNull()).groupBy("applyid").agg((L.count_if(late) / F.count(F.lit(1))).alias("late_share"))
    overdue = ledger.overdue_summary(known, day, rules).select("applyid", F.col("dueterms").alias("overdue_terms"))
    return shares.join(overdue, "applyid", "full").na.fill(0, list(FEATURES))


def window_counts(originations: DataFrame, applications: DataFrame, schedule: DataFrame, start, end,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Loans (n) and late loans (pos) of the window [start, end) for each pair of features, a small table."""
    outcomes = later_outcomes(originations, applications, schedule, start, end, rules)
    return (outcomes.join(lateness_features(schedule, start, rules), "applyid", "left").na.fill(0, list(FEATURES))
            .groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("n"), F.sum("delinquent").alias("pos")))


def chance(weights: list[float]) -> Column:
    """The model's chance of paying late."""
    z = F.lit(weights[0]) + sum(F.lit(w) * F.col(name) for w, name in zip(weights[1:], FEATURES))
    return 1 / (1 + F.exp(-z))


def _solve(matrix: list[list[float]], right: list[float]) -> list[float]:
    """Solve a small positive definite system by elimination."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i, pivot in enumerate(rows):
        for other in rows[i + 1 :]:
            factor = other[i] / pivot[i]
            other[i:] = [a - factor * b for a, b in zip(other[i:], pivot[i:])]
    out = [0.0] * len(rows)
    for i in reversed(range(len(rows))):
        out[i] = (rows[i][-1] - sum(rows[i][j] * out[j] for j in range(i + 1, len(rows)))) / rows[i][i]
    return out


def fit(counts: DataFrame) -> list[float] | None:
    """Intercept and feature weights with the least penalised log-loss; None if all loans or none are late.

    The penalty is half the sum of the squared feature weights.  Each Newton step takes one
    distributed sum over ``counts``; a step that would not lower the loss is halved.
    """
    values = [F.lit(1.0), *[F.col(name).cast("double") for name in FEATURES]]
    size = range(len(values))

    def sums(weights: list[float]):
        """Loss, gradient and curvature at ``weights``."""
        p, z = chance(weights), F.lit(weights[0]) + sum(F.lit(w) * x for w, x in zip(weights[1:], values[1:]))
        loss = F.col("n") * (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))) - F.col("pos") * z
        r = counts.agg(F.sum(loss), *[F.sum((F.col("n") * p - F.col("pos")) * x) for x in values],
                       *[F.sum(F.col("n") * p * (1 - p) * values[i] * values[j]) for i in size for j in size if j <= i]).first()
        curved = iter(r[1 + len(values) :])
        curvature = [[0.0] * len(values) for _ in size]
        for i in size:
            for j in range(i + 1):
                curvature[i][j] = curvature[j][i] = next(curved) + float(i == j and i > 0)
        penalty = sum(w * w for w in weights[1:]) / 2
        return r[0] + penalty, [g + (w if i else 0.0) for i, (g, w) in enumerate(zip(r[1 : 1 + len(values)], weights))], curvature

    total = counts.agg(F.sum("n").alias("n"), F.sum("pos").alias("pos")).first()
    if not total["n"] or total["pos"] in (0, total["n"]):
        return None
    weights = [0.0] * len(values)
    loss, gradient, curvature = sums(weights)
    for _ in range(MOST_STEPS):
        step, length = _solve(curvature, gradient), 1.0
        while True:
            moved = [w - length * s for w, s in zip(weights, step)]
            new = sums(moved)
            if new[0] <= loss + 1e-12 * abs(loss) or length < 1e-6:
                break
            length /= 2
        weights, (loss, gradient, curvature) = moved, new
        if max(abs(length * s) for s in step) < 1e-10:
            break
    return weights
