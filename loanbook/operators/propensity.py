"""Delinquency propensity: how likely an open loan is to enter or deepen arrears.

The score is the loan's share of instalments that were paid late or are
still unpaid, as known on D, shrunk towards the portfolio share (a
beta-binomial estimate): a loan with little history scores near the
portfolio, one with a long record near its own share.  Only what was known on
D is used: a payment counts if it was made before the day after D, so the
score can be rebuilt for any past date and checked against what happened
next.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import dates
from loanbook.functions import ledger as L
from loanbook.operators.loans import open_loans
from loanbook.rules import DEFAULT_RULES, Rules

# Risk bands: score below the first bound is low, below the second medium.
BAND_BOUNDS = (0.1, 0.3)
# A payment up to this many days after its due day still counts as on time.
GRACE_DAYS = 3


def instalment_history(schedule: DataFrame, as_of, rules: Rules = DEFAULT_RULES,
                       grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per loan: instalments due before D, those paid on time, paid late, and
    unpaid as of D, and the days late of the late payments."""
    d_end = dates.next_day_start(as_of)
    inst = L.is_principal(rules) | L.is_interest(rules) | L.is_balloon(rules)
    due = F.col("repaydate") < dates.day_start(as_of)
    known_paid = F.col("realpaiddate").isNotNull() & (F.col("realpaiddate") < d_end)
    days_late = F.datediff(L.due_day("realpaiddate"), L.due_day("repaydate"))
    late = known_paid & (days_late > grace_days)
    return (schedule.where(inst & due & F.col("applyid").isNotNull())
            .groupBy("applyid")
            .agg(F.count(F.lit(1)).alias("instalments_due"),
                 L.count_if(known_paid & ~late).alias("paid_on_time"),
                 L.count_if(late).alias("paid_late"),
                 L.count_if(~known_paid).alias("unpaid"),
                 F.avg(F.when(late, days_late)).alias("avg_days_late")))


def delinquency_propensity(applications: DataFrame, schedule: DataFrame, as_of,
                           rules: Rules = DEFAULT_RULES, prior_strength: float = 10.0,
                           grace_days: int = GRACE_DAYS) -> DataFrame:
    """Score every open loan of the snapshot of D (distinct applyid, applycd)."""
    loans = open_loans(applications, as_of).select("applyid", "applycd").distinct()
    return score_loans(loans, schedule, as_of, rules, prior_strength, grace_days)


def score_loans(loans: DataFrame, schedule: DataFrame, as_of, rules: Rules = DEFAULT_RULES,
                prior_strength: float = 10.0, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Score ``loans`` (distinct applyid, applycd) by what was known on D.

    score = (late + unpaid + k * p0) / (due + k), where p0 is the portfolio
    share of late or unpaid instalments among these loans and k the prior
    strength.  Loans without instalment history score p0.  The portfolio
    share is one global aggregate brought to the driver as a number.
    """
    hist = instalment_history(schedule, as_of, rules, grace_days)
    joined = loans.join(hist, "applyid", "left").na.fill(
        0, ["instalments_due", "paid_on_time", "paid_late", "unpaid"])
    bad = F.col("paid_late") + F.col("unpaid")
    totals = joined.agg(F.sum(bad).alias("bad"), F.sum("instalments_due").alias("due")).first()
    p0 = float(totals["bad"]) / float(totals["due"]) if totals["due"] else 0.0
    k = float(prior_strength)
    score = (bad + F.lit(k * p0)) / (F.col("instalments_due") + F.lit(k))
    lo, hi = BAND_BOUNDS
    return joined.select(
        "applyid", "applycd",
        F.col("instalments_due").cast("bigint"), F.col("paid_on_time").cast("bigint"),
        F.col("paid_late").cast("bigint"), F.col("unpaid").cast("bigint"), "avg_days_late",
        score.alias("score"),
        F.when(score < lo, F.lit("low")).when(score < hi, F.lit("medium")).otherwise(F.lit("high")).alias("band"))


def later_delinquency(schedule: DataFrame, start, end, rules: Rules = DEFAULT_RULES,
                      grace_days: int = GRACE_DAYS) -> DataFrame:
    """Outcome per loan over [start, end): 1 when an instalment of a real term
    falling due in that window is unpaid or was paid more than ``grace_days`` late."""
    inst = L.is_principal(rules) | L.is_interest(rules) | L.is_balloon(rules)
    in_window = (F.col("repaydate") >= dates.day_start(start)) & (F.col("repaydate") < dates.day_start(end))
    late = L.is_unpaid() | (F.datediff(L.due_day("realpaiddate"), L.due_day("repaydate")) > grace_days)
    return (schedule.where(inst & in_window & (F.col("seqno") > 0) & F.col("applyid").isNotNull())
            .groupBy("applyid").agg(F.max(F.when(late, 1).otherwise(0)).alias("delinquent")))


def backtest_scores(originations: DataFrame, applications: DataFrame, schedule: DataFrame, start, end,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score and later outcome of each loan begun and not closed before ``start``
    that had an instalment due in [start, end).  The score uses what was known
    on the evening before ``start``."""
    outcome = later_outcomes(originations, applications, schedule, start, end, rules)
    loans = outcome.select("applyid", F.lit(None).cast("string").alias("applycd"))
    known = dates.as_date(start) - timedelta(days=1)
    return score_loans(loans, schedule, known, rules).select("applyid", "score").join(outcome, "applyid")


def later_outcomes(originations: DataFrame, applications: DataFrame, schedule: DataFrame, start, end,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``later_delinquency`` of the loans begun and not closed before ``start``."""
    begun = originations.where(F.col("origdate") < dates.date_lit(start)).select("applyid")
    closed = applications.where(F.col("closedate") < dates.day_start(start)).select("applyid")
    return (later_delinquency(schedule, start, end, rules)
            .join(begun, "applyid", "left_semi").join(closed, "applyid", "left_anti"))


def count_scores(scored: DataFrame, score: str = "score", label: str = "delinquent") -> DataFrame:
    """Loans and late loans of each distinct score, a small table: score, n, pos."""
    return scored.groupBy(F.col(score).alias("score")).agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("pos"))


def ranking_accuracy(counts: DataFrame, bins: int = 1000) -> float | None:
    """The chance that a late loan outscores another one, ties counting half; None if either kind is missing.

    Exact: scores in [0, 1] are ordered within each of ``bins`` ranges, and only
    the ranges' totals, one row each, are ordered as a whole.
    """
    counts = counts.select("score", "pos", (F.col("n") - F.col("pos")).alias("neg"),
                           F.floor(F.col("score") * bins).alias("bin"))
    before = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    below = (counts.groupBy("bin").agg(F.sum("neg").alias("neg"))
             .select("bin", F.coalesce(F.sum("neg").over(before), F.lit(0)).alias("below")))
    within = Window.partitionBy("bin").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.col("below") + F.coalesce(F.sum("neg").over(within), F.lit(0)) + F.col("neg") / 2
    r = counts.join(below, "bin").select("pos", "neg", beaten.alias("beaten")).agg(
        F.sum(F.col("pos") * F.col("beaten")).alias("won"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).first()
    return float(r["won"]) / (float(r["pos"]) * float(r["neg"])) if r["pos"] and r["neg"] else None


def auc(scored: DataFrame, score: str = "score", label: str = "delinquent") -> float | None:
    """``ranking_accuracy`` of loans that are not counted yet."""
    return ranking_accuracy(count_scores(scored, score, label))


def backtest_bands(counts: DataFrame) -> DataFrame:
    """Predicted against observed lateness per tenth of the score (``counts`` as from ``count_scores``).

    Ten rows, also for bands without loans, whose predicted and observed are NULL.
    The totals and the ranking accuracy are the same in every row.
    """
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("pos"), F.lit(0)).alias("pos")).first()
    band = F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int")
    found = counts.groupBy(band.alias("band")).agg(
        F.sum("n").alias("loans"), F.sum("pos").alias("late"), F.sum(F.col("score") * F.col("n")).alias("total"))
    bands = counts.sparkSession.range(10).select(F.col("id").cast("int").alias("band"))
    return bands.join(found, "band", "left").select(
        "band", F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late_loans"),
        (F.col("total") / F.col("loans")).alias("predicted"), (F.col("late") / F.col("loans")).alias("observed"),
        F.lit(totals["n"]).cast("bigint").alias("all_loans"), F.lit(totals["pos"]).cast("bigint").alias("all_late"),
        F.lit(ranking_accuracy(counts)).cast("double").alias("auc"))
