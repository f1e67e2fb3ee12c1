"""Propensity scores: features checked by hand on a tiny ledger, and held-out
ranking accuracy on the real tables (score on one date, outcome afterwards)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from loanbook import schemas
from loanbook.operators import propensity as P
from loanbook.sources.tables import LoanTables, read_table
from tests import golden as G


def test_history_counts_only_what_was_known_on_the_date(spark):
    # Made-up ledger: one loan, four instalments.
    rows = [
        (1, None, 1, 12, G.m(10), 1, G.ts("2020-01-01"), G.ts("2020-01-02"), "202001"),  # on time (grace)
        (1, None, 2, 12, G.m(10), 1, G.ts("2020-02-01"), G.ts("2020-02-20"), "202002"),  # late
        (1, None, 3, 12, G.m(10), 1, G.ts("2020-03-01"), G.ts("2020-03-20"), "202003"),  # paid after D: unpaid
        (1, None, 4, 12, G.m(10), 1, G.ts("2020-04-01"), None, "202004"),  # not yet due
        (1, None, 4, 16, G.m(1), 1, G.ts("2020-02-01"), None, "202002"),  # penalty: not an instalment
    ]
    sched = spark.createDataFrame(rows, schemas.SCHEDULE)
    h = P.instalment_history(sched, dt.date(2020, 3, 15)).first()
    assert (h["instalments_due"], h["paid_on_time"], h["paid_late"], h["unpaid"]) == (3, 1, 1, 1)


def test_scores_rank_later_delinquency_on_held_out_period(spark, data_dir):
    t = LoanTables.read(spark, os.path.join(data_dir, "sf0.01"))
    train, end = dt.date(2019, 10, 1), dt.date(2019, 12, 1)
    # Score as of the training date: every loan of the latest snapshot, treated as open then.
    apps = t.applications.withColumn("dt", F.lit(train.isoformat()))
    scored = P.delinquency_propensity(apps, t.schedule, train)
    outcome = P.later_delinquency(t.schedule, train, end)
    joined = scored.join(outcome, "applyid")
    assert joined.count() > 100
    assert P.auc(joined) > 0.75


def test_every_open_loan_is_scored_once_per_code(spark):
    t = G.tables(spark)
    s = P.delinquency_propensity(t.applications, t.schedule, G.AS_OF)
    open_pairs = {(r[0], r[1]) for r in G.APPLICATIONS if r[4] == G.D and r[3] is None}
    got = [(r["applyid"], r["applycd"]) for r in s.collect()]
    assert sorted(got, key=str) == sorted(open_pairs, key=str)
    assert all(0.0 <= r["score"] <= 1.0 for r in s.collect())


def test_ranking_accuracy_counts_pairs(spark):
    rows = [(0.1, 0), (0.1, 1), (0.1001, 0), (0.55, 1), (0.55, 0), (1.0, 1), (0.0, 0)]
    wins = [(a > b) + (a == b) / 2 for a, late in rows if late for b, other in rows if not other]
    scored = spark.createDataFrame(rows, "score double, delinquent int")
    assert abs(P.auc(scored) - sum(wins) / len(wins)) < 1e-12
    assert P.auc(scored.where("delinquent = 1")) is None
    got = {r["band"]: r for r in P.backtest_bands(P.count_scores(scored)).collect()}
    assert sorted(got) == list(range(10))
    assert (got[9]["loans"], got[9]["late_loans"], got[9]["predicted"]) == (1, 1, 1.0)
    assert (got[2]["loans"], got[2]["predicted"], got[2]["observed"]) == (0, None, None)
    assert (got[0]["all_loans"], got[0]["all_late"]) == (7, 3)
    assert {r["auc"] for r in P.backtest_bands(P.count_scores(scored.limit(0))).collect()} == {None}


def test_backtest_foretells_lateness_and_ignores_later_payments(spark, data_dir):
    t = LoanTables.read(spark, os.path.join(data_dir, "sf0.01"))
    originations = read_table(spark, os.path.join(data_dir, "sf0.01"), "loan_originations")
    start, end = dt.date(2019, 12, 1), dt.date(2020, 3, 1)
    scored = P.backtest_scores(originations, t.applications, t.schedule, start, end)
    assert P.auc(scored) >= 0.7
    later = t.schedule.withColumn("realpaiddate", F.when(F.col("realpaiddate") < F.lit(start), F.col("realpaiddate")))
    again = P.backtest_scores(originations, t.applications, later, start, end)
    assert not scored.select("applyid", "score").exceptAll(again.select("applyid", "score")).count()
