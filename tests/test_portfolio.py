"""Approximate portfolio views against their exact counterparts."""

import os

from pyspark.sql import functions as F

from loanbook.operators import portfolio, report
from loanbook.sources.tables import LoanTables


def test_approximate_views_are_within_tolerance(spark, data_dir):
    t = LoanTables.read(spark, os.path.join(data_dir, "sf0.01"))
    tagged = report.delinquency_report(t, "2020-03-15", tagged=True)
    approx = {r["fininstid"]: r["overdue_loans"]
              for r in portfolio.approx_overdue_loans_by_institution(tagged).collect()}
    exact = {r["fininstid"]: r["n"] for r in tagged.where(F.col("dueterms") > 0)
             .groupBy("fininstid").agg(F.countDistinct("applyid").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n

    q = portfolio.approx_overdue_days_quantiles(tagged).collect()
    for book in {r["book"] for r in q}:
        days = sorted(r["overduedays"] for r in tagged.where((F.col("book") == book) & (F.col("overduedays") > 0))
                      .select("overduedays").collect())
        n = len(days)
        for r in (r for r in q if r["book"] == book):
            # Some value equal to the estimate must sit within 0.01 n of rank p n.
            ranks = [i + 1 for i, v in enumerate(days) if v == r["overduedays"]]
            assert ranks and min(abs(k - r["p"] * n) for k in ranks) <= 0.01 * n + 1


def test_top_k_ranks_by_total_then_keys(spark, data_dir):
    t = LoanTables.read(spark, os.path.join(data_dir, "sf0.001"))
    rep = report.delinquency_report(t, "2020-03-15")
    top = portfolio.top_overdue_loans(rep, 10).collect()
    rows = rep.collect()

    def total(r):
        return sum(r[c] or 0.0 for c in ("dueseed", "dueinterest", "dueremain", "overduefine"))

    expect = sorted(rows, key=lambda r: (-total(r), r["applyid"], r["applycd"]))[:10]
    assert [r["rank"] for r in top] == list(range(1, len(expect) + 1))
    assert [(r["applyid"], r["applycd"]) for r in top] == [(r["applyid"], r["applycd"]) for r in expect]
