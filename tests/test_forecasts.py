"""Cures, forecasts, rates and the lateness model against plain versions, on made-up random ledgers."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanbook import schemas
from loanbook.operators import arrears, forecast, lateness, rates
from loanbook.plans import jobs
from tests.test_arrears import AS_OF, IN_HOUSE, book, overdue, starts_of

INSTALMENTS = (12, 13, 14, 22)


def test_cures_follow_from_the_episodes(book):
    _, loans, _, (_, applications, schedule) = book
    schedule = schedule.where("realpaiddate is not null or seqno = 14")  # else nearly all arrears last to the end
    institution = {i: min(a[2] for a in loans if a[0] == i and a[2]) for i in {a[0] for a in loans}}
    episodes = defaultdict(list)
    for e in arrears.arrears_episodes(schedule, AS_OF).collect():
        if e["applyid"] in institution:
            episodes[institution[e["applyid"]]].append((e["days"], e["ongoing"]))
    expected = []
    for code, lengths in episodes.items():
        share = 1.0
        for days in sorted({n for n, ongoing in lengths if not ongoing}):
            at_risk, cured = sum(n >= days for n, _ in lengths), lengths.count((days, False))
            share *= 1 - cured / at_risk
            expected.append((code, days, at_risk, cured, pytest.approx(share)))
    got = sorted(map(tuple, arrears.time_to_cure(applications, schedule, AS_OF).collect()))
    assert got == sorted(expected, key=lambda r: r[:2]) and len(got) > 2
    assert arrears.time_to_cure(applications, schedule.limit(0), AS_OF).count() == 0


def test_default_forecast_counts_moves_of_the_bureau_file(book):
    *_, frames = book
    moves, loans, balance = defaultdict(int), defaultdict(int), defaultdict(Decimal)
    for r in arrears.credit_bureau_file(*frames, AS_OF).collect():
        day, states = dt.date(2020, 3, 1), []
        for c in r["profile"]:
            gone = c == "-" or r["closed_on"] and day > r["closed_on"]
            states.append(None if gone else min(int(c), 3))
            day = (day - dt.timedelta(days=1)).replace(day=1)
        for new, old in zip(states, states[1:]):
            if new is not None and old is not None:
                moves[old, new] += 1
        if r["closed_on"] is None:
            loans[states[0]] += 1
            balance[states[0]] += r["balance"]
    chance = {s: [float(s == t) for t in range(4)] for s in range(4)}
    seen = {s: sum(moves[s, t] for t in range(4)) for s in range(4)}
    for _ in range(12):
        for s, now in chance.items():
            chance[s] = [sum(now[u] * (float(u == t) if u == 3 or not seen[u] else moves[u, t] / seen[u]) for u in range(4)) for t in range(4)]
    got = sorted(map(tuple, forecast.default_forecast(*frames, AS_OF).collect()))
    assert got == [(s, seen[s], loans[s], balance[s], pytest.approx(chance[s][3]), pytest.approx(float(balance[s]) * chance[s][3])) for s in range(4)]
    empty = forecast.default_forecast(*[f.limit(0) for f in frames], AS_OF).collect()
    assert sorted(tuple(r) for r in empty) == [(s, 0, 0, 0, float(s == 3), 0.0) for s in range(4)]


def test_collections_are_counted_by_hand_and_not_foreseen(book):
    charges, _, starts, (originations, _, schedule) = book
    month = dt.date(2019, 7, 1)
    began = {i for i, day, _ in starts if day and day < month}
    late = {c[0] for c in overdue(charges, month)} & began
    expected = {}
    for group in (True, False):
        mine = [c for c in charges if c[0] in (late if group else began - late) and (c[2] or 0) > 0 and c[3] in INSTALMENTS and c[4] is not None]
        for m in range(7, 13):
            total = lambda at: sum((c[4] for c in mine if c[at] and (c[at].year, c[at].month) == (2019, m)), Decimal(0))
            if late if group else began - late:
                expected[group, f"2019-{m:02}"] = (len(late if group else began - late), total(6), total(7))
    got = {(r["in_arrears"], r["month"]): r for r in forecast.collections_forecast(originations, schedule, month).collect()}
    assert {k: (r["loans"], r["due"], r["actual"]) for k, r in got.items()} == expected
    later = F.col("realpaiddate") >= F.lit(month)
    for changed in (F.lit(None).cast("timestamp_ntz"), F.lit(dt.datetime(2021, 1, 1)).cast("timestamp_ntz")):
        hidden = schedule.withColumn("realpaiddate", F.when(later, changed).otherwise(F.col("realpaiddate")))
        for r in forecast.collections_forecast(originations, hidden, month).collect():
            assert r["forecast"] == pytest.approx(got[r["in_arrears"], r["month"]]["forecast"])


def test_forecast_comes_close_to_what_was_collected(spark, data_dir):
    totals = defaultdict(lambda: [0.0, 0.0])
    for r in jobs.collections_forecast(spark, f"{data_dir}/sf0.1").collect():
        totals[r["in_arrears"]][0] += r["forecast"]
        totals[r["in_arrears"]][1] += float(r["actual"])
    for in_arrears, (foreseen, actual) in totals.items():
        assert foreseen == pytest.approx(actual, rel=0.2 if in_arrears else 0.1)


def plain_rate(flows, lent):
    if lent <= 0 or any(a < 0 or n <= 0 for n, a in flows):
        return None
    value = lambda r: sum(float(a) / (1 + r) ** (n / 365) for n, a in flows) - float(lent)
    low, high = 0.0, 10.0
    if value(low) < -1e-6 or value(high) > 1e-6:
        return None
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) > 0 else (low, middle)
    return pytest.approx(low, abs=1e-6)


def test_rates_equal_bisection(spark, book):
    charges, loans, starts, (originations, applications, _) = book
    begun = starts_of(loans, starts)
    day = lambda n: dt.datetime(2019, 1, 1) + dt.timedelta(days=n)
    sound = []
    for loan, size, gap in [(1, 12, 30), (2, 3, 200), (4, 1, 4000), (5, 5, 1)]:
        for term in range(1, size + 1):
            due, paid = day(gap * term + 800), day(gap * term + 800 + term % 3 * 20)
            sound += [(loan, None, term, 12, Decimal("100.00"), 1, due, paid, "202001"), (loan, None, term, 13, Decimal(term), 1, due, paid, "202001")]
    sound += [(1, None, 2, 16, Decimal("50.00"), 1, day(900), day(990), "202001"), (2, None, 1, 16, Decimal("5.00"), 1, day(900), None, "202001")]
    seen = 0
    for rows in (charges, sound, sound + sound[:7], [c for c in charges if c[4] and c[4] > 0] + sound):
        expected = []
        for loan, start in begun.items():
            mine = {(c[2], c[3], c[4], c[6].date(), c[7]) for c in rows if c[0] == loan and (c[2] or 0) > 0 and c[4] is not None and c[6]}
            agreed = [c for c in mine if c[1] in INSTALMENTS]
            if not agreed:
                continue
            lent = sum((c[2] for c in agreed if c[1] in (12, 14)), Decimal(0))
            paid = [c for c in mine if c[4] and c[1] in (*INSTALMENTS, 16)]
            expected.append((loan, lent, plain_rate([((c[3] - start).days, c[2]) for c in agreed], lent),
                             plain_rate([((c[4].date() - start).days, c[2]) for c in paid], lent) if all(c[4] for c in agreed) else None))
        got = sorted(map(tuple, rates.effective_rates(originations, applications, spark.createDataFrame(rows, schemas.SCHEDULE)).collect()))
        assert got == sorted(expected, key=lambda r: r[0])
        seen += sum(r[2] is not None for r in got) + sum(r[3] is not None for r in got)
    assert seen > 8


def test_features_use_only_what_was_known(book):
    charges, *_, (_, _, schedule) = book
    day = dt.date(2019, 6, 1)
    terms, shares = defaultdict(set), defaultdict(list)
    for c in overdue(charges, day):
        terms[c[0]].add(c[2])
    for c in charges:
        if (c[2] or 0) > 0 and c[3] in INSTALMENTS and c[6] and c[6].date() < day:
            known = c[7] if c[7] and c[7].date() < day else None
            shares[c[0]].append(known is None or (known.date() - c[6].date()).days > 3)
    got = {r["applyid"]: (r["late_share"], r["overdue_terms"]) for r in lateness.lateness_features(schedule, day).where("applyid is not null").collect()}
    assert got == {i: (sum(shares[i]) / max(1, len(shares[i])), len(terms[i])) for i in {*shares, *terms} - {None}}


def test_weights_minimise_the_penalised_loss(spark):
    rows = [(0.0, 0, 50, 2), (0.1, 0, 30, 4), (0.5, 1, 10, 6), (0.9, 3, 8, 7), (1.0, 40, 3, 3), (0.3, 2, 5, 0)]
    counts = spark.createDataFrame(rows, "late_share double, overdue_terms long, n long, pos long")
    weights = lateness.fit(counts)

    def slope(i):
        total = weights[i] if i else 0.0
        for share, terms, n, pos in rows:
            x = (1.0, share, terms)
            total += x[i] * (n / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - pos)
        return total

    assert all(abs(slope(i)) < 1e-6 for i in range(3))
    assert lateness.fit(counts.withColumn("pos", F.col("n"))) is None and lateness.fit(counts.limit(0)) is None


def test_model_job_reports_both_accuracies(spark, data_dir):
    got = {r["name"]: r for r in jobs.lateness_model(spark, f"{data_dir}/sf0.01").collect()}
    assert set(got) == {"intercept", "late_share", "overdue_terms"}
    score = jobs.propensity_backtest(spark, f"{data_dir}/sf0.01").first()["auc"]
    assert all(r["score_auc"] == pytest.approx(score) and r["auc"] > 0.6 for r in got.values())
