"""Arrears over time against the day-by-day definition, on made-up random ledgers."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from loanbook import schemas
from loanbook.operators import arrears, ledger, quality
from loanbook.plans import jobs

AS_OF = dt.date(2020, 3, 15)
IN_HOUSE = (4, 5, 6)


def made_up_book(seed):
    rng = random.Random(seed)
    day = lambda lo, hi: dt.datetime(2018, 1, 1) + dt.timedelta(days=rng.randint(lo, hi), hours=rng.choice([0, 0, 23]))
    charges = []
    for _ in range(220):
        due = day(0, 850)
        month = (due + dt.timedelta(days=rng.choice([0, 0, 0, 0, 40, 150]))).strftime("%Y%m")
        month = rng.choice([month] * 12 + [None, month + " ", month[:4] + "-" + month[4:], "", "9"])
        paid = None if rng.random() < 0.4 else due + dt.timedelta(days=rng.choice([-3, 0, 1, 5, 30, 200]))
        charges.append((rng.choice([1, 2, 3, 4, 5, 6, None]), None, rng.choice([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 14, None]),
                        rng.choice([12, 12, 13, 14, 16, 22, 9]), rng.choice([None, Decimal("-5.00"), Decimal("10.25"), Decimal("7.10")]),
                        rng.choice([1, 2, 3, 6, None]), rng.choice([due] * 20 + [None]), paid, month))
    charges += charges[:30]
    loans = [(i, f"C{i}", inst, closed, "2020-03-15") for i, inst, closed in [
        (1, 4, None), (2, 5, dt.datetime(2019, 5, 2, 8)), (3, 7, None), (4, 6, None), (5, 4, None), (5, 9, None), (7, 4, None)]]
    starts = [(1, dt.date(2018, 5, 1), 9), (1, dt.date(2018, 7, 1), 11), (2, dt.date(2018, 5, 20), 3), (3, dt.date(2018, 1, 1), 4),
              (4, None, 12), (5, dt.date(2019, 2, 3), None), (7, dt.date(2020, 3, 2), 2), (7, None, None)]
    return charges, loans, starts


def overdue(charges, day):
    """Charges overdue on ``day`` by the report's rules, with payments of that day or later not known yet."""
    waived = {(c[0], c[2]) for c in charges if c[3] == 16 and c[5] == 6}
    return [c for c in charges if c[6] and c[6].date() < day and c[8] is not None and c[8] <= day.strftime("%Y%m")
            and (c[2] or 0) > 0 and (c[7] is None or c[7].date() >= day) and (c[0], c[2]) not in waived]


def month_firsts(first, last):
    day = first
    while day <= last:
        yield day
        day = (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


@pytest.fixture(scope="module", params=[1, 2])
def book(spark, request):
    charges, loans, starts = made_up_book(request.param)
    frames = [spark.createDataFrame(rows, schema) for rows, schema in
              ((starts, schemas.ORIGINATIONS), (loans, schemas.APPLICATIONS), (charges, schemas.SCHEDULE))]
    return charges, loans, starts, frames


def starts_of(loans, starts):
    mine = {a[0] for a in loans if a[2] in IN_HOUSE}
    return {i: min(s[1] for s in starts if s[0] == i and s[1]) for i in mine if any(s[0] == i and s[1] for s in starts)}


def test_episodes_equal_the_daily_definition(book):
    charges, _, _, (_, _, schedule) = book
    expected, running = [], {}
    for n in range(810):
        day = dt.date(2018, 1, 1) + dt.timedelta(days=n)
        if day > AS_OF:
            break
        today = defaultdict(set)
        for c in overdue(charges, day):
            if c[0] is not None:
                today[c[0]].add(c[2])
        for loan in set(running) - set(today):
            expected.append((loan, *running.pop(loan)))
        for loan, terms in today.items():
            start, _, seen = running.get(loan, (day, day, set()))
            running[loan] = (start, day, seen | terms)
    expected += [(loan, *run) for loan, run in running.items()]
    got = arrears.arrears_episodes(schedule, AS_OF).collect()
    assert sorted(map(tuple, got)) == sorted(
        (loan, a, b, (b - a).days + 1, b == AS_OF, len(terms)) for loan, a, b, terms in expected)
    in_arrears = {r[0] for r in ledger.overdue_summary(schedule, AS_OF).select("applyid").collect()} - {None}
    assert in_arrears == {r["applyid"] for r in got if r["ongoing"]}


def test_vintage_curve_counts_loans_on_month_firsts(book):
    charges, loans, starts, frames = book
    cohorts = defaultdict(set)
    for loan, start in starts_of(loans, starts).items():
        cohorts[start.replace(day=1)].add(loan)
    expected = []
    for month, members in cohorts.items():
        for k, day in enumerate(month_firsts(month, AS_OF)):
            late = {c[0] for c in overdue(charges, day)} & members
            if k:
                expected.append((month.strftime("%Y-%m"), k, len(members), len(late), len(late) / len(members)))
    assert sorted(map(tuple, arrears.arrears_vintage_curve(*frames, AS_OF).collect())) == sorted(expected)


def test_bureau_file_equals_its_definition(book):
    charges, loans, starts, frames = book
    month = dt.date(2020, 3, 1)
    days = [d for d in month_firsts(dt.date(2018, 4, 1), month)][::-1]
    expected = []
    for loan, start in starts_of(loans, starts).items():
        if start >= month:
            continue
        mine = [c for c in charges if c[0] == loan]
        late = [len({c[2] for c in overdue(mine, d)}) for d in days]
        closed = [a[3].date() for a in loans if a[0] == loan and a[3] and a[3].date() < month]
        expected.append((loan, min(closed, default=None),
                         sum((c[4] or 0 for c in mine if c[3] in (12, 14) and (c[7] is None or c[7].date() >= month)), Decimal(0)),
                         sum((c[4] or 0 for c in overdue(mine, month) if c[3] in (12, 13, 14, 22)), Decimal(0)),
                         "".join("-" if start >= d else str(min(n, 9)) for n, d in zip(late, days))))
    got = sorted(map(tuple, arrears.credit_bureau_file(*frames, AS_OF).collect()))
    assert got == sorted(expected) and len(got[0][-1]) == 24


def test_bureau_job_replaces_only_its_month(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001"
    february = jobs.credit_bureau_file(spark, source, "2020-02-10", scratch_dir).count()
    march = jobs.credit_bureau_file(spark, source, "2020-03-15", scratch_dir).count()
    assert jobs.credit_bureau_file(spark, source, "2020-03-02", scratch_dir).count() == march >= february > 0
    assert jobs.credit_bureau_file(spark, source, "1990-01-01", scratch_dir).count() == 0
    counts = {str(r["month"]): r["count"] for r in spark.read.parquet(scratch_dir).groupBy("month").count().collect()}
    assert counts == {"2020-02-01": february, "2020-03-01": march}


def test_recovery_curve_equals_its_definition(book):
    charges, _, _, (_, _, schedule) = book
    expected = []
    months = defaultdict(list)
    for c in charges:
        if (c[2] or 0) > 0 and c[3] in (12, 13, 14, 22) and c[6] and c[4] is not None:
            months[c[6].date().replace(day=1)].append(c)
    for month, rows in months.items():
        last = (month + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
        due = sum(c[4] for c in rows)
        for n in (0, 7, 30, 60, 90, 180, 360):
            if last + dt.timedelta(days=n) < AS_OF:
                got = sum((c[4] for c in rows if c[7] and (c[7].date() - c[6].date()).days <= n), Decimal(0))
                expected.append((month.strftime("%Y-%m"), n, due, got, pytest.approx(float(got / due)) if due else None))
    got = sorted(map(tuple, ledger.recovery_curve(schedule, AS_OF).collect()))
    assert got == sorted(expected, key=lambda r: r[:2])


def test_term_gaps_equal_their_definition(book):
    charges, loans, starts, frames = book
    expected = []
    for loan in {a[0] for a in loans if a[2] in IN_HOUSE}:
        agreed = max((s[2] for s in starts if s[0] == loan and s[2] is not None), default=None)
        if agreed is None:
            continue
        present = {c[2] for c in charges if c[0] == loan and c[3] in (12, 14) and (c[2] or 0) > 0}
        missing = set(range(1, agreed + 1)) - present
        extra = {t for t in present if t > agreed}
        if missing or extra:
            expected.append((loan, agreed, len(missing), min(missing, default=None), len(extra)))
    assert sorted(map(tuple, quality.schedule_term_gaps(*frames).collect())) == sorted(expected)
