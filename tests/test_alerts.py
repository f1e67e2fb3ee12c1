"""Overdue alerts from a stream in any order, against the day-by-day definition on made-up random ledgers."""

import datetime as dt
import os
from collections import defaultdict

from loanbook import schemas
from loanbook.streaming import alerts, rollups
from tests.test_arrears import AS_OF, made_up_book, overdue
from tests.test_streaming import feed, split_into_files


def plain_alerts(charges, until):
    out, before = [], set()
    day = dt.date(2018, 1, 1)
    while day <= until:
        now = {(c[0], c[2]) for c in overdue(charges, day) if c[0] is not None}
        terms = defaultdict(int)
        for loan, _ in now:
            terms[loan] += 1
        out += [(*term, day, "overdue" if term in now else "cured", terms[term[0]]) for term in now ^ before]
        before, day = now, day + dt.timedelta(days=1)
    return sorted(out)


def test_alerts_follow_the_stream_through_stops_and_late_rows(spark, scratch_dir):
    charges, *_ = made_up_book(4)
    schedule = spark.createDataFrame(charges, schemas.SCHEDULE)
    parts = split_into_files(schedule, os.path.join(scratch_dir, "parts"), 4)
    watched, state = os.path.join(scratch_dir, "watched"), os.path.join(scratch_dir, "state")
    standing = defaultdict(int)
    for upto in (2, 3, 4):  # each time the stream stops and goes on later
        feed(parts, watched, upto)
        alerts.start_overdue_alerts(spark, watched, state, lambda: AS_OF, max_files_per_trigger=1)
        arrived = [tuple(r) for r in spark.read.schema(schemas.SCHEDULE).parquet(watched).collect()]
        expected = plain_alerts(arrived, AS_OF)
        assert sorted(map(tuple, alerts.overdue_alerts_state(spark, state, AS_OF).collect())) == expected
    assert len(expected) > 60 and {"overdue", "cured"} == {r[3] for r in expected}
    for r in rollups.emitted_changes(spark, state).collect():
        standing[tuple(r[c] for c in ("applyid", "seqno", "day", "alert", "terms"))] += -1 if r["withdrawn"] else 1
    assert sorted(r for r, n in standing.items() if n) == expected and set(standing.values()) <= {0, 1}
    # A day's alerts are there when it comes, though no row arrives on it.
    day = expected[len(expected) // 2][2]
    assert sorted(map(tuple, alerts.alerts_of_day(spark, state, day).collect())) == [r for r in expected if r[2] == day]


def test_larger_logs_are_dealt_to_more_tasks(spark, scratch_dir, monkeypatch):
    days = alerts.charge_days(spark.createDataFrame(made_up_book(4)[0], schemas.SCHEDULE))
    days.write.parquet(os.path.join(scratch_dir, "log", "batch_id=0"))
    monkeypatch.setattr(rollups, "TASK_ROWS", 10)
    newest = rollups.latest_per_key(spark, scratch_dir, alerts.KEYS, days.schema)
    assert newest.rdd.getNumPartitions() == 1 + newest.count() // 10 > 8
