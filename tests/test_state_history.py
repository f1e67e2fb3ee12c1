"""The stored history of loan states against a day-by-day version. All snapshots are made up for the tests."""

import datetime as dt
import random

import pytest

from loanbook import schemas
from loanbook.plans import state_history

DAYS = ["2020-03-10", "2020-03-11", "2020-03-13", "2020-03-14"]


@pytest.fixture(scope="module")
def snapshots(spark):
    draw = random.Random(3)
    rows = []
    for day in DAYS:
        for loan in range(40):
            for _ in range(draw.choice([0, 1, 1, 1, 2])):
                closed = draw.choice([None, None, dt.datetime(2020, 3, 9, draw.randrange(24))])
                rows.append((loan, draw.choice(["A", "A", "a", None]), draw.choice([4, None]), closed, day))
    return rows + rows[:20]


def plain_history(rows):
    states = {d: {(*r[:3], r[3] and r[3].date()) for r in rows if r[4] == d} for d in DAYS}
    out = []
    for i, day in enumerate(DAYS):
        for state in states[day] - (states[DAYS[i - 1]] if i else set()):
            last = i
            while last + 1 < len(DAYS) and state in states[DAYS[last + 1]]:
                last += 1
            out.append((*state, day, DAYS[last], last == len(DAYS) - 1))
    return sorted(out, key=str), states


def test_history_equals_the_daily_version(spark, snapshots, scratch_dir):
    expected, states = plain_history(snapshots)
    table = spark.createDataFrame(snapshots, schemas.APPLICATIONS)
    read = lambda: sorted(map(tuple, state_history.read_state_history(spark, scratch_dir).collect()), key=str)
    assert read() == []
    for day in DAYS:
        state_history.add_snapshot(table.where(f"dt = '{day}'"), day, scratch_dir)  # earlier days are not there to be read
    assert read() == expected
    for day in ("2020-03-14", "2020-03-11", "2020-03-20"):  # the latest again, an earlier one, and one without a snapshot
        state_history.add_snapshot(table, day, scratch_dir)
        assert read() == expected
    for day in DAYS:
        on_day = state_history.states_on(state_history.read_state_history(spark, scratch_dir), day)
        assert sorted(map(tuple, on_day.collect()), key=str) == sorted(states[day], key=str)
    with pytest.raises(ValueError, match="cannot be added"):
        state_history.add_snapshot(table, "2020-03-12", scratch_dir)
