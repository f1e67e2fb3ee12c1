"""The one-pass in-house plan equals the staged composition on random ledgers
with NULLs, repeats, waivers and a shared business date.  All rows are made up
for the test."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loanbook import schemas
from loanbook.operators import in_house, report

AS_OF = dt.date(2020, 3, 15)
D = AS_OF.isoformat()

day = st.one_of(st.none(), st.dates(dt.date(2019, 10, 1), dt.date(2020, 6, 30)))
charge = st.tuples(
    st.sampled_from([1, 2, 3, None]),                       # applyid
    st.sampled_from([0, 1, 2, 3, None]),                    # seqno
    st.sampled_from([2, 7, 9, 12, 13, 14, 16, 19, 22, None]),  # paytype
    st.one_of(st.none(), st.integers(-500, 5000)),          # amount in cents
    st.sampled_from([1, 3, 4, 6, 8, None]),                 # resultflg
    day,                                                    # due day
    st.one_of(st.none(), st.integers(0, 120)),              # paid this many days after the due day
    st.sampled_from([0, 1, None]),                          # billing month offset from the due month
)
loan = st.tuples(st.sampled_from([1, 2, 3]), st.sampled_from(["C1", "C2", None]),
                 st.sampled_from([4, 5, 9]), st.booleans())


def to_rows(charges):
    out = []
    for a, s, p, cents, flag, due, paid_after, month_off in charges:
        due_ts = dt.datetime.combine(due, dt.time()) if due else None
        paid = due_ts + dt.timedelta(days=paid_after, hours=3) if (due_ts and paid_after is not None) else None
        month = None
        if due and month_off is not None:
            y, m = due.year, due.month + month_off
            y, m = (y + 1, m - 12) if m > 12 else (y, m)
            month = f"{y:04d}{m:02d}"
        amount = None if cents is None else (Decimal(cents) / 100).quantize(Decimal("0.01"))
        out.append((a, None, s, p, amount, flag, due_ts, paid, month))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(charges=st.lists(charge, min_size=0, max_size=25), apps=st.lists(loan, min_size=1, max_size=5))
def test_one_pass_plan_equals_staged_plan(spark, charges, apps):
    applications = spark.createDataFrame(
        [(a, c, f, dt.datetime(2020, 1, 1) if closed else None, D) for a, c, f, closed in apps],
        schemas.APPLICATIONS)
    schedule = spark.createDataFrame(to_rows(charges), schemas.SCHEDULE)
    one = report.conform_result(in_house.in_house_positions(applications, schedule, [], AS_OF))
    staged = report.conform_result(in_house.in_house_positions_staged(applications, schedule, [], AS_OF))
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, staged.collect()), key=str)
