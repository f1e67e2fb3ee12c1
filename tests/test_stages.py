"""Stages of the report on the hand-built loan book, with rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from loanbook import schemas
from loanbook.operators import in_house, ledger, loans, quality
from loanbook.plans import daily
from tests import golden as G


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_receivables_count_billed_instalments_and_penalties_still_owed(spark):
    t = G.tables(spark)
    got = {r["applyid"]: (float(r["receiverefundamount"]), float(r["overduefine"]))
           for r in in_house.loan_receivables(t.applications, t.schedule, G.AS_OF).collect()}
    # Loan 1: 500 + 100 + 10 + 100 + 8 billed; of its penalties one has no flag and one is not owed.
    assert got == {1: (718.0, 5.0), 3: (0.0, 0.0), 9: (0.0, 0.0)}


def test_overdue_summary_skips_waived_terms_and_charges_due_on_the_day(spark):
    got = rows(ledger.overdue_summary(G.tables(spark).schedule, G.AS_OF),
               "applyid", "dueterms", "dueseed", "dueinterest", "dueremain", "dueseqno", "maxduedate", "chuckflg")
    plain = [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in got]
    assert plain == [(1, 2, 100.0, 18.0, 0.0, 1, dt.date(2020, 2, 13), 1),
                     (9, 1, 0.0, 0.0, 0.0, 1, dt.date(2020, 3, 14), 0)]


def test_orphan_charges_are_those_of_loans_in_no_snapshot(spark):
    t = G.tables(spark)
    known = t.applications.where("applyid != 3")
    assert rows(quality.ledger_orphan_charges(t.schedule, known), "applyid", "charges") == [(3, 3)]


def test_exclusions_may_be_empty_hold_nulls_or_be_long(spark):
    df = spark.createDataFrame([(1, "A"), (2, None), (3, "B")], "applyid long, applycd string")
    none = spark.createDataFrame([], "applycd string")
    nulls = spark.createDataFrame([(None,), ("A",), ("A",)], "applycd string")
    long = spark.range(12_000).selectExpr("concat('X', id) as applycd").union(nulls)
    assert rows(loans.exclude_contracts(df, none), "applyid") == [(1,), (3,)]
    assert rows(loans.exclude_contracts(df, nulls), "applyid") == [(3,)]
    assert rows(loans.exclude_contracts(df, long), "applyid") == [(3,)]
    assert rows(loans.exclude_contracts(df, []), "applyid") == [(1,), (3,)]


def test_clean_rows_keep_only_their_own_columns(spark, scratch_dir):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, "202003"), (2, "202003\n"), (3, None)], "id int, month string")
    good = F.coalesce(F.col("month").rlike(quality.BILLING_MONTH_PATTERN), F.lit(False))
    daily.write_quarantine(df, [("month", ~good)], scratch_dir)
    clean = spark.read.parquet(f"{scratch_dir}/outcome=clean")
    assert clean.columns == ["id", "month"] and rows(clean, "id") == [(1,)]
    assert rows(spark.read.parquet(f"{scratch_dir}/outcome=quarantined"), "id", "reason") == [(2, "month"), (3, "month")]


LEDGER = [  # applyid, applycd, seqno, paytype, amount, resultflg, repaydate, realpaiddate, repaymonth
    (1, None, 1, 12, 100, 1, "2020-02-10 23:59:59", None, "202002"),  # overdue
    (1, None, 1, 12, 100, 1, "2020-02-10 23:59:59", None, "202002"),  # the same row again
    (1, None, 0, 9, 5, 1, "2020-02-10", None, "202002"),              # term 0 is never overdue
    (1, None, 2, 12, 100, 1, "2020-03-15", None, "202003"),           # due on the day itself
    (1, None, 3, 12, 100, 1, "2020-03-14", None, "202004"),           # billed next month
    (1, None, 4, 12, 100, 1, "2020-03-14", "2020-03-16 08:00:00", "202003"),  # paid later on
    (2, None, 1, 14, 70, 1, "2020-01-05", None, "202001"),            # waived with its term
    (2, None, 1, 16, 7, 6, None, None, None),                         # the waiver, without dates
    (2, None, 2, 16, 7, 6, "2020-01-06", "2020-01-07", "202001"),     # another, on a paid penalty
    (2, None, 2, 16, 7, 6, "2020-01-06", "2020-01-07", "202001"),
    (2, None, 3, 12, 7, 6, "2020-01-06", None, "202001"),             # flag 6 on principal waives nothing
    (None, None, 1, 12, 30, 1, "2020-02-10", None, "202002"),         # no loan: stays overdue
    (None, None, 1, 16, 3, 6, "2020-02-10", None, "202002"),          # no loan: waives nothing
    (3, None, None, 12, 30, 1, "2020-02-10", None, "202002"),         # no term: not overdue
    (3, None, 1, 12, 30, 1, None, None, "202002"),                    # no due day: never matures
    (3, None, 2, 12, 30, None, "2020-02-10", None, None),             # no billing month: nor does this
]


def hand_ledger(spark):
    return spark.createDataFrame([(a, c, s, p, G.m(v), r, G.ts(due), G.ts(paid), month) for a, c, s, p, v, r, due, paid, month in LEDGER],
                                 schemas.SCHEDULE)


def numbers(df):
    """Which lines of ``LEDGER`` the rows are, the first of equal ones standing for all."""
    key = lambda r: tuple(r[:1]) + tuple(r[2:])
    lines = [(a, s, p, G.m(v), r, G.ts(due), G.ts(paid), month) for a, _, s, p, v, r, due, paid, month in LEDGER]
    return sorted(lines.index(key(r)) for r in df.select(*schemas.SCHEDULE.fieldNames()).collect())


def test_ledger_filters_on_hand_worked_rows(spark):
    charges = hand_ledger(spark)
    assert numbers(ledger.past_due_charges(charges, G.AS_OF)) == [0, 0, 6, 10, 11, 12]
    assert rows(ledger.waived_terms(charges), "applyid", "seqno") == [(2, 1), (2, 2)]
    assert numbers(ledger.drop_waived_terms(ledger.past_due_charges(charges, G.AS_OF), ledger.waived_terms(charges))) == [0, 0, 10, 11, 12]
    assert numbers(ledger.overdue_charges_not_waived(charges, G.AS_OF)) == [0, 0, 10, 11, 12]


def test_normalised_charges_keep_days_and_the_payment_time(spark):
    got = ledger.normalize_schedule(hand_ledger(spark))
    assert got.count() == len(LEDGER)
    assert rows(got.where("seqno = 4 or (applyid = 1 and seqno = 1)"), "due_day", "paid_day", "realpaiddate") == [
        (dt.date(2020, 2, 10), None, None), (dt.date(2020, 2, 10), None, None),
        (dt.date(2020, 3, 14), dt.date(2020, 3, 16), dt.datetime(2020, 3, 16, 8))]


def test_matured_charges_of_open_loans_on_hand_worked_rows(spark):
    # Loan 1 is listed twice and under two codes, loan 2 is closed, loan 3 belongs to another lender but is open.
    apps = [(1, "A", 4, None, G.D), (1, "A", 4, None, G.D), (1, "B", 4, None, G.D), (2, "C", 4, "2020-03-01", G.D), (3, "D", 9, None, G.D),
            (2, "C", 4, None, "2020-03-14")]
    applications = spark.createDataFrame([(a, c, f, G.ts(closed), d) for a, c, f, closed, d in apps], schemas.APPLICATIONS)
    got = in_house.loan_matured_charges(applications, hand_ledger(spark), G.AS_OF)
    assert rows(got, "applyid", "seqno", "paytype", "realpaiddate") == rows(
        spark.createDataFrame([(1, 1, 12, None), (1, 1, 12, None), (1, 0, 9, None), (1, 4, 12, dt.datetime(2020, 3, 16, 8)), (3, None, 12, None)],
                              "a long, b int, c int, d timestamp_ntz"), "a", "b", "c", "d")
