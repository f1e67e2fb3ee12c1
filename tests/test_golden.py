"""The hand-worked loan book and one-change edge cases of the report rules."""

import datetime as dt

from pyspark.sql import functions as F

from loanbook import schemas
from loanbook.operators import in_house, report
from loanbook.operators.ledger import LEDGER_COLUMNS
from tests import golden as G


def by_id(df):
    rows = {}
    for r in df.collect():
        rows.setdefault(r["applyid"], []).append(r.asDict())
    return rows


def report_for(spark, **kw):
    as_of = kw.pop("as_of", G.AS_OF)
    return report.delinquency_report(G.tables(spark, **kw), as_of)


def test_golden_report_matches_hand_worked_values(spark):
    df = report_for(spark)
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schemas.REPORT]
    got = by_id(df)
    exp = G.expected_rows()
    assert set(got) == set(exp)
    for k, row in exp.items():
        assert len(got[k]) == 1
        assert got[k][0] == row, k


def test_fused_in_house_equals_staged_on_golden(spark):
    t = G.tables(spark)
    a = report.conform_result(in_house.in_house_positions(t.applications, t.schedule, t.exclusions, G.AS_OF))
    b = report.conform_result(in_house.in_house_positions_staged(t.applications, t.schedule, t.exclusions, G.AS_OF))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_null_amount_sum_stays_null(spark):
    # A loan whose only principal charge has no amount: its sums over that
    # charge are NULL, the others 0.
    sched = G.SCHEDULE + [(2, 5, 12, None, 1, "2020-05-01", None, "202005")]
    row = by_id(report_for(spark, schedule=sched))[2][0]
    assert row["remainseed"] is None and row["remainamount"] is None
    assert row["remaininterest"] == 0.0 and row["remaincount"] == 1


def test_card_batch_flag_uses_lowest_flag(spark):
    sched = [r if not (r[0] == 1 and r[2] == 22) else r[:4] + (1,) + r[5:] for r in G.SCHEDULE]
    assert by_id(report_for(spark, schedule=sched))[1][0]["chuckflg"] == 0


def test_remaincount_counts_charges(spark):
    extra = [r for r in G.SCHEDULE if r[0] == 1 and r[1] == 3]
    assert by_id(report_for(spark, schedule=G.SCHEDULE + extra))[1][0]["remaincount"] == 4


def test_empty_exclusion_list_keeps_listed_codes_but_not_null_codes(spark):
    got = by_id(report_for(spark, exclusions=[]))
    assert 7 in got and 22 in got and 6 not in got


def test_partner_dates_follow_amounts_not_status(spark):
    terms = [r if r[0] != 23 else (23, "P23", 1, "clear", "2020-03-20", 0, 0, 1, 0, 80, 8)
             for r in G.PARTNER_TERMS]
    row = by_id(report_for(spark, partner_terms=terms))[23][0]
    assert row["dueterms"] == 0 and row["dueseqno"] == 1 and row["overduedays"] == -5


def test_loan_in_both_books_gives_two_rows_and_a_violation(spark):
    terms = G.PARTNER_TERMS + [(1, "A1", 1, "ovd", "2020-02-15", 0, 0, 5, 1, 0, 0)]
    summ = G.PARTNER_SUMMARY + [(1, 5, 1, 0, 0)]
    df = report_for(spark, partner_terms=terms, partner_summary=summ)
    assert len(by_id(df)[1]) == 2
    v = report.contract_violations(df).collect()
    assert sorted((r["applyid"], r["reason"]) for r in v) == [(1, "repeated_applyid"), (1, "repeated_applyid")]


def test_payment_after_as_of_still_counts_as_paid(spark):
    sched = [r if r[0] != 9 else r[:6] + ("2020-04-01",) + r[7:] for r in G.SCHEDULE]
    assert by_id(report_for(spark, schedule=sched))[9][0]["dueterms"] == 0


def test_missing_snapshot_empties_in_house_book(spark):
    got = by_id(report_for(spark, as_of=dt.date(2020, 3, 16)))
    assert set(got) == {20, 23}


def test_text_payment_times_are_read_leniently(spark):
    # Payment times supplied as text, one of them empty: read as unpaid.
    from loanbook.sources.tables import _conform
    t = G.tables(spark)
    as_text = t.schedule.withColumn("realpaiddate", t.schedule["realpaiddate"].cast("string"))
    as_text = as_text.withColumn(
        "realpaiddate", F.when(as_text["applyid"] == 9, "").otherwise(as_text["realpaiddate"]))
    conformed = _conform(as_text, schemas.SCHEDULE, "schedule")
    base = report.delinquency_report(t, G.AS_OF)
    again = report.delinquency_report(
        G.LoanTables(t.applications, conformed, t.partner_terms, t.partner_summary, t.exclusions), G.AS_OF)
    assert sorted(map(tuple, base.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_loan_charges_keeps_loans_without_charges(spark):
    t = G.tables(spark)
    from loanbook.operators.loans import eligible_in_house_loans
    rows = in_house.loan_charges(eligible_in_house_loans(t.applications, t.exclusions, G.AS_OF), t.schedule)
    assert rows.columns == LEDGER_COLUMNS
    got = rows.collect()
    assert sum(1 for r in got if r["applyid"] == 2) == 1
    assert [r["seqno"] for r in got if r["applyid"] == 2] == [None]
    assert sum(1 for r in got if r["applyid"] == 1) == 12


def test_first_overdue_term_start_includes_paid_charges(spark):
    from loanbook.operators.ledger import first_overdue_term
    rows = {r["applyid"]: r for r in first_overdue_term(G.tables(spark).schedule, G.AS_OF).collect()}
    assert rows[1]["dueseqno"] == 1 and rows[1]["duedate"] == dt.date(2020, 1, 10)


def test_violation_rules_count_characters_and_32_bit_ids(spark):
    # Made-up report rows that each break one sink rule (or none).
    rows = [
        (1, "é" * 20, "2020-01-01", "2020-01-01"),          # 20 characters (40 bytes): fine
        (2, "x" * 21, None, None),                          # code too long
        (2147483648, "C3", None, None),                     # id beyond 32 bits
        (None, "C4", None, None),                           # no id
        (5, "C5", "2020-01-01T00", "2020-01-01"),           # due date text too long
        (6, "C6", "2020-01-01", "2020-01-01 00:00"),        # latest due date text too long
    ]
    df = spark.createDataFrame(rows, "applyid long, applycd string, duedate string, maxduedate string")
    full = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schemas.REPORT.fields])
    got = sorted((r["applyid"], r["reason"]) for r in report.contract_violations(full).collect()
                 if r["applyid"] is not None)
    nulls = [r["reason"] for r in report.contract_violations(full).collect() if r["applyid"] is None]
    assert got == [(2, "applycd_length"), (5, "duedate_length"), (6, "maxduedate_length"),
                   (2147483648, "applyid_range")]
    assert nulls == ["null_applyid"]
