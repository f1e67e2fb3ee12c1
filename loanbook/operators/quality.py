"""Data-quality checks on the raw extracts: quarantine, orphans, duplicates,
snapshot coverage and day-to-day snapshot changes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions import dates
from loanbook.functions import ledger as L
from loanbook.operators.loans import in_house_ids, snapshot
from loanbook.rules import DEFAULT_RULES, Rules

# A billing month is six digits: a four-digit year and a month 01 to 12.
BILLING_MONTH_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])\z"
PARTNER_AMOUNTS = ["termnomprin", "termnomint", "termovdprin", "termovdint", "paidprinbal", "paidintbal"]


def _reasons(checks) -> "F.Column":
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())


def with_outcome(df: DataFrame, checks) -> DataFrame:
    """Every row once per failed rule with its ``reason``, or once with a NULL
    reason when it passes; ``outcome`` says 'quarantined' or 'clean'."""
    return (df.select("*", F.explode_outer(_reasons(checks)).alias("reason"))
            .withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("clean"))
                        .otherwise(F.lit("quarantined"))))


def schedule_row_checks():
    """(reason, failing condition) pairs for ledger rows; NULL amounts, flags
    and billing months are allowed."""
    month = F.col("repaymonth")
    return [
        ("null_applyid", F.col("applyid").isNull()),
        ("null_repaydate", F.col("repaydate").isNull()),
        ("bad_repaymonth", month.isNotNull() & ~month.rlike(BILLING_MONTH_PATTERN)),
    ]


def quarantine_schedule_rows(schedule: DataFrame) -> DataFrame:
    """One row per (ledger row, failed rule) with the row's columns and a reason."""
    return (schedule.select("*", _reasons(schedule_row_checks()).alias("_reasons"))
            .select(*schedule.columns, F.explode("_reasons").alias("reason")))


def clean_schedule_rows(schedule: DataFrame) -> DataFrame:
    """Ledger rows that pass every rule, unchanged."""
    bad = F.lit(False)
    for _, cond in schedule_row_checks():
        bad = bad | F.coalesce(cond, F.lit(False))
    return schedule.where(~bad)


def partner_term_checks(rules: Rules = DEFAULT_RULES):
    st = F.col("status")
    known = [rules.settled_status, rules.overdue_status, "normal"]
    any_null = F.lit(False)
    for c in PARTNER_AMOUNTS:
        any_null = any_null | F.col(c).isNull()
    return [
        ("null_status", st.isNull()),
        ("unknown_status", st.isNotNull() & ~st.isin(known)),
        ("null_amount", any_null),
        ("null_termenddate", F.col("termenddate").isNull()),
    ]


def quarantine_partner_terms(terms: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per (term line, failed rule) with the line's columns and a reason."""
    return (terms.select("*", _reasons(partner_term_checks(rules)).alias("_reasons"))
            .select(*terms.columns, F.explode("_reasons").alias("reason")))


def clean_partner_terms(terms: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Term lines that pass every rule, unchanged."""
    bad = F.lit(False)
    for _, cond in partner_term_checks(rules):
        bad = bad | F.coalesce(cond, F.lit(False))
    return terms.where(~bad)


def duplicate_snapshot_loans(applications: DataFrame, as_of) -> DataFrame:
    """Loans with two or more rows in the snapshot of D: all rows, and distinct
    rows over the five columns (NULLs equal)."""
    cols = ["applyid", "applycd", "fininstid", "closedate", "dt"]
    return (snapshot(applications, as_of)
            .groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("applyid")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1))


def snapshot_coverage(spark: SparkSession, applications: DataFrame, start, end) -> DataFrame:
    """Per calendar day from start to end: whether a snapshot exists, its rows,
    distinct loans and distinct open loans."""
    s, e = dates.as_date(start), dates.as_date(end)
    if e < s:
        raise ValueError("start must not be after end")
    days = spark.range((e - s).days + 1).select(
        F.date_add(F.lit(s), F.col("id").cast("int")).alias("day"))
    in_range = applications.where(F.col("dt").between(s.isoformat(), e.isoformat()))
    per_loan = (in_range.groupBy("dt", "applyid")
                .agg(F.count(F.lit(1)).alias("n"), L.any_true(F.col("closedate").isNull()).alias("open")))
    per_day = (per_loan.groupBy("dt")
               .agg(F.sum("n").alias("rows"), F.count("applyid").alias("loans"),
                    F.count(F.when(F.col("open") & F.col("applyid").isNotNull(), 1)).alias("open_loans")))
    j = days.join(per_day, F.date_format(days["day"], "yyyy-MM-dd") == per_day["dt"], "left")
    return j.select(
        "day",
        (F.coalesce(F.col("rows"), F.lit(0)) > 0).alias("present"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("loans"), F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce(F.col("open_loans"), F.lit(0)).cast("bigint").alias("open_loans"))


def snapshot_changes(applications: DataFrame, day1, day2) -> DataFrame:
    """Loans whose state (the set of distinct code, institution and close date)
    differs between two snapshot days: 'added', 'removed', 'closed' or
    'changed'.  NULLs compare equal."""
    state = ["applycd", "fininstid", "closedate"]

    def side(day, tag):
        return (snapshot(applications, day).select("applyid", *state).distinct()
                .select(F.col("applyid").alias(f"applyid_{tag}"),
                        *[F.col(c).alias(f"{c}_{tag}") for c in state]))

    a, b = side(day1, "a"), side(day2, "b")
    cond = F.col("applyid_a") == F.col("applyid_b")
    for c in state:
        cond = cond & F.col(f"{c}_a").eqNullSafe(F.col(f"{c}_b"))
    j = a.join(b, cond, "full_outer").select(
        F.coalesce("applyid_a", "applyid_b").alias("applyid"),
        F.col("applyid_a").isNotNull().alias("in_a"),
        F.col("applyid_b").isNotNull().alias("in_b"),
        F.col("closedate_a").isNotNull().alias("closed_a"),
        F.col("closedate_b").isNotNull().alias("closed_b"))
    per_loan = (j.groupBy("applyid")
                .agg(L.any_true(F.col("in_a")).alias("any_a"), L.any_true(F.col("in_b")).alias("any_b"),
                     L.any_true(~F.col("in_a") | ~F.col("in_b")).alias("differs"),
                     L.any_true(F.col("closed_a")).alias("closed_a"),
                     L.any_true(F.col("closed_b")).alias("closed_b")))
    change = (F.when(~F.col("any_a"), F.lit("added"))
              .when(~F.col("any_b"), F.lit("removed"))
              .when(~F.col("closed_a") & F.col("closed_b"), F.lit("closed"))
              .otherwise(F.lit("changed")))
    return per_loan.where(F.col("differs")).select("applyid", change.alias("change"))


def closed_loans_with_balance(applications: DataFrame, schedule: DataFrame, as_of,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Loans closed in the snapshot of D that still owe principal, interest or
    balloon in the ledger, with the unpaid amount and charge count."""
    closed = snapshot(applications, as_of).where(F.col("closedate").isNotNull()).select(
        "applyid", "applycd", "fininstid", "closedate").distinct()
    owed = (schedule.where((L.is_principal(rules) | L.is_interest(rules) | L.is_balloon(rules))
                           & L.is_unpaid() & F.col("applyid").isNotNull())
            .groupBy("applyid")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("unpaid"),
                 F.count(F.lit(1)).alias("unpaid_charges")))
    return closed.join(owed, "applyid", "inner").where(F.col("unpaid_charges") > 0)


def ledger_orphan_charges(schedule: DataFrame, applications: DataFrame) -> DataFrame:
    """Ledger charges without a loan id or whose loan is in no snapshot, per loan.

    The ledger is grouped first, so the join sees one row per loan.
    """
    per_loan = schedule.groupBy("applyid").agg(
        F.count(F.lit(1)).alias("charges"), F.min("repaydate").alias("first_due"), F.max("repaydate").alias("last_due"))
    return per_loan.join(applications.select("applyid"), "applyid", "left_anti")


def schedule_term_gaps(originations: DataFrame, applications: DataFrame, schedule: DataFrame,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """In-house loans whose ledger lacks agreed terms or holds terms beyond the agreed number.

    A term is there if it has any principal or balloon charge.  Loans without a
    known number of terms are left out; one without charges misses every term.
    """
    agreed = (originations.where(F.col("termcount").isNotNull()).groupBy("applyid").agg(F.max("termcount").alias("termcount"))
              .join(in_house_ids(applications, rules), "applyid"))
    present = (schedule.where((L.is_principal(rules) | L.is_balloon(rules)) & (F.col("seqno") > 0))
               .select("applyid", "seqno").distinct().join(agreed, "applyid"))
    # Terms in order are 1, 2, 3, ... up to the first one that is missing.
    position = F.row_number().over(Window.partitionBy("applyid").orderBy("seqno"))
    found = present.withColumn("position", position).groupBy("applyid").agg(
        L.count_if(F.col("seqno") <= F.col("termcount")).alias("kept"), F.count(F.lit(1)).alias("terms"),
        F.min(F.when(F.col("seqno") > F.col("position"), F.col("position"))).alias("gap"))
    kept, terms = (F.coalesce(name, F.lit(0)).cast("bigint") for name in ("kept", "terms"))
    gap = F.coalesce("gap", (terms + 1).cast("int"))
    return (agreed.join(found, "applyid", "left")
            .select("applyid", "termcount", (F.greatest("termcount", F.lit(0)) - kept).alias("missing_terms"),
                    F.when(gap <= F.col("termcount"), gap).alias("first_missing"), (terms - kept).alias("extra_terms"))
            .where((F.col("missing_terms") > 0) | (F.col("extra_terms") > 0)))


def snapshot_days(applications: DataFrame) -> list[_dt.date]:
    """Distinct snapshot days, ascending.  One value per calendar day, so the
    list is small whatever the table size."""
    rows = applications.select("dt").where(F.col("dt").isNotNull()).distinct().collect()
    return sorted(dates.as_date(r[0]) for r in rows)
