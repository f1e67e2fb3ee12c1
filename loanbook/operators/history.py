"""The report for many business dates from one pass over each input.

Building the report once per date reads the whole ledger once per date.  Here
the ledger is read once.  What a charge contributes to the report of D
depends on D only through two monotonic tests: a charge has *matured* from
some date on (due before D and billed by D's month) and is *still to fall
due* up to some date (due on or after D).  For the K requested dates each
charge gets the index of the first date on which it has matured and of the
last date on which it is still to fall due.  Charges are aggregated once by
(applyid, seqno, those two indices) into date-free partials; each such
bucket row, a handful per term, is then expanded over the K dates with the
partials masked by the indices, and aggregated per (term, date) and per
(loan, date) exactly as the single-date plan does.  The partner plan gets
the same treatment keyed on its term end date.

Rows are dealt by loan as they are read, and every grouping keeps to this:
each charge is shuffled once, whatever the number of dates, and what a task
holds depends neither on the size of the input files nor on that of the ledger.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook import schemas
from loanbook.functions import dates
from loanbook.functions import ledger as L
from loanbook.operators import in_house, partner
from loanbook.operators.loans import exclude_contracts
from loanbook.rules import DEFAULT_RULES, Rules

SUM28 = "decimal(28,2)"
EXPANDED_ROWS = 1_000_000  # charges times dates that one task groups in memory


def _sorted_days(days: Sequence) -> list:
    out = sorted({dates.as_date(d) for d in days})
    if not out:
        raise ValueError("no business dates given")
    return out


def _dates_until(days, day: Column) -> Column:
    """How many of the sorted ``days`` are not after ``day``; NULL if that is NULL.

    A lookup by the day's distance from the first date, so that the expression
    is as deep for a thousand dates as for one.
    """
    offset = F.datediff(day, F.lit(days[0]))
    span = (days[-1] - days[0]).days
    counts = [bisect_right(days, days[0] + timedelta(days=i)) for i in range(span + 1)]
    return F.when(offset < 0, F.lit(0)).when(offset > span, F.lit(len(days))).otherwise(F.get(F.lit(counts), offset))


def _dates_before_month(days, month: Column) -> Column:
    """How many of the sorted ``days`` lie in a month whose key sorts before ``month``."""
    keys = [dates.month_key(d) for d in days]
    months = sorted(set(keys))
    starts = [bisect_left(keys, m) for m in months] + [len(days)]
    return F.get(F.lit(starts), F.size(F.filter(F.lit(months), lambda m: m < month)))


def _first_matured(days) -> Column:
    """1-based index of the first date on which a charge has matured, K + 1 if there is none."""
    known = F.col("repaydate").isNotNull() & F.col("repaymonth").isNotNull()
    not_yet = F.greatest(_dates_until(days, L.due_day()), _dates_before_month(days, F.col("repaymonth")))
    return F.when(known, not_yet + 1).otherwise(F.lit(len(days) + 1))


def _tasks(rows: DataFrame, k_days: int) -> int:
    """Into how many parts to deal ``rows``, so that each expands to a bounded number of rows."""
    return 1 + rows.count() * k_days // EXPANDED_ROWS


def _expand(df: DataFrame, k_days: int) -> DataFrame:
    """One row per input row and date index 1..K."""
    return df.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(k_days))))


def _day_of_index(days) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in days]), F.col("k"))


def in_house_facts_over_days(schedule: DataFrame, days: Sequence, rules: Rules = DEFAULT_RULES, tasks: int | None = None) -> DataFrame:
    """``in_house.loan_position_facts`` for each of ``days``, keyed (applyid, k)."""
    days = _sorted_days(days)
    K = len(days)
    col = F.col
    # Each charge's date-free tests and its two date indices, computed once.
    flags = (schedule.where(col("applyid").isNotNull()).repartition(tasks or _tasks(schedule, K), "applyid")
             .select("applyid", "seqno", "resultflg", "realpaiddate",
                     L.cents().alias("c"), L.due_day().alias("due_day"),
                     L.is_principal(rules).alias("prin"), L.is_interest(rules).alias("intr"),
                     L.is_balloon(rules).alias("ball"), L.is_unpaid().alias("unpaid"),
                     L.is_legal_fee(rules).alias("legal"), L.is_collection_fee(rules).alias("collect"),
                     L.is_penalty_owed(rules).alias("fine_owed"), L.is_waiver(rules).alias("waiver_row"),
                     _first_matured(days).alias("m_idx"),
                     F.coalesce(_dates_until(days, L.due_day()), F.lit(0)).alias("r_idx")))
    unpaid, paid = col("unpaid"), ~col("unpaid")
    prin, intr, ball = col("prin"), col("intr"), col("ball")
    open_term = unpaid & (col("seqno") > 0)
    buckets = (flags.groupBy("applyid", "seqno", "m_idx", "r_idx")
               .agg(L.sum_if(prin & unpaid, "c").alias("remainseed"),
                    L.sum_if(intr & unpaid, "c").alias("remaininterest"),
                    L.sum_if(ball & unpaid, "c").alias("remainremain"),
                    L.count_if(prin & unpaid).alias("unpaid_principal_rows"),
                    L.count_if(ball & unpaid).alias("unpaid_balloon_rows"),
                    L.sum_if((prin | intr) & paid, "c").alias("realreceiverefundamount"),
                    L.sum_if(col("legal") & unpaid, "c").alias("legalfee"),
                    L.sum_if(col("collect") & unpaid, "c").alias("collectfee"),
                    F.max("realpaiddate").alias("recentdeducttime"),
                    L.sum_if((prin | intr | ball) & unpaid, "c").alias("to_fall_due"),
                    L.sum_if(prin | intr, "c").alias("billed"),
                    L.sum_if(col("fine_owed"), "c").alias("fine"),
                    F.min("due_day").alias("term_start"),
                    L.count_if(open_term).alias("pd_rows"),
                    L.sum_among(open_term, prin, "c").alias("pd_prin"),
                    L.sum_among(open_term, intr, "c").alias("pd_int"),
                    L.sum_among(open_term, ball, "c").alias("pd_balloon"),
                    F.min(F.when(open_term, col("resultflg"))).alias("pd_min_flag"),
                    F.max(F.when(open_term, col("due_day"))).alias("pd_last_day"),
                    L.any_true(col("waiver_row")).alias("waiver"),
                    L.any_true((prin | ball) & paid).alias("paid_instalment")))
    matured = F.col("m_idx") <= F.col("k")
    zero_sums = ["remainseed", "remaininterest", "remainremain", "realreceiverefundamount",
                 "legalfee", "collectfee", "unpaid_principal_rows", "unpaid_balloon_rows"]
    terms = (_expand(buckets, K)
             .groupBy("applyid", "seqno", "k")
             .agg(*[F.sum(x).alias(x) for x in zero_sums],
                  F.sum(F.when(F.col("r_idx") >= F.col("k"), F.col("to_fall_due")).otherwise(F.lit(0)))
                  .alias("remainamount"),
                  F.max("recentdeducttime").alias("recentdeducttime"),
                  F.sum(F.when(matured, F.col("billed"))).alias("receiverefundamount"),
                  F.sum(F.when(matured, F.col("fine"))).alias("overduefine"),
                  F.min("term_start").alias("term_start"),
                  F.sum(F.when(matured, F.col("pd_rows")).otherwise(F.lit(0))).alias("past_due_rows"),
                  F.sum(F.when(matured, F.col("pd_prin"))).alias("due_prin"),
                  F.sum(F.when(matured, F.col("pd_int"))).alias("due_int"),
                  F.sum(F.when(matured, F.col("pd_balloon"))).alias("due_balloon"),
                  F.min(F.when(matured, F.col("pd_min_flag"))).alias("due_min_flag"),
                  F.max(F.when(matured, F.col("pd_last_day"))).alias("due_last_day"),
                  (F.max("waiver") & F.col("seqno").isNotNull()).alias("waived"),
                  F.max("paid_instalment").alias("repaid")))
    return in_house.rollup_term_positions(terms, ["applyid", "k"], rules)


def in_house_positions_over_days(applications: DataFrame, schedule: DataFrame, exclusions, days: Sequence,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """In-house report rows for every date of ``days`` with its ``as_of``."""
    days = _sorted_days(days)
    iso_days = [d.isoformat() for d in days]
    tasks = _tasks(schedule, len(days))
    rows = applications.where(F.col("dt").isin(iso_days) & F.col("closedate").isNull()
                              & F.col("fininstid").isin(list(rules.in_house_institutions)))
    eligible = (exclude_contracts(rows, exclusions)
                .select("applyid", "applycd",
                        F.array_position(F.array(*[F.lit(x) for x in iso_days]), F.col("dt")).cast("int").alias("k"))
                .repartition(tasks, "applyid", "k").distinct())
    # Dealt by number here too: Spark would put small parts together by their compressed size, many loans to a task.
    facts = in_house_facts_over_days(schedule, days, rules, tasks).repartition(tasks, "applyid", "k")
    as_of = _day_of_index(days)
    return (eligible.join(facts, ["applyid", "k"], "left")
            .select(as_of.alias("as_of"), *in_house._report_columns(as_of, rules, fill_missing_loan=True)))


def partner_positions_over_days(terms: DataFrame, summary: DataFrame, exclusions, days: Sequence,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Partner report rows for every date of ``days`` with its ``as_of``."""
    days = _sorted_days(days)
    K = len(days)
    st = F.col("status")
    open_ = st != rules.settled_status
    arrears = (F.col("termovdprin") + F.col("termovdint")) > 0
    end = F.col("termenddate")
    # Dates on which the term has not ended yet (end >= D): a prefix of the
    # sorted dates; NULL when the end date is unknown (then neither test holds).
    buckets = (terms.repartition(_tasks(terms, K), "applyid").withColumn("e_idx", _dates_until(days, end))
               .groupBy("applyid", "applycd", "e_idx")
               .agg(L.count_if(st == rules.overdue_status).alias("dueterms"),
                    L.count_if(open_).alias("remaincount"),
                    L.sum_if(open_, L.cents(F.col("termnomprin") + F.col("termovdprin"))).alias("remainseed"),
                    L.sum_if(open_, L.cents(F.col("termnomint") + F.col("termovdint"))).alias("remaininterest"),
                    L.count_if(st == rules.settled_status).alias("leasehold"),
                    F.sum(L.cents(F.col("termnomprin") + F.col("termnomint") + F.col("termovdprin")
                                  + F.col("termovdint"))).alias("balance"),
                    F.sum(L.cents(F.col("termnomprin") + F.col("termnomint") + F.col("paidprinbal")
                                  + F.col("paidintbal"))).alias("receivable"),
                    F.sum(L.cents(F.col("paidprinbal") + F.col("paidintbal"))).alias("received"),
                    F.min(F.when(arrears, end)).alias("duedate"),
                    F.min(F.when(arrears, F.col("termno"))).alias("dueseqno"),
                    F.max(F.when(arrears, end)).alias("maxduedate")))
    not_ended = F.col("e_idx") >= F.col("k")
    ended = F.col("e_idx") < F.col("k")
    agg = (_expand(buckets, K)
           .groupBy("applyid", "applycd", "k")
           .agg(*[F.sum(x).alias(x) for x in ["dueterms", "remaincount", "remainseed", "remaininterest",
                                                "leasehold"]],
                F.sum(F.when(not_ended, F.col("balance")).otherwise(F.lit(0))).alias("remainamount"),
                F.sum(F.when(ended, F.col("receivable")).otherwise(F.lit(0))).alias("receiverefundamount"),
                F.sum(F.when(ended, F.col("received")).otherwise(F.lit(0))).alias("realreceiverefundamount"),
                F.min("duedate").alias("duedate"), F.min("dueseqno").alias("dueseqno"),
                F.max("maxduedate").alias("maxduedate"))
           .withColumn("as_of", _day_of_index(days)))
    rolled = agg.select(
        "applyid", "applycd", "as_of",
        F.col("dueterms").cast("bigint").alias("dueterms"), F.col("remaincount").cast("bigint").alias("remaincount"),
        L.from_cents("remainseed").alias("remainseed"), L.from_cents("remaininterest").alias("remaininterest"),
        F.col("leasehold").cast("bigint").alias("leasehold"),
        L.from_cents("remainamount").alias("remainamount"),
        L.from_cents("receiverefundamount").alias("receiverefundamount"),
        L.from_cents("realreceiverefundamount").alias("realreceiverefundamount"),
        "duedate", "dueseqno", "maxduedate",
        F.datediff(F.col("as_of"), F.col("duedate")).alias("overduedays"))
    joined = partner.join_partner_summary(rolled, partner.partner_arrears(summary))
    return exclude_contracts(partner.align_partner_columns(joined, rules, keep=["as_of"]), exclusions)


def delinquency_report_over_days(tables, days: Sequence, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The report for every date of ``days``, tagged ``as_of``: the rows of
    ``delinquency_report`` for each date, from one pass over each input."""
    exclusions = tables.exclusions
    ih = in_house_positions_over_days(tables.applications, tables.schedule, exclusions, days, rules)
    pp = partner_positions_over_days(tables.partner_terms, tables.partner_summary, exclusions, days, rules)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.REPORT_HISTORY.fields]
    return ih.select(*cols).unionByName(pp.select(*cols))
