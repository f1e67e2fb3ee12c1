"""Operators on the charge ledger alone.

Every per-term or per-loan figure is computed with grouped aggregation, which
Spark pre-aggregates in each task before the shuffle; a loan holding a large
share of the ledger therefore sends one partial row per task and term, not
all of its charges.  Distinct term counts are taken as a second grouping over
(applyid, seqno) groups, never as ``count(distinct)`` over charges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import dates
from loanbook.functions import ledger as L
from loanbook.rules import DEFAULT_RULES, Rules

LEDGER_COLUMNS = ["applyid", "applycd", "seqno", "paytype", "amount", "resultflg",
                  "repaydate", "realpaiddate", "repaymonth"]


def normalize_schedule(schedule: DataFrame) -> DataFrame:
    """Every charge with its due day and payment day as dates; the full
    payment time is kept beside them."""
    return schedule.select(
        "applyid", "applycd", "seqno", "paytype", "amount", "resultflg",
        L.due_day("repaydate").alias("due_day"),
        L.due_day("realpaiddate").alias("paid_day"),
        "realpaiddate", "repaymonth",
    )


def matured_charges(schedule: DataFrame, as_of) -> DataFrame:
    """Charges due before D and billed in D's month or earlier, paid or not."""
    return schedule.where(L.is_matured(as_of))


def past_due_charges(schedule: DataFrame, as_of) -> DataFrame:
    """Matured unpaid charges of terms after term 0, any pay type."""
    return schedule.where(L.is_past_due(as_of))


def waived_terms(schedule: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (applyid, seqno) having a waived penalty, whatever its dates."""
    return (schedule.where(L.is_waiver(rules) & F.col("applyid").isNotNull() & F.col("seqno").isNotNull())
            .select("applyid", "seqno").distinct())


def paid_instalments(schedule: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Paid principal and balloon charges, which mark their term as repaid."""
    return schedule.where((L.is_principal(rules) | L.is_balloon(rules)) & L.is_paid())


def drop_waived_terms(charges: DataFrame, waived: DataFrame) -> DataFrame:
    """Remove every charge of a waived term (a NULL key never matches)."""
    return charges.join(waived, ["applyid", "seqno"], "left_anti").select(*charges.columns)


def overdue_charges_not_waived(schedule: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Past-due charges of D whose term carries no waived penalty."""
    return drop_waived_terms(past_due_charges(schedule, as_of), waived_terms(schedule, rules))


def term_facts(schedule: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per (applyid, seqno) with what arrears rules need to know of it.

    term_start: earliest due day over all its charges; past_due_rows and the
    ``due_*`` sums, flag and last day: over its past-due charges only (NULL
    when it has none); waived: it carries a waived penalty; repaid: it has a
    paid principal or balloon charge.  A waiver only counts for a real loan
    and term: a NULL key matches no charge.
    """
    pd = L.is_past_due(as_of)
    c = L.cents()
    return schedule.groupBy("applyid", "seqno").agg(
        F.min(L.due_day()).alias("term_start"),
        F.count(F.lit(1)).alias("charges"),
        L.count_if(L.is_unpaid()).alias("unpaid"),
        L.count_if(pd).alias("past_due_rows"),
        L.sum_among(pd, L.is_principal(rules), c).alias("due_prin"),
        L.sum_among(pd, L.is_interest(rules), c).alias("due_int"),
        L.sum_among(pd, L.is_balloon(rules), c).alias("due_balloon"),
        F.min(F.when(pd, F.col("resultflg"))).alias("due_min_flag"),
        F.max(F.when(pd, L.due_day())).alias("due_last_day"),
        (L.any_true(L.is_waiver(rules)) & F.col("applyid").isNotNull()
         & F.col("seqno").isNotNull()).alias("waived"),
        L.any_true((L.is_principal(rules) | L.is_balloon(rules)) & L.is_paid()).alias("repaid"),
    )


def _late(rules: Rules = DEFAULT_RULES):
    """A term is overdue when it has past-due charges and no waived penalty."""
    return (F.col("past_due_rows") > 0) & ~F.col("waived") & F.col("seqno").isNotNull()


def overdue_rollup_columns(as_of=None, rules: Rules = DEFAULT_RULES):
    """Per-loan arrears aggregates over ``term_facts`` rows (no ``otherwise``:
    a loan without overdue terms gets NULL figures).  The date is already in
    the term rows, so ``as_of`` is not used."""
    late = _late(rules)
    return [
        L.count_if(late).alias("dueterms"),
        F.sum(F.when(late, F.col("due_prin"))).alias("dueseed"),
        F.sum(F.when(late, F.col("due_int"))).alias("dueinterest"),
        F.sum(F.when(late, F.col("due_balloon"))).alias("dueremain"),
        F.min(F.when(late, F.col("seqno"))).alias("dueseqno"),
        F.max(F.when(late, F.col("due_last_day"))).alias("maxduedate"),
        F.min(F.when(late, F.col("due_min_flag"))).alias("due_min_flag"),
        F.min_by(F.col("term_start"), F.when(late, F.col("seqno"))).alias("duedate"),
    ]


def chuck_flag(min_flag: str = "due_min_flag", rules: Rules = DEFAULT_RULES):
    """1 when the lowest non-NULL flag of the overdue charges is the card-batch flag."""
    return F.when(F.col(min_flag) == rules.card_batch_flag, F.lit(1)).otherwise(F.lit(0))


def overdue_summary_from_terms(terms: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per-loan arrears from ``term_facts`` rows (see ``overdue_summary``)."""
    return (terms.where(_late(rules))
            .groupBy("applyid")
            .agg(*overdue_rollup_columns(as_of, rules)[:7])
            .select(
                "applyid",
                F.col("dueterms").cast("bigint").alias("dueterms"),
                L.from_cents("dueseed").alias("dueseed"),
                L.from_cents("dueinterest").alias("dueinterest"),
                L.from_cents("dueremain").alias("dueremain"),
                "dueseqno", "maxduedate",
                chuck_flag(rules=rules).alias("chuckflg"),
            ))


def overdue_summary(schedule: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Arrears per loan on D over its overdue, non-waived charges.

    dueterms counts overdue terms; dueseed, dueinterest and dueremain add the
    principal, interest and balloon among those charges (any pay type makes a
    term overdue); dueseqno is the first overdue term, maxduedate the latest
    due day, chuckflg 1 when the lowest flag is the card-batch flag.  Loans
    without overdue terms are absent.
    """
    return overdue_summary_from_terms(term_facts(schedule, as_of, rules), as_of, rules)


def term_ageing(schedule: DataFrame, as_of) -> DataFrame:
    """Start (earliest due day over all charges) and age on D of every term."""
    return (schedule.groupBy("applyid", "seqno")
            .agg(F.min(L.due_day()).alias("duedate"))
            .withColumn("overduedays", F.datediff(dates.date_lit(as_of), F.col("duedate"))))


def first_overdue_term(schedule: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lowest overdue term of each loan in arrears on D, when it started and days since."""
    terms = term_facts(schedule, as_of, rules).where(F.col("applyid").isNotNull())
    late = _late(rules)
    return (terms.groupBy("applyid")
            .agg(F.min(F.when(late, F.col("seqno"))).alias("dueseqno"),
                 F.min_by(F.col("term_start"), F.when(late, F.col("seqno"))).alias("duedate"))
            .where(F.col("dueseqno").isNotNull())
            .withColumn("overduedays", F.datediff(dates.date_lit(as_of), F.col("duedate"))))


def paid_term_count(schedule: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct repaid terms per loan (term 0 included, later payments counting)."""
    return (paid_instalments(schedule, rules)
            .groupBy("applyid", "seqno").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("applyid").agg(F.count("seqno").alias("leasehold")))


def term_status_at_date(schedule: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One status row per loan term on D: start, charge counts, and whether the
    term is waived, repaid or overdue (it can be repaid and overdue at once)."""
    return (term_facts(schedule, as_of, rules)
            .where(F.col("applyid").isNotNull())
            .select("applyid", "seqno", "term_start", "charges", "unpaid", "waived", "repaid",
                    ((F.col("past_due_rows") > 0) & ~F.col("waived")).alias("overdue")))


def card_batch_loans(schedule: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Loans in arrears on D whose lowest overdue-charge flag is the card-batch flag."""
    return overdue_summary(schedule, as_of, rules).where(F.col("chuckflg") == 1).select("applyid", "dueterms")


def penalty_breakdown(schedule: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Matured penalty interest per loan split by state: paid, and among unpaid
    ones owed, waived, not owed and unflagged (sums skip NULL amounts)."""
    flag = F.col("resultflg")
    unpaid = L.is_unpaid()

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0).cast("decimal(28,2)"))

    return (schedule.where(L.is_matured(as_of) & L.is_penalty(rules))
            .groupBy("applyid")
            .agg(F.count(F.lit(1)).alias("penalties"),
                 total(unpaid & flag.isNotNull() & (flag != rules.waived_flag)
                       & (flag != rules.not_owed_flag)).alias("owed"),
                 total(unpaid & (flag == rules.waived_flag)).alias("waived"),
                 total(unpaid & (flag == rules.not_owed_flag)).alias("not_owed"),
                 total(unpaid & flag.isNull()).alias("unflagged"),
                 total(L.is_paid()).alias("paid")))


def monthly_collections(schedule: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cash collected per calendar month of payment (yyyy-MM) and charge category."""
    return (schedule.where(L.is_paid())
            .groupBy(F.date_format("realpaiddate", "yyyy-MM").alias("month"),
                     L.charge_category(rules).alias("category"))
            .agg(F.count(F.lit(1)).alias("charges"),
                 F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).alias("amount")))


def monthly_billing(schedule: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Amounts billed and still unpaid per billing month (as stored) and category."""
    zero = F.lit(0).cast("decimal(28,2)")
    return (schedule.groupBy("repaymonth", L.charge_category(rules).alias("category"))
            .agg(F.count(F.lit(1)).alias("charges"),
                 F.coalesce(F.sum("amount"), zero).alias("billed"),
                 F.coalesce(F.sum(F.when(L.is_unpaid(), F.col("amount"))), zero).alias("unpaid")))


def payments_after_as_of(schedule: DataFrame, as_of) -> DataFrame:
    """Charges paid after D (from the midnight after D) per loan: such charges
    count as paid in a report for D, since the ledger is not a snapshot."""
    return (schedule.where(F.col("realpaiddate") >= dates.next_day_start(as_of))
            .groupBy("applyid")
            .agg(F.count(F.lit(1)).alias("charges"),
                 F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).alias("amount"),
                 F.min("realpaiddate").alias("first_paid"),
                 F.max("realpaiddate").alias("last_paid")))


def recovery_curve(schedule: DataFrame, as_of, days_late=(0, 7, 30, 60, 90, 180, 360),
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How much of each month's due instalments was collected within so many days after falling due.

    A row appears once all of the month's instalments had that long to be paid
    before D, so a later D only adds rows.  Early payments count, repeats too.
    """
    instalment = (F.col("seqno") > 0) & L.is_instalment(rules) & F.col("repaydate").isNotNull() & F.col("amount").isNotNull()
    delay = F.datediff(L.due_day("realpaiddate"), L.due_day())
    steps = sorted(days_late)
    months = (schedule.where(instalment).groupBy(F.trunc(L.due_day(), "month").alias("month"))
              .agg(F.sum(L.cents()).alias("due"), *[L.sum_if(delay <= n, L.cents()).alias(f"within_{n}") for n in steps]))
    curve = F.explode(F.array(*[F.struct(F.lit(n).alias("days_late"), F.col(f"within_{n}").alias("collected")) for n in steps]))
    return (months.select("month", "due", curve.alias("step")).select("month", "due", "step.*")
            .where(F.date_add(F.last_day("month"), F.col("days_late")) < dates.date_lit(as_of))
            .select(F.date_format("month", "yyyy-MM").alias("due_month"), "days_late",
                    L.from_cents("due").alias("due"), L.from_cents("collected").alias("collected"),
                    F.when(F.col("due") != 0, F.col("collected") / F.col("due")).alias("share")))
