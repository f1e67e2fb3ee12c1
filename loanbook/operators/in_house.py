"""The in-house book: balances and arrears of loans in the application snapshot.

Two forms are provided.  The *staged* operators (``loan_balances``,
``loan_receivables`` and the ledger operators) each answer one question and
compose into ``in_house_positions_staged``.  ``in_house_positions`` computes
the same rows with one ledger scan: charges are grouped by (applyid, seqno),
then by applyid, and the result is joined once to the eligible loans.
Aggregating before the join keeps the shuffle small and skew-proof, since a
loan with millions of charges reaches the join as a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions import dates
from loanbook.functions import ledger as L
from loanbook.operators import ledger as ops
from loanbook.operators.loans import eligible_in_house_loans, eligible_with_institution, open_loans
from loanbook.rules import DEFAULT_RULES, Rules

SUM28 = "decimal(28,2)"


def loan_charges(eligible: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every ledger charge of each eligible loan; a loan without charges keeps
    one row with NULL charge columns.  The loan's own code is shown.

    Written as an inner join plus the charge-less loans, not as a left join:
    adaptive execution can split a loan with a huge share of the ledger
    across tasks in an inner join, but never on the outer side's partner.
    Each task keeps its loans in a hash table and lets the charges pass by, so
    memory does not grow with the ledger.  The charge-less loans come from an
    anti join against distinct loan ids, which Spark pre-aggregates before the
    shuffle.
    """
    loans = eligible.select("applyid", "applycd")
    charges = schedule.drop("applycd").join(loans.hint("shuffle_hash"), "applyid", "inner").select(*ops.LEDGER_COLUMNS)
    ids = schedule.select("applyid").where(F.col("applyid").isNotNull()).distinct()
    empty = loans.join(ids, "applyid", "left_anti").select(
        "applyid", "applycd",
        *[F.lit(None).cast(schedule.schema[c].dataType).alias(c) for c in ops.LEDGER_COLUMNS[2:]])
    return charges.unionByName(empty)


def loan_matured_charges(applications: DataFrame, schedule: DataFrame, as_of) -> DataFrame:
    """Matured charges of loans open in the snapshot of D (any institution or code)."""
    loans = open_loans(applications, as_of).select("applyid")
    return ops.matured_charges(schedule, as_of).join(loans, "applyid", "left_semi")


def balance_columns(as_of, rules: Rules = DEFAULT_RULES):
    """Outstanding and collected figures over a group of charges, before any
    zero default: unpaid principal, interest and balloon, the unpaid
    principal and balloon charge counts, instalments collected, rent still to
    fall due on or after D, legal and collection fees, and the latest payment.
    Money sums are exact cents (``ledger.cents``)."""
    unpaid = L.is_unpaid()
    inst = L.is_principal(rules) | L.is_interest(rules) | L.is_balloon(rules)
    to_fall_due = inst & unpaid & (F.col("repaydate") >= dates.day_start(as_of))
    return date_free_balance_columns(rules) + [L.sum_if(to_fall_due, L.cents()).alias("remainamount")]


def date_free_balance_columns(rules: Rules = DEFAULT_RULES):
    """The balance figures that do not depend on the business date (every one
    but ``remainamount``): the ledger is not a snapshot, so paid means paid."""
    unpaid, paid = L.is_unpaid(), L.is_paid()
    prin, intr, ball = L.is_principal(rules), L.is_interest(rules), L.is_balloon(rules)
    c = L.cents()
    return [
        L.sum_if(prin & unpaid, c).alias("remainseed"),
        L.sum_if(intr & unpaid, c).alias("remaininterest"),
        L.sum_if(ball & unpaid, c).alias("remainremain"),
        L.count_if(prin & unpaid).alias("unpaid_principal_rows"),
        L.count_if(ball & unpaid).alias("unpaid_balloon_rows"),
        L.sum_if((prin | intr) & paid, c).alias("realreceiverefundamount"),
        L.sum_if(L.is_legal_fee(rules) & unpaid, c).alias("legalfee"),
        L.sum_if(L.is_collection_fee(rules) & unpaid, c).alias("collectfee"),
        F.max("realpaiddate").alias("recentdeducttime"),
    ]


def remaining_payments(principal_rows: str = "unpaid_principal_rows",
                       balloon_rows: str = "unpaid_balloon_rows"):
    """Unpaid principal charges; when none are left, unpaid balloon charges."""
    return F.when(F.col(principal_rows) == 0, F.col(balloon_rows)).otherwise(F.col(principal_rows))


_BALANCE_SUMS = ["remainseed", "remaininterest", "remainremain", "realreceiverefundamount",
                 "remainamount", "legalfee", "collectfee"]


def ledger_balances(schedule: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``balance_columns`` per loan id over the whole ledger (cents)."""
    return (schedule.where(F.col("applyid").isNotNull())
            .groupBy("applyid").agg(*balance_columns(as_of, rules)))


def balances_for_loans(eligible: DataFrame, per_loan: DataFrame) -> DataFrame:
    """Attach per-loan ledger balances to eligible loans; a loan absent from
    the ledger gets zero sums and no payment time, exactly as a sum over its
    single charge-less row would."""
    joined = eligible.select("applyid", "applycd").join(
        per_loan.withColumn("has_charges", F.lit(True)), "applyid", "left")
    none = F.col("has_charges").isNull()
    return joined.select(
        "applyid", "applycd",
        *[F.when(none, F.lit(0)).otherwise(L.from_cents(c)).cast(SUM28).alias(c) for c in _BALANCE_SUMS[:3]],
        F.when(none, F.lit(0)).otherwise(remaining_payments()).cast("int").alias("remaincount"),
        *[F.when(none, F.lit(0)).otherwise(L.from_cents(c)).cast(SUM28).alias(c) for c in _BALANCE_SUMS[3:]],
        "recentdeducttime",
    )


def loan_balances(eligible: DataFrame, schedule: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Outstanding and collected amounts per eligible loan on D, before zero
    defaults.  The ledger is aggregated per loan first, then joined."""
    return balances_for_loans(eligible, ledger_balances(schedule, as_of, rules))


def receivable_columns(rules: Rules = DEFAULT_RULES):
    """Billed instalments and owed penalty over matured charges, in cents."""
    return [
        L.sum_if(L.is_principal(rules) | L.is_interest(rules), L.cents()).alias("receiverefundamount"),
        L.sum_if(L.is_penalty_owed(rules), L.cents()).alias("overduefine"),
    ]


def loan_receivables(applications: DataFrame, schedule: DataFrame, as_of,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Instalments billed so far (paid or not) and penalty interest owed, per
    open loan of D with at least one matured charge."""
    loans = open_loans(applications, as_of).select("applyid")
    return (ops.matured_charges(schedule, as_of)
            .groupBy("applyid").agg(*receivable_columns(rules))
            .join(loans, "applyid", "left_semi")
            .select("applyid",
                    L.from_cents("receiverefundamount").alias("receiverefundamount"),
                    L.from_cents("overduefine").alias("overduefine")))


def _report_columns(as_of, rules: Rules, fill_missing_loan: bool = False):
    """Result columns from the joined per-loan figures (``as_of`` a date or a
    DATE column), with the zero defaults:
    legalfee, collectfee, overduefine, receiverefundamount, chuckflg, dueterms
    and leasehold turn NULL into 0; the rest keep NULL.

    With ``fill_missing_loan`` the input comes straight from the join of
    eligible loans with ``loan_position_facts``: a loan the ledger does not
    know gets the sums of one charge-less row, 0, and only the join's own
    miss is filled, so a real NULL sum survives.
    """
    none = F.col("has_charges").isNull()

    def base(c):
        if fill_missing_loan and c in _BALANCE_SUMS:
            return F.when(none, F.lit(0)).otherwise(F.col(c))
        return F.col(c)

    def money(c):
        return base(c).cast("double").alias(c)

    def zero(c, t="double"):
        return F.coalesce(base(c), F.lit(0)).cast(t).alias(c)

    remaincount = (F.when(none, F.lit(0)).otherwise(remaining_payments()) if fill_missing_loan
                   else F.col("remaincount"))
    return [
        "applyid", "applycd",
        money("remainseed"), money("remaininterest"), money("remainremain"),
        remaincount.cast("int").alias("remaincount"),
        money("realreceiverefundamount"), money("remainamount"),
        zero("legalfee"), zero("collectfee"),
        "recentdeducttime",
        zero("overduefine"), zero("receiverefundamount"),
        F.col("dueseqno").cast("int").alias("dueseqno"),
        zero("chuckflg", "int"),
        money("dueinterest"), money("dueremain"), money("dueseed"),
        zero("dueterms", "int"),
        F.date_format("maxduedate", "yyyy-MM-dd").alias("maxduedate"),
        F.date_format("duedate", "yyyy-MM-dd").alias("duedate"),
        F.datediff(as_of if isinstance(as_of, Column) else dates.date_lit(as_of),
                   F.col("duedate")).cast("int").alias("overduedays"),
        zero("leasehold", "int"),
    ]


def charge_flags(schedule: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each charge with the tests the report applies to it, computed once per
    row: its cents, due day, kind, paid state, and maturity on D."""
    unpaid = L.is_unpaid()
    return schedule.select(
        "applyid", "seqno", "resultflg", "realpaiddate",
        L.cents().alias("c"),
        L.due_day().alias("due_day"),
        L.is_principal(rules).alias("prin"),
        L.is_interest(rules).alias("intr"),
        L.is_balloon(rules).alias("ball"),
        unpaid.alias("unpaid"),
        L.is_legal_fee(rules).alias("legal"),
        L.is_collection_fee(rules).alias("collect"),
        L.is_penalty_owed(rules).alias("fine"),
        L.is_waiver(rules).alias("waiver"),
        L.is_matured(as_of).alias("matured"),
        (F.col("repaydate") >= dates.day_start(as_of)).alias("to_fall_due"),
    )


def loan_position_facts(schedule: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every per-loan figure of the in-house report from one pass over the ledger.

    Stage 1 groups charges by (applyid, seqno): balance, receivable and
    arrears partials plus the term's start, waiver and repayment.  Stage 2
    groups the terms by applyid.  Partial sums keep the NULL rules of a sum
    over the whole loan because ``sum`` skips NULL partials and is NULL only
    when every partial is.  Each charge's tests are computed once
    (``charge_flags``) and the aggregates refer to them.
    """
    col = F.col
    unpaid, paid = col("unpaid"), ~col("unpaid")
    prin, intr, ball = col("prin"), col("intr"), col("ball")
    matured = col("matured")
    pd = matured & unpaid & (col("seqno") > 0)
    terms = (charge_flags(schedule.where(F.col("applyid").isNotNull()), as_of, rules)
             .groupBy("applyid", "seqno")
             .agg(L.sum_if(prin & unpaid, "c").alias("remainseed"),
                  L.sum_if(intr & unpaid, "c").alias("remaininterest"),
                  L.sum_if(ball & unpaid, "c").alias("remainremain"),
                  L.count_if(prin & unpaid).alias("unpaid_principal_rows"),
                  L.count_if(ball & unpaid).alias("unpaid_balloon_rows"),
                  L.sum_if((prin | intr) & paid, "c").alias("realreceiverefundamount"),
                  L.sum_if((prin | intr | ball) & unpaid & col("to_fall_due"), "c").alias("remainamount"),
                  L.sum_if(col("legal") & unpaid, "c").alias("legalfee"),
                  L.sum_if(col("collect") & unpaid, "c").alias("collectfee"),
                  F.max("realpaiddate").alias("recentdeducttime"),
                  L.sum_among(matured, prin | intr, "c").alias("receiverefundamount"),
                  L.sum_among(matured, col("fine"), "c").alias("overduefine"),
                  F.min("due_day").alias("term_start"),
                  L.count_if(pd).alias("past_due_rows"),
                  L.sum_among(pd, prin, "c").alias("due_prin"),
                  L.sum_among(pd, intr, "c").alias("due_int"),
                  L.sum_among(pd, ball, "c").alias("due_balloon"),
                  F.min(F.when(pd, col("resultflg"))).alias("due_min_flag"),
                  F.max(F.when(pd, col("due_day"))).alias("due_last_day"),
                  (L.any_true(col("waiver")) & col("seqno").isNotNull()).alias("waived"),
                  L.any_true((prin | ball) & paid).alias("repaid")))
    return rollup_term_positions(terms, ["applyid"], rules)


def rollup_term_positions(terms: DataFrame, keys: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per-loan report figures from per-term partials (stage 2 of the one-pass
    plan), grouped by ``keys`` (the loan id, and the business date when
    several dates are computed at once)."""
    sums = _BALANCE_SUMS + ["receiverefundamount", "overduefine"]
    money = sums + ["dueseed", "dueinterest", "dueremain"]
    counts = ["unpaid_principal_rows", "unpaid_balloon_rows", "recentdeducttime", "dueterms", "dueseqno",
              "maxduedate", "duedate", "leasehold"]
    rolled = (terms.groupBy(*keys)
              .agg(*[F.sum(c).alias(c) for c in sums],
                   F.sum("unpaid_principal_rows").alias("unpaid_principal_rows"),
                   F.sum("unpaid_balloon_rows").alias("unpaid_balloon_rows"),
                   F.max("recentdeducttime").alias("recentdeducttime"),
                   *ops.overdue_rollup_columns(None, rules),
                   L.count_if(F.col("repaid") & F.col("seqno").isNotNull()).alias("leasehold")))
    return rolled.select(*keys, *[L.from_cents(m).alias(m) for m in money], *counts,
                         ops.chuck_flag(rules=rules).alias("chuckflg"), F.lit(True).alias("has_charges"))


def in_house_positions(applications: DataFrame, schedule: DataFrame, exclusions, as_of,
                       rules: Rules = DEFAULT_RULES, with_institution: bool = False) -> DataFrame:
    """Report rows of the in-house book for D: one per eligible (applyid, applycd).

    Columns follow ``loanbook.schemas.REPORT``.  A loan with no charges still
    gets a row (zero sums); a loan without overdue terms has NULL in the
    seven overdue columns and 0 in dueterms and chuckflg.  With
    ``with_institution`` the lowest eligible institution code is kept as
    ``fininstid``.
    """
    if with_institution:
        eligible = eligible_with_institution(applications, exclusions, as_of, rules)
    else:
        eligible = eligible_in_house_loans(applications, exclusions, as_of, rules)
    facts = loan_position_facts(schedule, as_of, rules)
    out = _report_columns(as_of, rules, fill_missing_loan=True)
    if with_institution:
        out = out + ["fininstid"]
    return eligible.join(facts, "applyid", "left").select(*out)


def attach_receivables(balances: DataFrame, receivables: DataFrame) -> DataFrame:
    """Balances with each loan's receivables (NULL when it has no matured charge)."""
    return balances.join(receivables, "applyid", "left")


def attach_overdue(df: DataFrame, overdue: DataFrame) -> DataFrame:
    """Add each loan's arrears figures (NULL when it has no overdue term)."""
    return df.join(overdue, "applyid", "left")


def attach_first_overdue_term(df: DataFrame, ageing: DataFrame) -> DataFrame:
    """Add the start of the loan's first overdue term (``dueseqno``) from the
    per-term ageing: a two-key lookup on (applyid, dueseqno = seqno)."""
    start = ageing.select("applyid", F.col("seqno").alias("dueseqno"), "duedate")
    return df.join(start, ["applyid", "dueseqno"], "left")


def attach_paid_terms(df: DataFrame, paid: DataFrame) -> DataFrame:
    """Add the number of repaid terms."""
    return df.join(paid, "applyid", "left")


def fill_in_house_defaults(df: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The in-house report columns: legalfee, collectfee, overduefine,
    receiverefundamount, chuckflg, dueterms and leasehold turn NULL into 0,
    the rest keep NULL; money as double, dates as yyyy-MM-dd text."""
    return df.select(*_report_columns(as_of, rules))


def in_house_positions_staged(applications: DataFrame, schedule: DataFrame, exclusions, as_of,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The same rows as ``in_house_positions`` by composing the staged operators
    (balances, receivables, overdue summary, first overdue term's age, repaid
    terms) with left joins on applyid.  Kept to prove the one-pass plan."""
    eligible = eligible_in_house_loans(applications, exclusions, as_of, rules)
    joined = attach_paid_terms(
        attach_first_overdue_term(
            attach_overdue(
                attach_receivables(loan_balances(eligible, schedule, as_of, rules),
                                   loan_receivables(applications, schedule, as_of, rules)),
                ops.overdue_summary(schedule, as_of, rules)),
            ops.term_ageing(schedule, as_of)),
        ops.paid_term_count(schedule, rules))
    return fill_in_house_defaults(joined, as_of, rules)
