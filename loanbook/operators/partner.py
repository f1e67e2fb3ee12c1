"""The partner book: balances and arrears from the partner bank's own plan.

The partner reports per-term balances and a per-loan arrears summary.  Term
lines are rolled up per (applyid, applycd) and paired with every summary row
of the loan; the application snapshot is not consulted, so closed or settled
partner loans stay in the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import dates
from loanbook.functions import ledger as L
from loanbook.operators.loans import exclude_contracts
from loanbook.rules import DEFAULT_RULES, Rules

SUM28 = "decimal(28,2)"


def partner_arrears(summary: DataFrame) -> DataFrame:
    """The partner's arrears per summary row in report terms: overdue principal
    and interest, penalty as the sum of both penalty columns (NULL when either
    is NULL); no balloon is carried."""
    return summary.select(
        "applyid",
        F.col("ovdprin").alias("dueseed"),
        F.col("ovdint").alias("dueinterest"),
        (F.col("ovdprinpenint") + F.col("ovdintpenint")).alias("overduefine"),
        F.lit(0).alias("remainremain"),
        F.lit(0).alias("dueremain"),
    )


def partner_term_rollup(terms: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Balance and arrears figures per (applyid, applycd) of the term lines.

    Status compares exactly and a NULL status fails every test.  A term is in
    arrears when its overdue principal plus interest is positive; the dates
    and first term of arrears follow amounts, while ``dueterms`` follows
    status, so the two can disagree.  An addition with a NULL part is NULL.
    """
    return finish_partner_rollup(partner_term_aggregates(terms, as_of, rules), as_of)


def partner_term_aggregates(terms: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The grouped part of ``partner_term_rollup``: counts, cent sums and
    arrears extremes per (applyid, applycd), all mergeable across batches."""
    st = F.col("status")
    d = dates.date_lit(as_of)
    open_ = st != rules.settled_status
    arrears = (F.col("termovdprin") + F.col("termovdint")) > 0
    ended = F.col("termenddate") < d
    return (terms.groupBy("applyid", "applycd")
            .agg(L.count_if(st == rules.overdue_status).alias("dueterms"),
                 L.count_if(open_).alias("remaincount"),
                 L.sum_if(open_, L.cents(F.col("termnomprin") + F.col("termovdprin"))).alias("remainseed"),
                 L.sum_if(open_, L.cents(F.col("termnomint") + F.col("termovdint"))).alias("remaininterest"),
                 L.count_if(st == rules.settled_status).alias("leasehold"),
                 L.sum_if(F.col("termenddate") >= d,
                          L.cents(F.col("termnomprin") + F.col("termnomint")
                                  + F.col("termovdprin") + F.col("termovdint"))).alias("remainamount"),
                 L.sum_if(ended, L.cents(F.col("termnomprin") + F.col("termnomint")
                                         + F.col("paidprinbal") + F.col("paidintbal"))).alias("receiverefundamount"),
                 L.sum_if(ended, L.cents(F.col("paidprinbal") + F.col("paidintbal"))).alias("realreceiverefundamount"),
                 F.min(F.when(arrears, F.col("termenddate"))).alias("duedate"),
                 F.min(F.when(arrears, F.col("termno"))).alias("dueseqno"),
                 F.max(F.when(arrears, F.col("termenddate"))).alias("maxduedate")))


def finish_partner_rollup(agg: DataFrame, as_of) -> DataFrame:
    """Types, money and days overdue of ``partner_term_aggregates`` rows."""
    d = dates.date_lit(as_of)
    return (agg.select("applyid", "applycd",
                    F.col("dueterms").cast("bigint"), F.col("remaincount").cast("bigint"),
                    L.from_cents("remainseed").alias("remainseed"),
                    L.from_cents("remaininterest").alias("remaininterest"),
                    F.col("leasehold").cast("bigint"),
                    L.from_cents("remainamount").alias("remainamount"),
                    L.from_cents("receiverefundamount").alias("receiverefundamount"),
                    L.from_cents("realreceiverefundamount").alias("realreceiverefundamount"),
                    "duedate", "dueseqno", "maxduedate",
                    F.datediff(d, F.col("duedate")).alias("overduedays")))


def join_partner_summary(rollup: DataFrame, arrears: DataFrame) -> DataFrame:
    """Pair each rolled-up loan with every summary row of the same applyid; a
    loan missing on either side is dropped."""
    return rollup.join(arrears, "applyid", "inner")


def partner_positions(terms: DataFrame, summary: DataFrame, exclusions, as_of,
                      rules: Rules = DEFAULT_RULES, with_institution: bool = False) -> DataFrame:
    """Report rows of the partner book for D (columns of ``schemas.REPORT``).

    Fees, balloon, card-batch flag and payment time do not exist on the
    partner side and are 0 or NULL; overduefine, receiverefundamount,
    dueterms and leasehold turn NULL into 0.
    """
    joined = join_partner_summary(partner_term_rollup(terms, as_of, rules), partner_arrears(summary))
    aligned = align_partner_columns(joined, rules, with_institution)
    return exclude_contracts(aligned, exclusions)


def align_partner_columns(joined: DataFrame, rules: Rules = DEFAULT_RULES,
                          with_institution: bool = False, keep=()) -> DataFrame:
    """Partner rows in the report's 23 columns: constants and NULLs where the
    partner has no such figure, zero defaults for overduefine,
    receiverefundamount, dueterms and leasehold, dates as text.  Columns in
    ``keep`` are carried in front."""
    zero = F.lit(0)
    cols = [*keep,
        "applyid", "applycd",
        F.col("remainseed").cast("double").alias("remainseed"),
        F.col("remaininterest").cast("double").alias("remaininterest"),
        F.col("remainremain").cast("double").alias("remainremain"),
        F.col("remaincount").cast("int").alias("remaincount"),
        F.col("realreceiverefundamount").cast("double").alias("realreceiverefundamount"),
        F.col("remainamount").cast("double").alias("remainamount"),
        zero.cast("double").alias("legalfee"),
        zero.cast("double").alias("collectfee"),
        F.lit(None).cast("timestamp_ntz").alias("recentdeducttime"),
        F.coalesce(F.col("overduefine"), zero).cast("double").alias("overduefine"),
        F.coalesce(F.col("receiverefundamount"), zero).cast("double").alias("receiverefundamount"),
        F.col("dueseqno").cast("int").alias("dueseqno"),
        zero.cast("int").alias("chuckflg"),
        F.col("dueinterest").cast("double").alias("dueinterest"),
        F.col("dueremain").cast("double").alias("dueremain"),
        F.col("dueseed").cast("double").alias("dueseed"),
        F.coalesce(F.col("dueterms"), zero).cast("int").alias("dueterms"),
        F.date_format("maxduedate", "yyyy-MM-dd").alias("maxduedate"),
        F.date_format("duedate", "yyyy-MM-dd").alias("duedate"),
        F.col("overduedays").cast("int").alias("overduedays"),
        F.coalesce(F.col("leasehold"), zero).cast("int").alias("leasehold"),
    ]
    if with_institution:
        cols.append(F.lit(rules.partner_institution).cast("int").alias("fininstid"))
    return joined.select(*cols)


def partner_summary_reconciliation(summary: DataFrame, terms: DataFrame) -> DataFrame:
    """Each summary row of a loan that has term lines, beside the sum of that
    loan's overdue term balances (any code or status); ``matches`` is true
    only when both overdue principal and interest agree."""
    zero = F.lit(0).cast(SUM28)
    totals = (terms.groupBy("applyid")
              .agg(F.coalesce(F.sum("termovdprin"), zero).alias("term_ovdprin"),
                   F.coalesce(F.sum("termovdint"), zero).alias("term_ovdint")))
    j = summary.join(totals, "applyid", "inner")
    matches = F.coalesce((F.col("ovdprin") == F.col("term_ovdprin"))
                         & (F.col("ovdint") == F.col("term_ovdint")), F.lit(False))
    return j.select("applyid", "ovdprin", F.col("term_ovdprin").cast(SUM28), "ovdint",
                    F.col("term_ovdint").cast(SUM28), matches.alias("matches"))


def partner_join_orphans(terms: DataFrame, summary: DataFrame) -> DataFrame:
    """Partner loans present in only one of the two partner tables, which the
    report's inner join drops: 'no_summary' (terms only) or 'no_terms'."""
    t = terms.groupBy("applyid").agg(F.count(F.lit(1)).alias("term_rows"))
    s = summary.groupBy("applyid").agg(F.count(F.lit(1)).alias("summary_rows"))
    j = t.join(s, "applyid", "full_outer").where(F.col("term_rows").isNull() | F.col("summary_rows").isNull())
    return j.select(
        "applyid",
        F.when(F.col("summary_rows").isNull(), F.lit("no_summary")).otherwise(F.lit("no_terms")).alias("side"),
        F.coalesce(F.col("term_rows"), F.col("summary_rows")).alias("rows"))
