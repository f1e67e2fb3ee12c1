"""The delinquency report: both books unioned, listed contracts removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook import schemas
from loanbook.operators.in_house import in_house_positions
from loanbook.operators.partner import partner_positions
from loanbook.rules import DEFAULT_RULES, Rules
from loanbook.sources.tables import LoanTables

REPORT_COLUMNS = [f.name for f in schemas.REPORT.fields]


def conform_result(df: DataFrame) -> DataFrame:
    """Order and type the 23 report columns as ``schemas.REPORT`` declares
    (returned as is when it already has exactly those names and types)."""
    want = [(f.name, f.dataType) for f in schemas.REPORT.fields]
    if [(f.name, f.dataType) for f in df.schema.fields] == want:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.REPORT.fields])


def combine_books(in_house: DataFrame, partner: DataFrame) -> DataFrame:
    """Bag union of the two books' rows (no deduplication)."""
    return in_house.unionByName(partner)


def delinquency_report(tables: LoanTables, as_of, rules: Rules = DEFAULT_RULES,
                       tagged: bool = False) -> DataFrame:
    """Per-loan balance and arrears report for business date D.

    The in-house rows (one per eligible loan and code) are followed by the
    partner rows; rows with a NULL or listed contract code are removed from
    both.  If the snapshot of D is missing, the in-house part is empty.
    With ``tagged`` two more columns say where each row comes from:
    ``book`` ('in_house' or 'partner') and ``fininstid`` (the lowest
    eligible institution code, or the partner's).
    """
    exclusions = tables.exclusions
    ih = in_house_positions(tables.applications, tables.schedule, exclusions, as_of, rules,
                            with_institution=tagged)
    pp = partner_positions(tables.partner_terms, tables.partner_summary, exclusions, as_of, rules,
                           with_institution=tagged)
    if not tagged:
        return combine_books(conform_result(ih), conform_result(pp))
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.REPORT.fields]
    return combine_books(ih.select(*cols, "fininstid", F.lit("in_house").alias("book")),
                         pp.select(*cols, "fininstid", F.lit("partner").alias("book")))


def contract_violations(report: DataFrame) -> DataFrame:
    """Report rows the published table would reject, one row per broken rule.

    Rules: NULL applyid, an applyid on more than one row (the table's key),
    an applyid outside the 32-bit range, a code over 20 characters, and a
    date text over 10 characters.  Empty output means the report can be
    published.
    """
    # Rows per loan id by a window: one shuffle by applyid, and the report is
    # computed once instead of being joined with an aggregate of itself.
    tagged = report.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("applyid")))
    checks = [
        ("null_applyid", F.col("applyid").isNull()),
        ("repeated_applyid", F.col("applyid").isNotNull() & (F.col("_rows") > 1)),
        ("applyid_range", (F.col("applyid") < -2147483648) | (F.col("applyid") > 2147483647)),
        ("applycd_length", F.char_length("applycd") > 20),
        ("duedate_length", F.char_length("duedate") > 10),
        ("maxduedate_length", F.char_length("maxduedate") > 10),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda x: x.isNotNull())
    return (tagged.select("applyid", "applycd", F.explode(reasons).alias("reason")))


def book_overlap(report_tagged: DataFrame) -> DataFrame:
    """Loans reported by both books, which break the published table's key."""
    return (report_tagged.where(F.col("applyid").isNotNull())
            .groupBy("applyid")
            .agg(F.count(F.when(F.col("book") == "in_house", 1)).alias("in_house_rows"),
                 F.count(F.when(F.col("book") == "partner", 1)).alias("partner_rows"))
            .where((F.col("in_house_rows") > 0) & (F.col("partner_rows") > 0)))
