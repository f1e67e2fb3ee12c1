"""A stored delinquency report that is brought up to date by recomputing only the loans whose data changed.

Each run compares fingerprints of every loan's input rows with those kept by
the runs before it, and writes only the rows of changed loans, under its own
number.  A row counts as long as no later run names its loan.  A run is valid
once its mark is written, last of all; a stopped run is therefore done over
under the same number, and neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook import schemas
from loanbook.functions.dates import iso
from loanbook.operators.loans import eligible_in_house_loans, exclude_contracts
from loanbook.operators.report import REPORT_COLUMNS, delinquency_report
from loanbook.plans.daily import materialize
from loanbook.rules import DEFAULT_RULES, Rules
from loanbook.sources.sinks import read_or_empty
from loanbook.sources.tables import LoanTables

LOAN = ["book", "applyid", "applycd"]
LEDGER_INPUTS = ["seqno", "paytype", "amount", "resultflg", "repaydate", "realpaiddate", "repaymonth"]
PRINT = "struct<rows:bigint,high:bigint,low:bigint>"
KEYS = f"book string, applyid bigint, applycd string, own {PRINT}, shared {PRINT}, run int"


def _print(columns: list[str]) -> Column:
    """A fingerprint of a group's rows that depends on their values and repeats, not on their order."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])  # a hash alone skips them
    code = F.xxhash64(*columns, nulls)
    return F.struct(F.count(F.lit(1)).alias("rows"), F.sum(F.shiftright(code, 32)).alias("high"),
                    F.sum(code.bitwiseAND(0xFFFFFFFF)).alias("low"))


def loan_prints(tables: LoanTables, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every loan and code that the report for D may hold, with fingerprints of the rows its figures come from.

    ``own`` covers the partner's term lines of loan and code, ``shared`` the rows that all codes of a loan share.
    """
    ledger = tables.schedule.where(F.col("applyid").isNotNull()).groupBy("applyid").agg(_print(LEDGER_INPUTS).alias("shared"))
    in_house = (eligible_in_house_loans(tables.applications, tables.exclusions, as_of, rules).join(ledger, "applyid", "left")
                .select(F.lit("in_house").alias("book"), "applyid", "applycd", F.lit(None).cast(PRINT).alias("own"), "shared"))
    lines = [c for c in tables.partner_terms.columns if c not in LOAN]
    amounts = [c for c in tables.partner_summary.columns if c not in LOAN]
    summary = tables.partner_summary.groupBy("applyid").agg(_print(amounts).alias("shared"))
    partner = (exclude_contracts(tables.partner_terms, tables.exclusions).groupBy("applyid", "applycd").agg(_print(lines).alias("own"))
               .join(summary, "applyid", "left").select(F.lit("partner").alias("book"), "applyid", "applycd", "own", "shared"))
    return in_house.unionByName(partner)


def _folder(folder: str, as_of, part: str) -> str:
    return f"{folder.rstrip('/')}/as_of={iso(as_of)}/{part}"


def _last_run(spark: SparkSession, folder: str, as_of) -> int:
    return read_or_empty(spark, _folder(folder, as_of, "done"), "id bigint, run int").agg(F.max("run")).first()[0] or 0


def _newest_keys(spark: SparkSession, folder: str, as_of, last: int) -> DataFrame:
    """For each loan and code the last run that named it, with its fingerprints; a loan that left the report has ``gone`` set."""
    keys = read_or_empty(spark, _folder(folder, as_of, "keys"), KEYS + ", gone boolean").where(F.col("run") <= last)
    return keys.groupBy(*LOAN).agg(F.max_by(F.struct("own", "shared", "gone", "run"), "run").alias("newest")).select(*LOAN, "newest.*")


def _only(tables: LoanTables, changed: DataFrame) -> LoanTables:
    """The input rows of the changed loans."""
    mine = lambda book: changed.where(F.col("book") == book).select("applyid", "applycd")
    keep = lambda df, book, *on: df.join(mine(book).select(*on).distinct(), list(on), "left_semi").select(*df.columns)
    return LoanTables(keep(tables.applications, "in_house", "applyid", "applycd"), keep(tables.schedule, "in_house", "applyid"),
                      keep(tables.partner_terms, "partner", "applyid", "applycd"), keep(tables.partner_summary, "partner", "applyid"),
                      tables.exclusions)


def update_report(tables: LoanTables, as_of, folder: str, rules: Rules = DEFAULT_RULES) -> int:
    """Bring the report for D in ``folder`` up to date with ``tables``; the first run stores all of it.

    Returns the number of loans and codes that changed.  Without any, nothing is written.
    """
    spark = tables.schedule.sparkSession
    last = _last_run(spark, folder, as_of)
    now = loan_prints(tables, as_of, rules).withColumn("here", F.lit(True))
    kept = _newest_keys(spark, folder, as_of, last).where(~F.col("gone")).select(
        *LOAN, F.col("own").alias("old_own"), F.col("shared").alias("old_shared"), F.lit(True).alias("known"))
    same = (F.col("here") & F.col("known") & F.col("own").eqNullSafe(F.col("old_own")) & F.col("shared").eqNullSafe(F.col("old_shared")))
    changed = materialize(now.join(kept, LOAN, "full").where(~F.coalesce(same, F.lit(False)))
                          .select(*LOAN, "own", "shared", F.col("here").isNull().alias("gone")))
    count = changed.count()
    if count:
        todo = changed.where(~F.col("gone"))
        report = delinquency_report(_only(tables, todo) if last else tables, as_of, rules, tagged=True).drop("fininstid")
        number = f"run={last + 1}"
        report.write.mode("overwrite").parquet(_folder(folder, as_of, f"rows/{number}"))
        changed.write.mode("overwrite").parquet(_folder(folder, as_of, f"keys/{number}"))
        spark.range(1).write.mode("overwrite").parquet(_folder(folder, as_of, f"done/{number}"))
    return count


def stored_report(spark: SparkSession, as_of, folder: str) -> DataFrame:
    """The report for D as the last run left it, with the run that wrote each row."""
    rows = T.StructType([*schemas.REPORT.fields, T.StructField("book", T.StringType()), T.StructField("run", T.IntegerType())])
    newest = _newest_keys(spark, folder, as_of, _last_run(spark, folder, as_of)).where(~F.col("gone")).select(*LOAN, "run")
    return read_or_empty(spark, _folder(folder, as_of, "rows"), rows).join(newest, [*LOAN, "run"], "left_semi").select(*REPORT_COLUMNS, "run")
