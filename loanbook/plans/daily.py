"""The daily report job and its history.

``refresh_report`` is the production job: read the five inputs with declared
schemas, build the report for D once, validate it, and only then replace the
published table.  A refusal or an error before the write leaves the previous
table untouched; the write itself replaces all rows, so rerunning the same D
after a stop ends as one clean run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook import schemas
from loanbook.functions.dates import as_date, iso
from loanbook.operators.history import delinquency_report_over_days
from loanbook.operators.report import contract_violations, delinquency_report
from loanbook.rules import DEFAULT_RULES, Rules
from loanbook.sources import sinks
from loanbook.sources.tables import LoanTables

WRITTEN_ROWS = 100_000  # report rows that one task writes, into a file for each date


class RefreshRefused(RuntimeError):
    """The report was not published; ``reason`` says why."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


@dataclass
class RefreshOutcome:
    published: bool
    reason: str
    rows: int | None = None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the
    session's checkpoint folder, so validation and the write read the same
    rows and a lost executor does not recompute the whole report."""
    sinks.checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def snapshot_exists(tables: LoanTables, as_of) -> bool:
    return bool(tables.applications.where(F.col("dt") == F.lit(iso(as_of))).limit(1).count())


def refresh_report(spark: SparkSession, tables: LoanTables, as_of, target: str,
                   allow_missing_snapshot: bool = False, allow_violations: bool = False,
                   rules: Rules = DEFAULT_RULES, jdbc: dict | None = None) -> RefreshOutcome:
    """Build, validate and publish the report for D.

    Refuses (and writes nothing) when the snapshot of D is missing, unless
    ``allow_missing_snapshot``, or when the report breaks the sink's rules,
    unless ``allow_violations``.  ``target`` is a catalog table, or a JDBC
    table when ``jdbc`` holds ``url`` and ``properties``.
    """
    if not allow_missing_snapshot and not snapshot_exists(tables, as_of):
        return RefreshOutcome(False, "missing_snapshot")
    report = materialize(delinquency_report(tables, as_of, rules))
    if not allow_violations:
        bad = contract_violations(report).limit(1).count()
        if bad:
            return RefreshOutcome(False, "violations")
    if jdbc:
        sinks.publish_jdbc(report, jdbc["url"], target, jdbc.get("properties"),
                           jdbc.get("num_partitions"), jdbc.get("batch_size", 1000))
    else:
        sinks.publish_table(report, target)
    return RefreshOutcome(True, "published", report.count())


def published_rows(spark: SparkSession, target: str) -> DataFrame:
    """The target's rows with the report's columns; empty when it is absent."""
    if spark.catalog.tableExists(target):
        return spark.table(target).select(*[F.col(f.name).cast(f.dataType) for f in schemas.REPORT.fields])
    return spark.createDataFrame([], schemas.REPORT)


def _replace_dates(report: DataFrame, days, folder: str) -> None:
    """Make each date of ``days`` hold exactly its rows of ``report`` (which
    carries ``as_of``): the report is computed once (checkpoint), the dates
    with rows replace their partitions in one write, and a date whose report
    is empty gets an empty partition."""
    spark = report.sparkSession
    report = materialize(report)
    present = {r["as_of"]: r["count"] for r in report.groupBy("as_of").count().collect()}
    if present:
        sinks.write_dated_partitions(report.coalesce(1 + sum(present.values()) // WRITTEN_ROWS), folder)
    for d in sorted(set(days) - present.keys()):
        sinks.empty_dated_partition(spark, folder, d, schemas.REPORT_HISTORY)


def write_month(file: DataFrame, month, folder: str) -> None:
    """Make ``file`` the ``month`` partition of a Parquet folder; other months stay."""
    file = materialize(file)
    if file.isEmpty():
        sinks.empty_dated_partition(file.sparkSession, folder, month, file.schema, "month")
    else:
        sinks.write_dated_partition(file, folder, month, "month")


def export_report_folder(tables: LoanTables, as_of, folder: str, rules: Rules = DEFAULT_RULES) -> None:
    """Write the report for D as the ``as_of = D`` partition of a Parquet folder,
    replacing only that date."""
    d = as_date(as_of)
    _replace_dates(delinquency_report(tables, d, rules).select(F.lit(d).alias("as_of"), "*"), [d], folder)


def upsert_report_history(tables: LoanTables, dates, folder: str, rules: Rules = DEFAULT_RULES) -> None:
    """Merge the reports of ``dates`` into a history folder keyed by business
    date: each date's partition is replaced, other dates stay.

    The final folder does not depend on the order or repetition of ``dates``,
    so all of them are computed in one pass over the inputs and written in
    one job that replaces exactly their partitions.
    """
    days = sorted({as_date(d) for d in dates})
    if days:
        _replace_dates(delinquency_report_over_days(tables, days, rules), days, folder)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_dated_folder(spark, folder, schemas.REPORT_HISTORY)


def backfill_report_history(tables: LoanTables, days, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The report for every given day, tagged ``as_of``, from one pass over
    each input (see ``operators.history``)."""
    days = list(days)
    if not days:
        spark = tables.applications.sparkSession
        return spark.createDataFrame([], schemas.REPORT_HISTORY)
    return delinquency_report_over_days(tables, days, rules)


def write_quarantine(df: DataFrame, checks, folder: str) -> None:
    """Split rows into a clean table with the input's own columns, in
    ``<folder>/outcome=clean``, and a quarantine table with one row per failed
    rule and its reason, in ``<folder>/outcome=quarantined``."""
    from loanbook.operators.quality import with_outcome
    rows = with_outcome(df, checks)
    for outcome, columns in (("clean", df.columns), ("quarantined", [*df.columns, "reason"])):
        (rows.where(F.col("outcome") == outcome).select(*columns)
         .write.mode("overwrite").parquet(f"{folder.rstrip('/')}/outcome={outcome}"))


def read_quarantine(spark: SparkSession, folder: str, schema, outcome: str) -> DataFrame:
    """One of the two tables written by ``write_quarantine``: the input's
    columns, plus ``reason`` for the quarantined rows."""
    cols = list(schema.fields)
    if outcome == "quarantined":
        cols.append(T.StructField("reason", T.StringType()))
    full = T.StructType(cols)
    try:
        return spark.read.schema(full).parquet(folder.rstrip("/") + f"/outcome={outcome}")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], full)
        raise
