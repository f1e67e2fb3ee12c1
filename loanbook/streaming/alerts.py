"""Alerts for collectors while charges stream in: a term became overdue, or was cured.

The stream keeps, per term, the days that its charges fell due, were billed and
were paid.  From these the alerts of any day follow, so a day's alerts can be
raised when it comes although no row arrives (``alerts_of_day``), and a row that
arrives late corrects earlier ones (``rollups.emitted_changes``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook import schemas
from loanbook.functions import ledger as L
from loanbook.functions.dates import date_lit
from loanbook.operators.arrears import overdue_alerts
from loanbook.rules import DEFAULT_RULES, Rules
from loanbook.streaming import rollups

KEYS = ["applyid", "seqno", "repaydate", "repaymonth"]
NOT_PAID = "9999-12-31"


def charge_days(schedule: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per term, due day and billing month: the last payment day of its charges, and whether one waives the term."""
    paid = F.coalesce(L.due_day("realpaiddate"), F.lit(NOT_PAID).cast("date"))
    return (schedule.where(F.col("applyid").isNotNull() & (F.col("seqno") > 0))
            .groupBy("applyid", "seqno", L.due_day().alias("repaydate"), "repaymonth")
            .agg(F.max(paid).alias("realpaiddate"), L.any_true(L.is_waiver(rules)).alias("waiver")))


def start_overdue_alerts(spark: SparkSession, ledger_path: str, state_dir: str, today: Callable[[], object], rules: Rules = DEFAULT_RULES,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the charges' days current.  Each batch emits the alerts up to ``today()`` that its rows raise, or disprove (``withdrawn``)."""
    stream = rollups.read_stream(spark, ledger_path, schemas.SCHEDULE, max_files_per_trigger)
    schema = charge_days(spark.createDataFrame([], schemas.SCHEDULE), rules).schema

    def emit(days: DataFrame, batch_id: int) -> None:
        tasks = rollups.tasks_for(rollups.logged_rows(spark, state_dir, schema, batch_id))
        loans = days.select("applyid").repartition(tasks, "applyid").distinct()
        now, before = (overdue_alerts(part, today(), F.col("waiver")) for part in (
            rollups.newest_rows(spark, state_dir, KEYS, schema, upto, tasks).join(loans, "applyid", "left_semi")
            for upto in (batch_id, batch_id - 1)))
        # An alert is in each of the two at most once.
        changes = (now.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1))).repartition(tasks, "applyid")
                   .groupBy(*now.columns).agg(F.sum("n").alias("n")).where(F.col("n") != 0)
                   .select(*now.columns, (F.col("n") < 0).alias("withdrawn")))
        rollups.write_emitted(changes, state_dir, batch_id)

    return rollups.run_to_log(charge_days(stream, rules), state_dir, KEYS, schema, on_batch=emit, available_now=available_now)


def overdue_alerts_state(spark: SparkSession, state_dir: str, as_of) -> DataFrame:
    """All alerts of days up to D, by the charges that have arrived."""
    schema = charge_days(spark.createDataFrame([], schemas.SCHEDULE)).schema
    return overdue_alerts(rollups.latest_per_key(spark, state_dir, KEYS, schema), as_of, F.col("waiver"))


def alerts_of_day(spark: SparkSession, state_dir: str, day) -> DataFrame:
    """The alerts to raise as ``day`` begins, whether or not anything arrives on it."""
    return overdue_alerts_state(spark, state_dir, day).where(F.col("day") == date_lit(day))
