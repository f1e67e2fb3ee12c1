"""The history of loan states: a stored table that each daily snapshot extends without reading the earlier ones again.

Every snapshot day has a folder of its own with the periods that ended before
it and those still running on it.  Adding a day reads only the running periods
of the day before, and writes its folder in one go, so a rerun after a stop
replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.dates import iso
from loanbook.operators.loans import snapshot
from loanbook.sources.sinks import read_or_empty

STATE = ["applyid", "applycd", "fininstid", "closed_on"]
PERIODS = "applyid bigint, applycd string, fininstid int, closed_on date, first_dt string, last_dt string, day string, running boolean"


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, folder, PERIODS)


def add_snapshot(applications: DataFrame, day, folder: str) -> None:
    """Add the snapshot of ``day`` to the history in ``folder``.

    A day that is there already, or has no snapshot, changes nothing.  A missing
    day cannot be put in before the latest one.
    """
    day, spark = iso(day), applications.sparkSession
    days = sorted(r[0] for r in _stored(spark, folder).select("day").distinct().collect())  # one value a day
    if day in days[:-1]:
        return
    if days and day < days[-1]:
        raise ValueError(f"the history has gone on to {days[-1]}; {day} cannot be added any more")
    previous = max((d for d in days if d < day), default=None)
    states = snapshot(applications, day).select("applyid", "applycd", "fininstid", F.col("closedate").cast("date").alias("closed_on"))
    if states.isEmpty():
        return
    before = _stored(spark, folder).where((F.col("day") == F.lit(previous)) & F.col("running"))
    periods = (before.select(*STATE, "first_dt", F.lit(False).alias("seen"))
               .unionByName(states.select(*STATE, F.lit(day).alias("first_dt"), F.lit(True).alias("seen")))
               .groupBy(*STATE).agg(F.min("first_dt").alias("first_dt"), F.max("seen").alias("running"))
               .withColumn("last_dt", F.when(F.col("running"), F.lit(day)).otherwise(F.lit(previous))))
    periods.write.mode("overwrite").partitionBy("running").parquet(f"{folder.rstrip('/')}/day={day}")


def read_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per loan, state and longest run of successive snapshots that show it; ``current`` if that includes the latest."""
    stored = _stored(spark, folder)
    latest = stored.agg(F.max("day")).first()[0]
    return (stored.where(~F.col("running") | (F.col("day") == F.lit(latest)))
            .select(*STATE, "first_dt", "last_dt", F.col("running").alias("current")))


def states_on(history: DataFrame, day) -> DataFrame:
    """The states that loans had in the snapshot of ``day``."""
    return history.where(F.lit(iso(day)).between(F.col("first_dt"), F.col("last_dt"))).select(*STATE)
