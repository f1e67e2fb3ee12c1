"""Per-loan rollups kept current while the ledger, the partner plan or the
application snapshots arrive as append-only streams.

The ledger and partner streams run one stateful aggregation in Spark's state
store (update mode): the running, mergeable partials per key (term, loan, or
loan and code).  Spark aggregates inside each task before the shuffle, so a
hot loan costs one partial row per task.  After every micro-batch,
``foreachBatch`` writes the keys that changed into a log folder partitioned by
batch id.  The write replaces that batch's partition, so a batch replayed
after a restart overwrites its own rows and nothing is counted twice.

Every ``COMPACT_EVERY`` batches the newest rows of all keys are written as one
table, and readers take that table and the batches since then.  So the log that
is read holds one row per key and the latest changes, however long the stream
has run.  The result rows that a batch changed are written in finished form
(``emitted_changes``).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook import schemas
from loanbook.operators import in_house, ledger, loans, partner
from loanbook.rules import DEFAULT_RULES, Rules

COMPACT_EVERY = 10
TASK_ROWS = 250_000  # logged rows that one task sorts in memory

def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """An append-only Parquet stream over a folder, or over the table that ``catalog:`` names.

    A table held in one local file is streamed from its folder, restricted
    to that file name."""
    r = spark.readStream
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.startswith("catalog:"):
        return r.table(path[len("catalog:"):]).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if os.path.isfile(path):
        r = r.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return r.schema(schema).parquet(path)


def run_to_log(stream: DataFrame, state_dir: str, keys: list[str], schema, output_mode: str = "update",
               to_log=None, on_batch=None, available_now: bool = True):
    """Run ``stream`` into a batch-id-partitioned log of ``schema`` under ``state_dir``.

    With ``available_now`` the query processes what the source holds and
    stops; otherwise it keeps running and the caller owns the query handle.
    ``to_log(batch_df, batch_id)`` may turn a batch into the rows to log, and
    ``on_batch(logged_df, batch_id)`` may emit derived rows after each write.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(state_dir, "log", f"batch_id={batch_id}")
        (to_log(batch, batch_id) if to_log else batch).write.mode("overwrite").parquet(folder)
        if on_batch is not None:
            on_batch(batch.sparkSession.read.schema(schema).parquet(folder), batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            rows = logged_rows(batch.sparkSession, state_dir, schema, batch_id)
            newest = _newest(rows.repartition(tasks_for(rows), keys[0]), keys)
            newest.write.mode("overwrite").parquet(os.path.join(state_dir, "compact", f"upto={batch_id}"))

    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
              .foreachBatch(write))
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return None
    return writer.start()


def _read_folder(spark: SparkSession, folder: str, schema, *extra: str) -> DataFrame:
    """A folder of Parquet partitions with the columns of ``schema`` and ``extra`` (longs); no rows if it is absent."""
    full = T.StructType(list(schema.fields) + [T.StructField(name, T.LongType()) for name in extra])
    try:
        return spark.read.schema(full).parquet(folder)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], full)
        raise


def logged_rows(spark: SparkSession, state_dir: str, schema, batch_id: int | None = None) -> DataFrame:
    """Logged rows with their ``batch_id`` up to that batch (default: the last one), older ones in compact form.

    A compact table counts only from the next batch on: until then a stop may have cut its writing short.
    """
    log = _read_folder(spark, os.path.join(state_dir, "log"), schema, "batch_id")
    if batch_id is None:
        batch_id = log.agg(F.max("batch_id")).first()[0]
    compact = _read_folder(spark, os.path.join(state_dir, "compact"), schema, "batch_id", "upto")
    start = compact.where(F.col("upto") < F.lit(batch_id)).agg(F.max("upto")).first()[0]
    if start is None:
        return log.where(F.col("batch_id") <= F.lit(batch_id))
    return (log.where((F.col("batch_id") > start) & (F.col("batch_id") <= batch_id))
            .unionByName(compact.where(F.col("upto") == start).drop("upto")))


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of each key's last batch (NULL keys included)."""
    last = F.max("batch_id").over(Window.partitionBy(*keys))
    return rows.withColumn("_last", last).where(F.col("batch_id") == F.col("_last")).drop("_last")


def tasks_for(rows: DataFrame) -> int:
    """Into how many parts to deal ``rows``, so that a task's memory stays the same however many there are."""
    return 1 + rows.count() // TASK_ROWS


def newest_rows(spark: SparkSession, state_dir: str, keys: list[str], schema, batch_id: int | None = None,
                tasks: int | None = None) -> DataFrame:
    """The newest rows of every key as batch ``batch_id`` (default: the last one) left them, dealt by the first key."""
    rows = logged_rows(spark, state_dir, schema, batch_id)
    return _newest(rows.repartition(tasks or tasks_for(rows), keys[0]), keys).drop("batch_id")


def latest_per_key(spark: SparkSession, state_dir: str, keys: list[str], schema) -> DataFrame:
    """The newest logged rows of every key."""
    return newest_rows(spark, state_dir, keys, schema)


# ---- overdue summary ------------------------------------------------------

def overdue_summary_stream(spark: SparkSession, ledger_path: str, state_dir: str, as_of,
                           rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the ledger stream, keep per-term partials, return arrears per loan.

    Terms are the state's keys: a waiver arriving later flips its term's
    ``waived`` flag, and the term drops out of the loan's arrears.  Runs what
    the source holds and stops; ``start_overdue_summary`` keeps running.
    """
    start_overdue_summary(spark, ledger_path, state_dir, as_of, rules, max_files_per_trigger)
    return overdue_summary_state(spark, state_dir, as_of, rules)


def start_overdue_summary(spark: SparkSession, ledger_path: str, state_dir: str, as_of,
                          rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Start the overdue rollup; with ``available_now`` False it keeps running
    and the StreamingQuery is returned (read results with
    ``overdue_summary_state`` and ``emitted_changes``)."""
    stream = read_stream(spark, ledger_path, schemas.SCHEDULE, max_files_per_trigger)
    term_schema = _term_schema(spark, as_of, rules)

    keys = ["applyid", "seqno"]

    def emit(terms: DataFrame, batch_id: int) -> None:
        # Arrears of the loans whose terms changed, as they were and as they are now.
        touched = terms.select(F.col("applyid").alias("_id")).distinct()
        rows = logged_rows(spark, state_dir, term_schema, batch_id).join(touched, F.col("applyid").eqNullSafe(F.col("_id")), "left_semi")
        now, before = (ledger.overdue_summary_from_terms(_newest(part, keys), as_of, rules)
                       for part in (rows, rows.where(F.col("batch_id") < F.lit(batch_id))))
        # A loan that left arrears is emitted with dueterms 0, so readers of the changes can drop it.
        ids = now.select(F.col("applyid").alias("_id"))
        gone = before.join(ids, F.col("applyid").eqNullSafe(F.col("_id")), "left_anti") \
            .select("applyid", F.lit(0).cast("bigint").alias("dueterms"))
        write_emitted(now.exceptAll(before).unionByName(gone, allowMissingColumns=True), state_dir, batch_id)

    return run_to_log(ledger.term_facts(stream, as_of, rules), state_dir, keys, term_schema, on_batch=emit,
                      available_now=available_now)


def write_emitted(rows: DataFrame, state_dir: str, batch_id: int) -> None:
    """The rows a micro-batch emitted, replaced as a whole if the batch is replayed."""
    rows.write.mode("overwrite").parquet(os.path.join(state_dir, "emitted", f"batch_id={batch_id}"))


def emitted_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """The result rows each micro-batch emitted (the keys it changed, in
    finished form), with its ``batch_id``."""
    return spark.read.parquet(os.path.join(state_dir, "emitted"))


def _term_schema(spark, as_of, rules):
    return ledger.term_facts(spark.createDataFrame([], schemas.SCHEDULE), as_of, rules).schema


def overdue_summary_state(spark: SparkSession, state_dir: str, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    terms = latest_per_key(spark, state_dir, ["applyid", "seqno"], _term_schema(spark, as_of, rules))
    return ledger.overdue_summary_from_terms(terms, as_of, rules)


# ---- in-house balances ----------------------------------------------------

def loan_balances_stream(spark: SparkSession, ledger_path: str, state_dir: str, eligible: DataFrame, as_of,
                         rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the ledger stream, keep per-loan balance partials, and return
    the balances of the (static) eligible loans, zeros for loans without
    charges."""
    start_loan_balances(spark, ledger_path, state_dir, eligible, as_of, rules, max_files_per_trigger)
    return loan_balances_state(spark, state_dir, eligible, as_of, rules)


def start_loan_balances(spark: SparkSession, ledger_path: str, state_dir: str, eligible: DataFrame, as_of,
                        rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start the per-loan balance rollup (see ``start_overdue_summary``).
    Each batch emits the finished balances of the eligible loans it touched."""
    stream = read_stream(spark, ledger_path, schemas.SCHEDULE, max_files_per_trigger)
    balances = in_house.ledger_balances(stream, as_of, rules)

    def emit(batch: DataFrame, batch_id: int) -> None:
        touched = eligible.join(batch.select("applyid"), "applyid", "left_semi")
        write_emitted(in_house.balances_for_loans(touched, batch), state_dir, batch_id)

    return run_to_log(balances, state_dir, ["applyid"], balances.schema, on_batch=emit,
                      available_now=available_now)


def loan_balances_state(spark: SparkSession, state_dir: str, eligible: DataFrame, as_of,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    schema = in_house.ledger_balances(spark.createDataFrame([], schemas.SCHEDULE), as_of, rules).schema
    per_loan = latest_per_key(spark, state_dir, ["applyid"], schema)
    return in_house.balances_for_loans(eligible, per_loan)


# ---- partner rollup -------------------------------------------------------

def partner_term_rollup_stream(spark: SparkSession, terms_path: str, state_dir: str, as_of,
                               rules: Rules = DEFAULT_RULES,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the partner plan stream and return the rollup per loan and code."""
    start_partner_term_rollup(spark, terms_path, state_dir, as_of, rules, max_files_per_trigger)
    return partner_term_rollup_state(spark, state_dir, as_of, rules)


def start_partner_term_rollup(spark: SparkSession, terms_path: str, state_dir: str, as_of,
                              rules: Rules = DEFAULT_RULES, max_files_per_trigger: int | None = None,
                              available_now: bool = True):
    """Start the partner rollup (see ``start_overdue_summary``)."""
    stream = read_stream(spark, terms_path, schemas.PARTNER_TERMS, max_files_per_trigger)
    rollup = partner.partner_term_aggregates(stream, as_of, rules)

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_emitted(partner.finish_partner_rollup(batch, as_of), state_dir, batch_id)

    return run_to_log(rollup, state_dir, ["applyid", "applycd"], rollup.schema, on_batch=emit,
                      available_now=available_now)


def partner_term_rollup_state(spark: SparkSession, state_dir: str, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    schema = partner.partner_term_aggregates(spark.createDataFrame([], schemas.PARTNER_TERMS), as_of, rules).schema
    agg = latest_per_key(spark, state_dir, ["applyid", "applycd"], schema)
    return partner.finish_partner_rollup(agg, as_of)


# ---- latest snapshot row per loan ----------------------------------------

def latest_loan_state_stream(spark: SparkSession, applications_path: str, state_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume snapshot rows as a stream; return, per loan, the distinct rows
    of its greatest snapshot day."""
    start_latest_loan_state(spark, applications_path, state_dir, max_files_per_trigger)
    return latest_loan_state(spark, state_dir)


def start_latest_loan_state(spark: SparkSession, applications_path: str, state_dir: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start keeping each loan's newest rows (see ``start_overdue_summary``).

    Only loans whose newest rows changed are logged and emitted: an older day
    or a repeated row arriving late changes nothing."""
    stream = read_stream(spark, applications_path, schemas.APPLICATIONS, max_files_per_trigger)
    columns = schemas.APPLICATIONS.fieldNames()

    def changed(batch: DataFrame, batch_id: int) -> DataFrame:
        touched = batch.select(F.col("applyid").alias("_id")).distinct()
        known = _newest(logged_rows(spark, state_dir, schemas.APPLICATIONS, batch_id - 1)
                        .join(touched, F.col("applyid").eqNullSafe(F.col("_id")), "left_semi"), ["applyid"])
        rows = (known.select(*columns, F.lit(False).alias("new")).unionByName(batch.select(*columns, F.lit(True).alias("new")))
                .groupBy(*columns).agg(F.min("new").alias("new")))
        loan = Window.partitionBy("applyid")
        return (rows.withColumn("_day", F.max("dt").over(loan)).where(F.col("dt") == F.col("_day"))
                .withColumn("_changed", F.max("new").over(loan)).where("_changed").select(*columns))

    return run_to_log(stream, state_dir, ["applyid"], schemas.APPLICATIONS, output_mode="append", to_log=changed,
                      on_batch=lambda rows, batch_id: write_emitted(rows, state_dir, batch_id), available_now=available_now)


def latest_loan_state(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest_per_key(spark, state_dir, ["applyid"], schemas.APPLICATIONS)


def eligible_loans(applications: DataFrame, exclusions, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return loans.eligible_in_house_loans(applications, exclusions, as_of, rules)


__all__ = [
    "read_stream", "run_to_log", "latest_per_key",
    "start_overdue_summary", "start_loan_balances", "start_partner_term_rollup", "start_latest_loan_state",
    "overdue_summary_stream", "overdue_summary_state", "emitted_changes",
    "loan_balances_stream", "loan_balances_state",
    "partner_term_rollup_stream", "partner_term_rollup_state",
    "latest_loan_state_stream", "latest_loan_state", "eligible_loans",
]
