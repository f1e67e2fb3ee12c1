"""Streams fed in shuffled batches, stopped and restarted, end equal to the batch operators."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from loanbook import schemas
from loanbook.operators import in_house, ledger, loans, partner
from loanbook.sources.tables import LoanTables
from loanbook.streaming import rollups
from loanbook.functions.dates import as_date
from loanbook.plans import jobs
from tests import golden as G

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

AS_OF = as_date("2020-03-15")


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in a random row order, each in its own folder."""
    shuffled = df.withColumn("_part", (F.rand(7) * parts).cast("int"))
    out = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def feed(src_folders, stream_dir, upto):
    """Move the first ``upto`` batches' files into the watched folder (by hard link)."""
    os.makedirs(stream_dir, exist_ok=True)
    for i, folder in enumerate(src_folders[:upto]):
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                target = os.path.join(stream_dir, f"b{i}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(folder, f), target)


def bag(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "sf0.001")
    return LoanTables.read(spark, folder)


def run_in_two_legs(spark, df, scratch, run):
    parts = split_into_files(df, os.path.join(scratch, "parts"), 4)
    watched = os.path.join(scratch, "watched")
    state = os.path.join(scratch, "state")
    feed(parts, watched, 2)
    run(watched, state)
    # A restart over the same checkpoint after more files arrived.
    feed(parts, watched, 4)
    return run(watched, state)


def test_overdue_summary_stream_equals_batch(spark, tables, scratch_dir):
    # Duplicate a slice so repeated rows arrive twice.
    ledger_rows = tables.schedule.unionAll(tables.schedule.limit(50))
    got = run_in_two_legs(spark, ledger_rows, scratch_dir, lambda w, s: rollups.overdue_summary_stream(
        spark, w, s, AS_OF, max_files_per_trigger=1))
    assert bag(got) == bag(ledger.overdue_summary(ledger_rows, AS_OF))


def test_loan_balances_stream_equals_batch(spark, tables, scratch_dir):
    eligible = loans.eligible_in_house_loans(tables.applications, tables.exclusions, AS_OF)
    got = run_in_two_legs(spark, tables.schedule, scratch_dir, lambda w, s: rollups.loan_balances_stream(
        spark, w, s, eligible, AS_OF, max_files_per_trigger=1))
    assert bag(got) == bag(in_house.loan_balances(eligible, tables.schedule, AS_OF))


def test_partner_term_rollup_stream_equals_batch(spark, tables, scratch_dir):
    got = run_in_two_legs(spark, tables.partner_terms, scratch_dir, lambda w, s: rollups.partner_term_rollup_stream(
        spark, w, s, AS_OF, max_files_per_trigger=1))
    assert bag(got) == bag(partner.partner_term_rollup(tables.partner_terms, AS_OF))


def test_latest_loan_state_stream_keeps_newest_day(spark, tables, scratch_dir):
    got = run_in_two_legs(spark, tables.applications, scratch_dir, lambda w, s: rollups.latest_loan_state_stream(
        spark, w, s, max_files_per_trigger=1))
    apps = tables.applications.distinct()
    newest = apps.groupBy(F.col("applyid").alias("k")).agg(F.max("dt").alias("m"))
    exp = apps.join(newest, apps["applyid"].eqNullSafe(newest["k"])).where(F.col("dt") == F.col("m")).select(
        *apps.columns)
    assert bag(got) == bag(exp)


def test_rerun_without_new_files_changes_nothing(spark, tables, scratch_dir):
    parts = split_into_files(tables.schedule, os.path.join(scratch_dir, "parts"), 2)
    watched, state = os.path.join(scratch_dir, "watched"), os.path.join(scratch_dir, "state")
    feed(parts, watched, 2)
    first = bag(rollups.overdue_summary_stream(spark, watched, state, AS_OF))
    again = bag(rollups.overdue_summary_stream(spark, watched, state, AS_OF))
    assert first == again == bag(ledger.overdue_summary(tables.schedule, AS_OF))


def test_overdue_stream_emits_updated_loans_per_batch(spark, tables, scratch_dir):
    parts = split_into_files(tables.schedule, os.path.join(scratch_dir, "parts"), 3)
    watched, state = os.path.join(scratch_dir, "watched"), os.path.join(scratch_dir, "state")
    feed(parts, watched, 3)
    final = rollups.overdue_summary_stream(spark, watched, state, AS_OF, max_files_per_trigger=1)
    emitted = rollups.emitted_changes(spark, state)
    assert emitted.select("batch_id").distinct().count() == 3
    # The last emitted row of every loan agrees with the final state.
    last = emitted.groupBy("applyid").agg(F.max_by(F.struct("dueterms", "dueseqno"), "batch_id").alias("v"))
    got = {r["applyid"]: (r["v"]["dueterms"], r["v"]["dueseqno"]) for r in last.collect() if r["v"]["dueterms"]}
    exp = {r["applyid"]: (r["dueterms"], r["dueseqno"]) for r in final.collect()}
    assert got == exp


def test_waiver_in_a_later_batch_removes_the_term(spark, scratch_dir):
    # Made-up charges: an overdue principal charge, then its term's waived penalty.
    from loanbook import schemas
    from tests import golden as G
    first = [(5, None, 1, 12, G.m(100), 1, G.ts("2020-02-01"), None, "202002")]
    later = [(5, None, 1, 16, G.m(3), 6, G.ts("2020-02-05"), None, "202002")]
    watched, state = os.path.join(scratch_dir, "watched"), os.path.join(scratch_dir, "state")
    spark.createDataFrame(first, schemas.SCHEDULE).coalesce(1).write.parquet(os.path.join(watched, "b0"))
    got = rollups.overdue_summary_stream(spark, os.path.join(watched, "*"), state, AS_OF)
    assert [(r["applyid"], r["dueterms"]) for r in got.collect()] == [(5, 1)]
    spark.createDataFrame(later, schemas.SCHEDULE).coalesce(1).write.parquet(os.path.join(watched, "b1"))
    got = rollups.overdue_summary_stream(spark, os.path.join(watched, "*"), state, AS_OF)
    assert got.count() == 0
    emitted = rollups.emitted_changes(spark, state).orderBy("batch_id").collect()
    assert [(r["applyid"], r["dueterms"]) for r in emitted] == [(5, 1), (5, 0)]


def test_continuous_query_picks_up_files_as_they_arrive(spark, tables, scratch_dir):
    parts = split_into_files(tables.schedule, os.path.join(scratch_dir, "parts"), 3)
    watched, state = os.path.join(scratch_dir, "watched"), os.path.join(scratch_dir, "state")
    feed(parts, watched, 1)
    q = rollups.start_overdue_summary(spark, watched, state, AS_OF, available_now=False)
    try:
        q.processAllAvailable()
        feed(parts, watched, 3)
        q.processAllAvailable()
    finally:
        q.stop()
    assert bag(rollups.overdue_summary_state(spark, state, AS_OF)) == bag(ledger.overdue_summary(tables.schedule, AS_OF))


def test_every_stream_emits_finished_rows_per_batch(spark, tables, scratch_dir):
    eligible = loans.eligible_in_house_loans(tables.applications, tables.exclusions, AS_OF)
    runs = {
        "balances": (tables.schedule, lambda w, s: rollups.loan_balances_stream(
            spark, w, s, eligible, AS_OF, max_files_per_trigger=1), ["applyid", "applycd"]),
        "partner": (tables.partner_terms, lambda w, s: rollups.partner_term_rollup_stream(
            spark, w, s, AS_OF, max_files_per_trigger=1), ["applyid", "applycd"]),
    }
    for name, (df, run, keys) in runs.items():
        base = os.path.join(scratch_dir, name)
        parts = split_into_files(df, os.path.join(base, "parts"), 2)
        watched, state = os.path.join(base, "watched"), os.path.join(base, "state")
        feed(parts, watched, 2)
        final = run(watched, state)
        emitted = rollups.emitted_changes(spark, state)
        assert emitted.select("batch_id").distinct().count() == 2
        # The last emitted row of each key equals the final state.
        cols = [c for c in final.columns]
        last = (emitted.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in cols if c not in keys]), "batch_id")
                                           .alias("v"))
                .select(*keys, *[F.col("v")[c].alias(c) for c in cols if c not in keys]))
        seen = last.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = None
        for k in keys:
            c = final[k].eqNullSafe(seen[f"_{k}"])
            same = c if same is None else same & c
        touched = final.join(seen, same, "left_semi")
        assert bag(last.select(*cols)) == bag(touched.select(*cols)), name
        # Keys no batch touched are eligible loans without charges, shown with zero sums.
        untouched = final.join(seen, same, "left_anti").collect()
        assert all(r["remainseed"] == 0 and r["recentdeducttime"] is None for r in untouched), name


def charge(loan, term, paytype, due, flag=1, paid=None):
    """A made-up ledger row of 10.00, billed in its due month."""
    return (loan, None, term, paytype, G.m(10), flag, G.ts(due), G.ts(paid), due[:4] + due[5:7])


def run_batches(spark, scratch, schema, batches, run):
    """Feed each batch as one file, in order, and return what each emitted."""
    watched, state = os.path.join(scratch, "watched"), os.path.join(scratch, "state")
    for i, rows in enumerate(batches):
        part = os.path.join(scratch, f"made{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
        os.makedirs(watched, exist_ok=True)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(watched, f"b{i}-{f}"))
        result = run(watched, state)
    changes = rollups.emitted_changes(spark, state).collect()
    return result, [[r for r in changes if r["batch_id"] == i] for i in range(len(batches))]


def test_overdue_stream_emits_only_changed_loans(spark, scratch_dir):
    batches = [[charge(1, 1, 12, "2020-01-10"), charge(2, 1, 12, "2020-01-10", paid="2020-01-09")],
               [charge(2, 2, 12, "2020-02-10", paid="2020-02-10"), charge(1, 1, 12, "2020-06-10")],
               [charge(1, 1, 16, "2020-01-20", flag=6)]]
    result, emitted = run_batches(spark, scratch_dir, schemas.SCHEDULE, batches,
                                  lambda w, s: rollups.overdue_summary_stream(spark, w, s, AS_OF))
    assert [[(r["applyid"], r["dueterms"]) for r in rows] for rows in emitted] == [[(1, 1)], [], [(1, 0)]]
    assert result.count() == 0


def test_latest_loan_state_ignores_late_older_days(spark, scratch_dir):
    row = lambda day, code="A": (1, code, 4, None, day)
    batches = [[row("2020-03-15")], [row("2020-03-10"), row("2020-03-15")], [row("2020-03-15", "B")]]
    result, emitted = run_batches(spark, scratch_dir, schemas.APPLICATIONS, batches,
                                  lambda w, s: rollups.latest_loan_state_stream(spark, w, s))
    assert [sorted((r["dt"], r["applycd"]) for r in rows) for rows in emitted] == [
        [("2020-03-15", "A")], [], [("2020-03-15", "A"), ("2020-03-15", "B")]]
    assert result.count() == 2


def test_compact_tables_hold_the_same_state(spark, tables, scratch_dir, monkeypatch):
    monkeypatch.setattr(rollups, "COMPACT_EVERY", 2)
    got = run_in_two_legs(spark, tables.schedule, scratch_dir, lambda w, s: rollups.overdue_summary_stream(
        spark, w, s, AS_OF, max_files_per_trigger=1))
    assert len(os.listdir(os.path.join(scratch_dir, "state", "compact"))) == 2
    assert bag(got) == bag(ledger.overdue_summary(tables.schedule, AS_OF))


RESUMED = """
import sys
from pyspark.sql import SparkSession
from loanbook.plans import jobs
source, state, out = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
jobs.overdue_summary_stream(spark, source, "2020-03-15", state_dir=state).write.parquet(out)
"""


def test_a_new_session_goes_on_where_the_last_one_stopped(spark, tables, scratch_dir):
    parts = split_into_files(tables.schedule, os.path.join(scratch_dir, "parts"), 2)
    watched = os.path.join(scratch_dir, "source", "repay_schedule.parquet")
    for leg, part in enumerate(parts):
        feed([part], watched + f"-{leg}", 1)
        # The first half is gone when the second session starts, so it cannot be read again.
        if leg:
            os.rename(watched, watched + "-done")
        os.rename(watched + f"-{leg}", watched)
        for name in os.listdir(watched):
            os.rename(os.path.join(watched, name), os.path.join(watched, f"leg{leg}-{name}"))
        subprocess.run([sys.executable, "-c", RESUMED, os.path.dirname(watched), os.path.join(scratch_dir, "state"),
                        os.path.join(scratch_dir, f"out{leg}")], check=True, cwd=ROOT)
    got = spark.read.parquet(os.path.join(scratch_dir, "out1"))
    assert bag(got) == bag(ledger.overdue_summary(tables.schedule, AS_OF))


def test_streams_read_catalog_tables(spark, tables, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS streamed")
    tables.applications.write.mode("overwrite").saveAsTable("streamed.loan_applications")
    got = jobs.latest_loan_state_stream(spark, "catalog:streamed", state_dir=scratch_dir)
    assert got.select("applyid").distinct().count() == tables.applications.select("applyid").distinct().count()
