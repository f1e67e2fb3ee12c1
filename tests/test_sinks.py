"""Publishing, the daily refresh, the dated folder and the history."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loanbook import schemas
from loanbook.operators import report
from loanbook.plans import daily
from loanbook.sources import sinks
from loanbook.sources.tables import LoanTables, MissingColumnsError, read_table
from tests import golden as G


def bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_publish_twice_keeps_only_second_result_and_table_definition(spark):
    t = G.tables(spark)
    name = "publish_twice_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    # An existing table with its own column order and types.
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in reversed(schemas.REPORT.fields))
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet")
    first = report.delinquency_report(t, G.AS_OF)
    sinks.publish_table(first, name)
    second = report.delinquency_report(t, dt.date(2020, 3, 16))
    sinks.publish_table(second, name)
    assert spark.table(name).columns == [f.name for f in reversed(schemas.REPORT.fields)]
    assert bag(daily.published_rows(spark, name)) == bag(second)


def test_refresh_refuses_on_violations_and_leaves_target(spark):
    name = "refresh_refuse_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    t = G.tables(spark)
    daily.refresh_report(spark, t, G.AS_OF, name)
    before = bag(daily.published_rows(spark, name))
    assert len(before) == 6
    # Loan 1 in both books breaks the table's key: the refresh must refuse.
    t2 = G.tables(spark, partner_terms=G.PARTNER_TERMS + [(1, "A1", 1, "ovd", "2020-02-15", 0, 0, 5, 1, 0, 0)],
                  partner_summary=G.PARTNER_SUMMARY + [(1, 5, 1, 0, 0)])
    out = daily.refresh_report(spark, t2, G.AS_OF, name)
    assert not out.published and out.reason == "violations"
    assert bag(daily.published_rows(spark, name)) == before
    out = daily.refresh_report(spark, t2, G.AS_OF, name, allow_violations=True)
    assert out.published and out.rows == 7


def test_refresh_refuses_missing_snapshot_unless_allowed(spark):
    name = "refresh_missing_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    t = G.tables(spark)
    out = daily.refresh_report(spark, t, dt.date(2020, 3, 16), name)
    assert not out.published and out.reason == "missing_snapshot"
    assert not spark.catalog.tableExists(name)
    out = daily.refresh_report(spark, t, dt.date(2020, 3, 16), name, allow_missing_snapshot=True)
    assert out.published and out.rows == 2


def test_rerun_after_partial_write_ends_as_one_clean_run(spark):
    name = "refresh_restart_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    t = G.tables(spark)
    full = report.delinquency_report(t, G.AS_OF)
    sinks.publish_table(full.where(F.col("applyid") < 5), name)  # what a stopped write left behind
    daily.refresh_report(spark, t, G.AS_OF, name)
    assert bag(daily.published_rows(spark, name)) == bag(full)


def test_dated_folder_replaces_only_its_date(spark, scratch_dir):
    t = G.tables(spark)
    folder = os.path.join(scratch_dir, "export")
    daily.export_report_folder(t, G.AS_OF, folder)
    daily.export_report_folder(t, dt.date(2020, 3, 16), folder)
    daily.export_report_folder(t, G.AS_OF, folder)  # rerun: replaces, never doubles
    back = daily.read_history(spark, folder)
    counts = {r["as_of"]: r["count"] for r in back.groupBy("as_of").count().collect()}
    assert counts == {G.AS_OF: 6, dt.date(2020, 3, 16): 2}
    assert back.columns == [f.name for f in schemas.REPORT_HISTORY.fields]


def test_history_upsert_is_order_and_repeat_insensitive(spark, scratch_dir):
    t = G.tables(spark)
    a, b = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    daily.upsert_report_history(t, [G.AS_OF, dt.date(2020, 3, 16)], a)
    daily.upsert_report_history(t, [dt.date(2020, 3, 16), G.AS_OF, G.AS_OF], b)
    assert bag(daily.read_history(spark, a)) == bag(daily.read_history(spark, b))


def test_backfill_tags_each_day(spark):
    t = G.tables(spark)
    out = daily.backfill_report_history(t, [dt.date(2020, 3, 14), G.AS_OF])
    counts = {r["as_of"]: r["count"] for r in out.groupBy("as_of").count().collect()}
    # On 2020-03-14 only loan 8 is in the snapshot; both partner loans appear on both days.
    assert counts == {dt.date(2020, 3, 14): 3, G.AS_OF: 6}


def test_missing_required_column_fails_before_any_work(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    G.tables(spark).schedule.drop("repaymonth").write.parquet(os.path.join(folder, "repay_schedule.parquet"))
    with pytest.raises(MissingColumnsError):
        read_table(spark, folder, "repay_schedule")


def test_declared_types_are_applied(spark, data_dir):
    t = LoanTables.read(spark, os.path.join(data_dir, "sf0.001"))
    for df, schema in [(t.applications, schemas.APPLICATIONS), (t.schedule, schemas.SCHEDULE),
                       (t.partner_terms, schemas.PARTNER_TERMS), (t.partner_summary, schemas.PARTNER_SUMMARY)]:
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schema]


def test_catalog_source_reads_tables_by_name(spark):
    t = G.tables(spark)
    views = {"loan_applications": t.applications, "repay_schedule": t.schedule,
             "partner_terms": t.partner_terms, "partner_summary": t.partner_summary,
             "contract_exclusions": t.exclusions}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    from loanbook.plans import jobs
    got = jobs.delinquency_report(spark, "catalog:", as_of=G.AS_OF)
    assert bag(got) == bag(report.delinquency_report(t, G.AS_OF))
    for name in views:
        spark.catalog.dropTempView(name)


def test_a_date_whose_report_became_empty_is_emptied(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "history")
    d = dt.date(2020, 3, 16)  # no snapshot: only partner rows
    daily.upsert_report_history(G.tables(spark), [G.AS_OF, d], folder)
    assert daily.read_history(spark, folder).where(F.col("as_of") == d).count() == 2
    # Partner tables whose loans never meet: the report for d is now empty.
    no_partner = G.tables(spark, partner_terms=[(21, "P21", 1, "normal", "2020-04-15", 50, 5, 0, 0, 0, 0)],
                          partner_summary=[(24, 9, 9, 9, 9)])
    daily.upsert_report_history(no_partner, [d], folder)
    back = daily.read_history(spark, folder)
    assert back.where(F.col("as_of") == d).count() == 0
    assert back.where(F.col("as_of") == G.AS_OF).count() == 6
    daily.export_report_folder(no_partner, d, folder)
    assert daily.read_history(spark, folder).where(F.col("as_of") == d).count() == 0


@pytest.mark.parametrize("table", ["repay_schedule", "partner_terms"])
def test_quarantine_writes_clean_and_quarantined_tables(spark, data_dir, scratch_dir, table):
    from loanbook import schemas
    from loanbook.operators import quality
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "sf0.001")
    src = read_table(spark, folder, table)
    if table == "repay_schedule":
        checks, schema = quality.schedule_row_checks(), schemas.SCHEDULE
        clean_rows, bad_rows = quality.clean_schedule_rows(src), quality.quarantine_schedule_rows(src)
    else:
        checks, schema = quality.partner_term_checks(), schemas.PARTNER_TERMS
        clean_rows, bad_rows = quality.clean_partner_terms(src), quality.quarantine_partner_terms(src)
    out = os.path.join(scratch_dir, "q")
    daily.write_quarantine(src, checks, out)
    clean = daily.read_quarantine(spark, out, schema, "clean")
    quarantined = daily.read_quarantine(spark, out, schema, "quarantined")
    assert quarantined.count() > 0
    assert bag(clean) == bag(clean_rows)
    assert bag(quarantined) == bag(bad_rows)
    # Every input row lands on exactly one side, repeats included.
    failing = src.count() - clean_rows.count()
    cols = [f.name for f in schema.fields]
    assert quarantined.count() >= failing
    assert clean.count() + failing == src.count()
    assert clean.select(*cols).intersect(quarantined.select(*cols)).count() == 0


def test_jdbc_publish_truncates_instead_of_dropping(spark, monkeypatch):
    # No database is available to the tests: capture what the writer is asked to do.
    from pyspark.sql.readwriter import DataFrameWriter
    seen = {"options": {}}

    def option(self, key, value):
        seen["options"][key] = value
        return self

    def mode(self, m):
        seen["mode"] = m
        return self

    def jdbc(self, url, table, mode=None, properties=None):
        seen.update(url=url, table=table, properties=properties)

    monkeypatch.setattr(DataFrameWriter, "option", option)
    monkeypatch.setattr(DataFrameWriter, "mode", mode)
    monkeypatch.setattr(DataFrameWriter, "jdbc", jdbc)
    df = report.delinquency_report(G.tables(spark), G.AS_OF)
    # Made-up connection settings for the test.
    sinks.publish_jdbc(df, "jdbc:example://db/loans", "overdue_result", {"user": "u"}, num_partitions=4,
                       batch_size=500)
    assert seen["mode"] == "overwrite"
    assert seen["options"] == {"truncate": "true", "batchsize": "500", "numPartitions": "4"}
    assert (seen["url"], seen["table"], seen["properties"]) == ("jdbc:example://db/loans", "overdue_result",
                                                                {"user": "u"})
