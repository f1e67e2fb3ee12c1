"""The many-date report equals the single-date report for each date."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loanbook.operators import history, report
from loanbook.operators.quality import snapshot_days
from loanbook.sources.tables import LoanTables
from tests import golden as G


def per_day(tables, days):
    out = None
    for d in days:
        r = report.delinquency_report(tables, d).select(F.lit(d).alias("as_of"), "*")
        out = r if out is None else out.unionByName(r)
    return out


def bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_golden_book_over_days(spark):
    t = G.tables(spark)
    days = [dt.date(2020, 3, 14), G.AS_OF, dt.date(2020, 3, 16), dt.date(2020, 2, 11), dt.date(2020, 1, 1)]
    assert bag(history.delinquency_report_over_days(t, days)) == bag(per_day(t, sorted(days)))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_tables_over_days(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} not present")
    t = LoanTables.read(spark, path)
    days = snapshot_days(t.applications) + [dt.date(2020, 3, 12), dt.date(2019, 6, 30)]
    assert bag(history.delinquency_report_over_days(t, days)) == bag(per_day(t, sorted(days)))


def test_one_date_equals_single_date_report(spark):
    t = G.tables(spark)
    one = history.delinquency_report_over_days(t, [G.AS_OF]).drop("as_of")
    assert bag(one) == bag(report.delinquency_report(t, G.AS_OF))


def test_a_thousand_dates(spark):
    t = G.tables(spark)
    days = [G.AS_OF - dt.timedelta(days=i) for i in range(1000)]
    sampled = [days[0], days[1], days[33], days[400]]
    many = history.delinquency_report_over_days(t, days).where(F.col("as_of").isin(sampled))
    assert bag(many) == bag(per_day(t, sorted(sampled)))


def test_larger_books_are_dealt_to_more_tasks(spark, monkeypatch):
    t, days = G.tables(spark), [dt.date(2020, 3, 14), G.AS_OF]
    whole = bag(history.delinquency_report_over_days(t, days))
    monkeypatch.setattr(history, "EXPANDED_ROWS", 4)
    assert history.in_house_facts_over_days(t.schedule, days).rdd.getNumPartitions() > t.schedule.count() * 2 // 4
    assert bag(history.delinquency_report_over_days(t, days)) == whole


def test_charges_are_dealt_before_any_task_groups_them(spark, capsys):
    history.in_house_facts_over_days(G.tables(spark).schedule, [dt.date(2020, 3, 14), G.AS_OF]).explain()
    plan = capsys.readouterr().out  # the first step stands last
    assert "HashAggregate" in plan
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")
