"""Shape of the physical plans: scans, pushed filters, no Python in the hot path."""

import contextlib
import io
import os

from loanbook.operators import in_house, report
from loanbook.sources.tables import LoanTables


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scans_of(text, table):
    return sum(1 for line in text.splitlines()
               if line.startswith("Location:") and f"{table}.parquet" in line)


def test_one_pass_in_house_plan_reads_the_ledger_once(spark, data_dir):
    t = LoanTables.read(spark, os.path.join(data_dir, "sf0.001"))
    fused = plan(in_house.in_house_positions(t.applications, t.schedule, [], "2020-03-15"))
    staged = plan(in_house.in_house_positions_staged(t.applications, t.schedule, [], "2020-03-15"))
    assert scans_of(fused, "repay_schedule") == 1
    assert scans_of(staged, "repay_schedule") > 1


def test_report_pushes_snapshot_filters_and_uses_no_python(spark, data_dir):
    t = LoanTables.read(spark, os.path.join(data_dir, "sf0.001"))
    text = plan(report.delinquency_report(t, "2020-03-15"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(dt,2020-03-15)" in line and "IsNull(closedate)" in line for line in pushed)
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert scans_of(text, "repay_schedule") == 1
    assert scans_of(text, "partner_terms") == 1


def test_ledger_scan_reads_only_needed_columns(spark, data_dir):
    t = LoanTables.read(spark, os.path.join(data_dir, "sf0.001"))
    text = plan(report.delinquency_report(t, "2020-03-15"))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "seqno" in line]
    assert schemas and all("applycd" not in line for line in schemas)


def test_snapshot_read_prunes_dt_partitions(spark, data_dir, scratch_dir):
    from loanbook.sources.tables import read_applications
    src = LoanTables.read(spark, os.path.join(data_dir, "sf0.001")).applications
    src.write.partitionBy("dt").parquet(os.path.join(scratch_dir, "loan_applications.parquet"))
    df = read_applications(spark, scratch_dir, "2020-03-15")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(dt" in text and "(dt#" in text
    assert "2020-03-15" in [line for line in text.splitlines() if line.startswith("PartitionFilters")][0]
    assert df.count() == src.where("dt = '2020-03-15'").count()


def test_loan_charges_are_not_sorted_by_loan(spark, data_dir):
    t = LoanTables.read(spark, os.path.join(data_dir, "sf0.001"))
    loans = t.applications.select("applyid", "applycd").distinct()
    assert "ShuffledHashJoin Inner" in plan(in_house.loan_charges(loans, t.schedule))
