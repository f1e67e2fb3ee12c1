"""Table-level entry points: each job reads the loan tables from ``source``
(a folder of ``<table>.parquet`` or ``catalog:<database>``) and returns a
DataFrame.

Business dates default to the data: D is the latest snapshot day in
``loan_applications``, and a second date (D1 of a comparison) is the snapshot
day before it.  Pass explicit dates for any other day.
"""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.dates import as_date
from loanbook.operators import (arrears, forecast, history, in_house, lateness, ledger, loans, partner, portfolio, propensity, quality,
                                rates, report)
from loanbook.plans import daily, state_history
from loanbook.sources import sinks
from loanbook.sources.tables import LoanTables, read_table, table_path
from loanbook.sources.tables import read_applications as read_snapshot
from loanbook.streaming import alerts, rollups


def _tables(spark: SparkSession, source: str) -> LoanTables:
    return LoanTables.read(spark, source)


def latest_snapshot_day(spark: SparkSession, source: str):
    """The latest ``dt`` of the application snapshots (one small aggregate)."""
    return _latest_day(read_table(spark, source, "loan_applications"))


def _latest_day(applications: DataFrame):
    v = applications.agg(F.max("dt")).first()[0]
    if v is None:
        raise ValueError("loan_applications holds no snapshot")
    return as_date(v)


def _day(spark, source, as_of, tables: LoanTables | None = None):
    """D: the given date, or the latest snapshot day (from ``tables`` when the
    caller has already read them)."""
    if as_of is not None:
        return as_date(as_of)
    if tables is not None:
        return _latest_day(tables.applications)
    return latest_snapshot_day(spark, source)


def _two_reports(t: LoanTables, a, b):
    """Reports of D1 and D2 from one pass over the inputs: both are filters of
    the same two-date plan, whose shuffles Spark computes once and reuses."""
    both = history.delinquency_report_over_days(t, [a, b])
    return (both.where(F.col("as_of") == F.lit(a)).drop("as_of"),
            both.where(F.col("as_of") == F.lit(b)).drop("as_of"))


def _two_days(spark, source, d1, d2):
    if d1 is not None and d2 is not None:
        return as_date(d1), as_date(d2)
    days = quality.snapshot_days(read_table(spark, source, "loan_applications"))
    if len(days) < 2:
        raise ValueError("two snapshot days are needed")
    return (as_date(d1) if d1 is not None else days[-2]), (as_date(d2) if d2 is not None else days[-1])


def _named(spark: SparkSession, source: str, name: str) -> str:
    """A per-source folder under the warehouse, so two datasets never share one."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    return sinks.warehouse_path(spark, f"{name}_{tag}")


# ---- sources -------------------------------------------------------------

def read_applications(spark, source, as_of=None) -> DataFrame:
    """Application snapshot of D with declared types."""
    return read_snapshot(spark, source, _day(spark, source, as_of))


def read_schedule(spark, source) -> DataFrame:
    """The whole charge ledger with declared types."""
    return read_table(spark, source, "repay_schedule")


def read_partner_summary(spark, source) -> DataFrame:
    return read_table(spark, source, "partner_summary")


def read_partner_terms(spark, source) -> DataFrame:
    return read_table(spark, source, "partner_terms")


# ---- snapshot and ledger operators --------------------------------------

def open_loans(spark, source, as_of=None) -> DataFrame:
    t = _tables(spark, source)
    return loans.open_loans(t.applications, _day(spark, source, as_of, t))


def eligible_in_house_loans(spark, source, as_of=None) -> DataFrame:
    t = _tables(spark, source)
    return loans.eligible_in_house_loans(t.applications, t.exclusions, _day(spark, source, as_of, t))


def normalize_schedule(spark, source) -> DataFrame:
    return ledger.normalize_schedule(read_schedule(spark, source))


def matured_charges(spark, source, as_of=None) -> DataFrame:
    return ledger.matured_charges(read_schedule(spark, source), _day(spark, source, as_of))


def past_due_charges(spark, source, as_of=None) -> DataFrame:
    return ledger.past_due_charges(read_schedule(spark, source), _day(spark, source, as_of))


def waived_terms(spark, source) -> DataFrame:
    return ledger.waived_terms(read_schedule(spark, source))


def paid_instalments(spark, source) -> DataFrame:
    return ledger.paid_instalments(read_schedule(spark, source))


def overdue_charges_not_waived(spark, source, as_of=None) -> DataFrame:
    return ledger.overdue_charges_not_waived(read_schedule(spark, source), _day(spark, source, as_of))


def overdue_summary(spark, source, as_of=None) -> DataFrame:
    return ledger.overdue_summary(read_schedule(spark, source), _day(spark, source, as_of))


def first_overdue_term(spark, source, as_of=None) -> DataFrame:
    return ledger.first_overdue_term(read_schedule(spark, source), _day(spark, source, as_of))


def term_ageing(spark, source, as_of=None) -> DataFrame:
    return ledger.term_ageing(read_schedule(spark, source), _day(spark, source, as_of))


def paid_term_count(spark, source) -> DataFrame:
    return ledger.paid_term_count(read_schedule(spark, source))


def term_status_at_date(spark, source, as_of=None) -> DataFrame:
    return ledger.term_status_at_date(read_schedule(spark, source), _day(spark, source, as_of))


def card_batch_loans(spark, source, as_of=None) -> DataFrame:
    return ledger.card_batch_loans(read_schedule(spark, source), _day(spark, source, as_of))


def penalty_breakdown(spark, source, as_of=None) -> DataFrame:
    return ledger.penalty_breakdown(read_schedule(spark, source), _day(spark, source, as_of))


def monthly_collections(spark, source) -> DataFrame:
    return ledger.monthly_collections(read_schedule(spark, source))


def monthly_billing(spark, source) -> DataFrame:
    return ledger.monthly_billing(read_schedule(spark, source))


def payments_after_as_of(spark, source, as_of=None) -> DataFrame:
    return ledger.payments_after_as_of(read_schedule(spark, source), _day(spark, source, as_of))


# ---- in-house book ------------------------------------------------------

def loan_charges(spark, source, as_of=None) -> DataFrame:
    t = _tables(spark, source)
    d = _day(spark, source, as_of, t)
    # Distinct by both columns, so that the join by loan shuffles anew and can split a large loan.
    eligible = loans.eligible_snapshot_rows(t.applications, t.exclusions, d).select("applyid", "applycd").distinct()
    return in_house.loan_charges(eligible, t.schedule)


def loan_matured_charges(spark, source, as_of=None) -> DataFrame:
    t = _tables(spark, source)
    return in_house.loan_matured_charges(t.applications, t.schedule, _day(spark, source, as_of, t))


def loan_balances(spark, source, as_of=None) -> DataFrame:
    t = _tables(spark, source)
    d = _day(spark, source, as_of, t)
    return in_house.loan_balances(loans.eligible_in_house_loans(t.applications, t.exclusions, d), t.schedule, d)


def loan_receivables(spark, source, as_of=None) -> DataFrame:
    t = _tables(spark, source)
    return in_house.loan_receivables(t.applications, t.schedule, _day(spark, source, as_of, t))


def in_house_positions(spark, source, as_of=None) -> DataFrame:
    t = _tables(spark, source)
    return report.conform_result(
        in_house.in_house_positions(t.applications, t.schedule, t.exclusions, _day(spark, source, as_of, t)))


# ---- partner book -------------------------------------------------------

def partner_arrears(spark, source) -> DataFrame:
    return partner.partner_arrears(read_partner_summary(spark, source))


def partner_term_rollup(spark, source, as_of=None) -> DataFrame:
    return partner.partner_term_rollup(read_partner_terms(spark, source), _day(spark, source, as_of))


def partner_positions(spark, source, as_of=None) -> DataFrame:
    t = _tables(spark, source)
    return report.conform_result(partner.partner_positions(
        t.partner_terms, t.partner_summary, t.exclusions, _day(spark, source, as_of, t)))


def partner_summary_reconciliation(spark, source) -> DataFrame:
    return partner.partner_summary_reconciliation(read_partner_summary(spark, source),
                                                  read_partner_terms(spark, source))


def partner_join_orphans(spark, source) -> DataFrame:
    return partner.partner_join_orphans(read_partner_terms(spark, source), read_partner_summary(spark, source))


# ---- the report and its views --------------------------------------------

def delinquency_report(spark, source, as_of=None) -> DataFrame:
    """The flagship: the per-loan balance and arrears report for D."""
    t = _tables(spark, source)
    return report.delinquency_report(t, _day(spark, source, as_of, t))


def _tagged(spark, source, as_of=None) -> DataFrame:
    t = _tables(spark, source)
    return report.delinquency_report(t, _day(spark, source, as_of, t), tagged=True)


def contract_violations(spark, source, as_of=None) -> DataFrame:
    return report.contract_violations(delinquency_report(spark, source, as_of))


def book_overlap(spark, source, as_of=None) -> DataFrame:
    return report.book_overlap(_tagged(spark, source, as_of))


def arrears_by_institution(spark, source, as_of=None) -> DataFrame:
    return portfolio.arrears_by_institution(_tagged(spark, source, as_of))


def overdue_ageing_buckets(spark, source, as_of=None, starts=portfolio.DEFAULT_BUCKETS) -> DataFrame:
    return portfolio.overdue_ageing_buckets(spark, delinquency_report(spark, source, as_of), starts)


def roll_rate_matrix(spark, source, d1=None, d2=None, starts=portfolio.DEFAULT_BUCKETS) -> DataFrame:
    a, b = _two_days(spark, source, d1, d2)
    return portfolio.roll_rate_matrix(*_two_reports(_tables(spark, source), a, b), starts)


def report_daily_changes(spark, source, d1=None, d2=None) -> DataFrame:
    a, b = _two_days(spark, source, d1, d2)
    return portfolio.report_daily_changes(*_two_reports(_tables(spark, source), a, b))


def top_overdue_loans(spark, source, as_of=None, k: int = 100) -> DataFrame:
    return portfolio.top_overdue_loans(delinquency_report(spark, source, as_of), k)


def approx_overdue_loans_by_institution(spark, source, as_of=None) -> DataFrame:
    return portfolio.approx_overdue_loans_by_institution(_tagged(spark, source, as_of))


def approx_overdue_days_quantiles(spark, source, as_of=None) -> DataFrame:
    return portfolio.approx_overdue_days_quantiles(_tagged(spark, source, as_of))


# ---- data quality -------------------------------------------------------

def quarantine_schedule_rows(spark, source, folder: str | None = None) -> DataFrame:
    """Write the ledger's clean and quarantined rows as two tables under
    ``folder`` and return the quarantined rows with their reasons."""
    from loanbook import schemas
    folder = folder or _named(spark, source, "repay_schedule_quarantine")
    daily.write_quarantine(read_schedule(spark, source), quality.schedule_row_checks(), folder)
    return daily.read_quarantine(spark, folder, schemas.SCHEDULE, "quarantined")


def quarantine_partner_terms(spark, source, folder: str | None = None) -> DataFrame:
    """Write the partner plan's clean and quarantined lines as two tables
    under ``folder`` and return the quarantined lines with their reasons."""
    from loanbook import schemas
    folder = folder or _named(spark, source, "partner_terms_quarantine")
    daily.write_quarantine(read_partner_terms(spark, source), quality.partner_term_checks(), folder)
    return daily.read_quarantine(spark, folder, schemas.PARTNER_TERMS, "quarantined")


def duplicate_snapshot_loans(spark, source, as_of=None) -> DataFrame:
    apps = read_table(spark, source, "loan_applications")
    return quality.duplicate_snapshot_loans(apps, as_date(as_of) if as_of is not None else _latest_day(apps))


def snapshot_coverage(spark, source, start=None, end=None) -> DataFrame:
    apps = _tables(spark, source).applications
    if start is None or end is None:
        lo, hi = apps.agg(F.min("dt"), F.max("dt")).first()
        start = start if start is not None else lo
        end = end if end is not None else hi
    return quality.snapshot_coverage(spark, apps, start, end)


def snapshot_changes(spark, source, day1=None, day2=None) -> DataFrame:
    a, b = _two_days(spark, source, day1, day2)
    return quality.snapshot_changes(_tables(spark, source).applications, a, b)


def closed_loans_with_balance(spark, source, as_of=None) -> DataFrame:
    t = _tables(spark, source)
    return quality.closed_loans_with_balance(t.applications, t.schedule, _day(spark, source, as_of, t))


def ledger_orphan_charges(spark, source) -> DataFrame:
    t = _tables(spark, source)
    return quality.ledger_orphan_charges(t.schedule, t.applications)


def schedule_term_gaps(spark, source) -> DataFrame:
    """In-house loans whose ledger lacks agreed terms or holds extra ones."""
    t = _tables(spark, source)
    return quality.schedule_term_gaps(_originations(spark, source), t.applications, t.schedule)


# ---- publishing and history ---------------------------------------------

def publish_report(spark, source, as_of=None, target: str = "delinquency_report",
                   jdbc: dict | None = None) -> DataFrame:
    """Replace all rows of catalog table ``target`` with the report for D and
    return the table's rows.

    With ``jdbc`` (``url``, ``properties``, ``num_partitions``, ``batch_size``)
    ``target`` is a database table instead, and the report is returned."""
    report = delinquency_report(spark, source, as_of)
    if jdbc:
        sinks.publish_jdbc(report, jdbc["url"], target, jdbc.get("properties"),
                           jdbc.get("num_partitions"), jdbc.get("batch_size", 1000))
        return report
    sinks.publish_table(report, target)
    return daily.published_rows(spark, target)


def refresh_report(spark, source, as_of=None, target: str = "delinquency_report_daily",
                   allow_missing_snapshot: bool = False, allow_violations: bool = False,
                   jdbc: dict | None = None) -> DataFrame:
    """The daily job; returns the target's rows afterwards (unchanged on refusal).

    With ``jdbc`` the target is a database table and the report is returned."""
    d = as_date(as_of) if as_of is not None else latest_snapshot_day(spark, source)
    daily.refresh_report(spark, _tables(spark, source), d, target,
                         allow_missing_snapshot=allow_missing_snapshot, allow_violations=allow_violations, jdbc=jdbc)
    return delinquency_report(spark, source, d) if jdbc else daily.published_rows(spark, target)


def export_report_folder(spark, source, as_of=None, folder: str | None = None) -> DataFrame:
    """Write the report for D into a date-partitioned folder and read it all back."""
    folder = folder or _named(spark, source, "delinquency_report_export")
    daily.export_report_folder(_tables(spark, source), _day(spark, source, as_of), folder)
    return daily.read_history(spark, folder)


def upsert_report_history(spark, source, dates=None, folder: str | None = None) -> DataFrame:
    """Merge the reports of ``dates`` (default: every snapshot day, then the
    latest again) into a history folder and return it."""
    folder = folder or _named(spark, source, "delinquency_report_history")
    t = _tables(spark, source)
    if dates is None:
        days = quality.snapshot_days(t.applications)
        dates = days + days[-1:]
    daily.upsert_report_history(t, dates, folder)
    return daily.read_history(spark, folder)


def backfill_report_history(spark, source) -> DataFrame:
    """The report for every snapshot day present, tagged ``as_of``."""
    t = _tables(spark, source)
    return daily.backfill_report_history(t, quality.snapshot_days(t.applications))


def loan_state_history(spark, source, folder: str | None = None) -> DataFrame:
    """Add the snapshot days that the history in ``folder`` lacks, one after the other, and return it.

    Without a folder a new history is built in the warehouse."""
    folder = folder or sinks.warehouse_path(spark, f"loan_state_history_{uuid4().hex}")
    applications = _tables(spark, source).applications
    for day in quality.snapshot_days(applications):
        state_history.add_snapshot(applications, day, folder)
    return state_history.read_state_history(spark, folder)


def credit_bureau_file(spark, source, as_of=None, folder: str | None = None) -> DataFrame:
    """Write the credit-bureau file of D's month into ``folder``, replacing only that month, and return it."""
    t = _tables(spark, source)
    month = _day(spark, source, as_of, t).replace(day=1)
    folder = folder or _named(spark, source, "credit_bureau_file")
    file = arrears.credit_bureau_file(_originations(spark, source), t.applications, t.schedule, month)
    daily.write_month(file, month, folder)
    return spark.read.schema(file.schema).parquet(f"{folder.rstrip('/')}/month={month}")


# ---- arrears over time ------------------------------------------------------

def _originations(spark, source) -> DataFrame:
    return read_table(spark, source, "loan_originations")


def arrears_episodes(spark, source, as_of=None) -> DataFrame:
    """Every unbroken stretch of days up to D that a loan spent in arrears."""
    return arrears.arrears_episodes(read_schedule(spark, source), _day(spark, source, as_of))


def arrears_vintage_curve(spark, source, as_of=None) -> DataFrame:
    """Share of in-house loans in arrears by origination month and months on book."""
    t = _tables(spark, source)
    return arrears.arrears_vintage_curve(_originations(spark, source), t.applications, t.schedule, _day(spark, source, as_of, t))


def recovery_curve(spark, source, as_of=None) -> DataFrame:
    """How much of each month's instalments was collected within 0 to 360 days."""
    return ledger.recovery_curve(read_schedule(spark, source), _day(spark, source, as_of))


def time_to_cure(spark, source, as_of=None) -> DataFrame:
    """How long arrears last at each institution, counting those still running."""
    t = _tables(spark, source)
    return arrears.time_to_cure(t.applications, t.schedule, _day(spark, source, as_of, t))


def default_forecast(spark, source, as_of=None) -> DataFrame:
    """Balance expected to default within a year, by present arrears."""
    t = _tables(spark, source)
    return forecast.default_forecast(_originations(spark, source), t.applications, t.schedule, _day(spark, source, as_of, t))


def collections_forecast(spark, source, month="2019-07-01") -> DataFrame:
    """Instalments likely to be collected in ``month`` and the five after it."""
    return forecast.collections_forecast(_originations(spark, source), read_schedule(spark, source), month)


def effective_rates(spark, source) -> DataFrame:
    """Yearly effective interest rate of each in-house loan, as agreed and as paid."""
    t = _tables(spark, source)
    return rates.effective_rates(_originations(spark, source), t.applications, t.schedule)


# ---- streams --------------------------------------------------------------

def _stream_state(spark, source, name, state_dir: str | None) -> str:
    """Where a stream keeps its progress: below ``state_dir``, or the folder that
    ``spark.checkpoint.dir`` names, which a later session finds again."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    root = state_dir or spark.conf.get("spark.checkpoint.dir", None) or sinks.checkpoint_dir(spark)
    return root.rstrip("/") + f"/streams/{name}_{tag}"


def _stream_source(source: str, name: str) -> str:
    """What ``rollups.read_stream`` opens for a table of ``source``."""
    if source.startswith("catalog:"):
        return f"{source}.{name}" if source != "catalog:" else source + name
    return table_path(source, name)


def overdue_summary_stream(spark, source, as_of=None, state_dir: str | None = None) -> DataFrame:
    """Run the ledger as a stream through the overdue rollup; return its state."""
    d = _day(spark, source, as_of)
    return rollups.overdue_summary_stream(spark, _stream_source(source, "repay_schedule"),
                                          _stream_state(spark, source, f"overdue_summary_{d}", state_dir), d)


def loan_balances_stream(spark, source, as_of=None, state_dir: str | None = None) -> DataFrame:
    t = _tables(spark, source)
    d = _day(spark, source, as_of, t)
    eligible = loans.eligible_in_house_loans(t.applications, t.exclusions, d)
    return rollups.loan_balances_stream(spark, _stream_source(source, "repay_schedule"),
                                        _stream_state(spark, source, f"loan_balances_{d}", state_dir), eligible, d)


def overdue_alerts_stream(spark, source, as_of=None, state_dir: str | None = None) -> DataFrame:
    """Run the ledger as a stream through the overdue alerts; return those of all days up to D."""
    d = _day(spark, source, as_of)
    state = _stream_state(spark, source, "overdue_alerts", state_dir)
    alerts.start_overdue_alerts(spark, _stream_source(source, "repay_schedule"), state, lambda: d)
    return alerts.overdue_alerts_state(spark, state, d)


def partner_term_rollup_stream(spark, source, as_of=None, state_dir: str | None = None) -> DataFrame:
    d = _day(spark, source, as_of)
    return rollups.partner_term_rollup_stream(spark, _stream_source(source, "partner_terms"),
                                              _stream_state(spark, source, f"partner_term_rollup_{d}", state_dir), d)


def latest_loan_state_stream(spark, source, state_dir: str | None = None) -> DataFrame:
    return rollups.latest_loan_state_stream(spark, _stream_source(source, "loan_applications"),
                                            _stream_state(spark, source, "latest_loan_state", state_dir))


def delinquency_propensity(spark, source, as_of=None) -> DataFrame:
    """Score each open loan of D by its instalment history as known on D."""
    t = _tables(spark, source)
    return propensity.delinquency_propensity(t.applications, t.schedule, _day(spark, source, as_of, t))


def propensity_backtest(spark, source, start="2019-12-01", end="2020-03-01") -> DataFrame:
    """How well the propensity scores of ``start`` foretold late instalments until ``end``."""
    t = _tables(spark, source)
    scored = propensity.backtest_scores(read_table(spark, source, "loan_originations"), t.applications, t.schedule, start, end)
    return propensity.backtest_bands(daily.materialize(propensity.count_scores(scored)))


def lateness_model(spark, source, fit_start="2019-08-01", fit_end="2019-11-01", test_start="2019-12-01", test_end="2020-03-01") -> DataFrame:
    """Fit how past lateness and present arrears drive late payment in one window, and compare the fit
    with the propensity score in a later one."""
    t, originations = _tables(spark, source), _originations(spark, source)
    weights = lateness.fit(daily.materialize(
        lateness.window_counts(originations, t.applications, t.schedule, fit_start, fit_end)))
    accuracy = None
    if weights:
        tested = lateness.window_counts(originations, t.applications, t.schedule, test_start, test_end)
        chances = tested.groupBy(lateness.chance(weights).alias("score")).agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))
        accuracy = propensity.ranking_accuracy(daily.materialize(chances))
    scored = propensity.backtest_scores(originations, t.applications, t.schedule, test_start, test_end)
    score_accuracy = propensity.ranking_accuracy(daily.materialize(propensity.count_scores(scored)))
    rows = [(name, weight, accuracy, score_accuracy)
            for name, weight in zip(("intercept", *lateness.FEATURES), weights or [None] * 3)]
    return spark.createDataFrame(rows, "name string, weight double, auc double, score_auc double")


def newly_overdue_loans(spark, source, d1=None, d2=None) -> DataFrame:
    """Loans in arrears on D2 that were not in arrears on D1 (default: the last
    two snapshot days)."""
    a, b = _two_days(spark, source, d1, d2)
    return portfolio.newly_overdue_loans(*_two_reports(_tables(spark, source), a, b))


def in_house_loans(spark, source, as_of=None) -> DataFrame:
    """Open snapshot rows of D of the in-house institutions, any code."""
    t = _tables(spark, source)
    return loans.in_house_loans(loans.open_loans(t.applications, _day(spark, source, as_of, t)))


def exclude_contracts(spark, source, as_of=None) -> DataFrame:
    """Open in-house snapshot rows of D without NULL or listed contract codes."""
    t = _tables(spark, source)
    return loans.eligible_snapshot_rows(t.applications, t.exclusions, _day(spark, source, as_of, t))


def drop_waived_terms(spark, source, as_of=None) -> DataFrame:
    """Past-due charges of D with every charge of a waived term removed."""
    s = read_schedule(spark, source)
    d = _day(spark, source, as_of)
    return ledger.drop_waived_terms(ledger.past_due_charges(s, d), ledger.waived_terms(s))


def join_partner_summary(spark, source, as_of=None) -> DataFrame:
    """Partner rollup rows paired with every summary row of their loan."""
    d = _day(spark, source, as_of)
    return partner.join_partner_summary(partner.partner_term_rollup(read_partner_terms(spark, source), d),
                                        partner.partner_arrears(read_partner_summary(spark, source)))
