"""Arrears over time: when each charge was overdue, judged by what was known on each day.

A charge counts as overdue from the first day on which it has fallen due and
been billed until the day it was paid, that day included.  Every view here is
built from these spans, so one scan of the ledger serves any number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import dates
from loanbook.functions import ledger as L
from loanbook.operators.loans import in_house_ids
from loanbook.rules import DEFAULT_RULES, Rules

PROFILE_MONTHS = 24


def overdue_span(until) -> tuple[Column, Column]:
    """First and last day up to ``until`` on which a charge is overdue, waivers aside.

    Both are NULL for a charge that never is.
    """
    until = dates.date_lit(until)
    after_due = F.date_add(L.due_day(), 1)
    # Billing months compare as text, so a late or malformed one is searched among the month keys.
    months = F.sequence(F.trunc(after_due, "month"), until, F.expr("interval 1 month"))
    billed = F.get(F.filter(months, lambda m: F.date_format(m, "yyyyMM") >= F.col("repaymonth")), F.lit(0))
    first = F.when((F.col("seqno") > 0) & (after_due <= until),
                   F.when(F.date_format(after_due, "yyyyMM") >= F.col("repaymonth"), after_due).otherwise(billed))
    last = F.least(F.coalesce(L.due_day("realpaiddate"), until), until)
    return F.when(first <= last, first), F.when(first <= last, last)


def overdue_spans(charges: DataFrame, as_of, waiver: Column) -> DataFrame:
    """First and last overdue day up to D of each loan's terms, without the terms that any ``waiver`` row names.

    Charges are reduced to one row per term and first overdue day, so a loan's
    rows are bounded by its terms and the calendar, however many charges it has.
    """
    first, last = overdue_span(as_of)
    return (charges.where(F.col("applyid").isNotNull())
            .select("applyid", "seqno", first.alias("first"), last.alias("last"), waiver.alias("waiver"))
            .where(F.col("first").isNotNull() | F.col("waiver"))
            .groupBy("applyid", "seqno", "first").agg(F.max("last").alias("last"), L.any_true(F.col("waiver")).alias("waiver"))
            .withColumn("waived", F.max("waiver").over(Window.partitionBy("applyid", "seqno")))
            .where(F.col("first").isNotNull() & ~F.col("waived")).select("applyid", "seqno", "first", "last"))


def number_runs(spans: DataFrame, keys: list[str]) -> DataFrame:
    """``spans`` with the number of the unbroken run of days, among those with the same ``keys``, that each belongs to."""
    order = Window.partitionBy(*keys).orderBy("first", "seqno")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") <= F.date_add(reached, 1), 0).otherwise(1)
    return (spans.withColumn("opens", opens)
            .withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))


def arrears_episodes(schedule: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every longest unbroken run of days up to D on which a loan was in arrears.  Repeated charges change nothing."""
    runs = (number_runs(overdue_spans(schedule, as_of, L.is_waiver(rules)), ["applyid"])
            .groupBy("applyid", "run", "seqno").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("applyid", "run").agg(F.min("first").alias("start_day"), F.max("last").alias("end_day"),
                                           F.count("seqno").alias("terms")))
    return runs.select("applyid", "start_day", "end_day", (F.datediff("end_day", "start_day") + 1).alias("days"),
                       (F.col("end_day") == dates.date_lit(as_of)).alias("ongoing"), "terms")


def overdue_alerts(charges: DataFrame, as_of, waiver: Column) -> DataFrame:
    """One row for each day up to D on which a loan's term became overdue or was cured, with the loan's overdue terms on it.

    A term is cured on the day after its last overdue charge was paid.
    """
    runs = (number_runs(overdue_spans(charges, as_of, waiver), ["applyid", "seqno"])
            .groupBy("applyid", "seqno", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    change = lambda day, alert, step: F.struct(day.alias("day"), F.lit(alert).alias("alert"), F.lit(step).alias("step"))
    changes = F.explode(F.array(change(F.col("first"), "overdue", 1), change(F.date_add("last", 1), "cured", -1)))
    until_then = Window.partitionBy("applyid").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (runs.select("applyid", "seqno", changes.alias("change")).select("applyid", "seqno", "change.*")
            .where(F.col("day") <= dates.date_lit(as_of))
            .select("applyid", "seqno", "day", "alert", F.sum("step").over(until_then).alias("terms")))


def loan_starts(originations: DataFrame) -> DataFrame:
    """The earliest known origination day of each loan: applyid and start."""
    return originations.where(F.col("origdate").isNotNull()).groupBy("applyid").agg(F.min("origdate").alias("start"))


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _first_of_month_from(day: Column) -> Column:
    """The first first-of-month that is not before ``day``."""
    return F.trunc(F.add_months(F.date_sub(day, 1), 1), "month")


def arrears_vintage_curve(originations: DataFrame, applications: DataFrame, schedule: DataFrame, as_of,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of each origination month's in-house loans that were in arrears on the first of each later month.

    Months without arrears stay, with share 0, and a loan without charges counts
    as not in arrears.  A later D only adds rows.
    """
    loans = (loan_starts(originations).join(in_house_ids(applications, rules), "applyid")
             .select("applyid", F.trunc("start", "month").alias("month")))
    age = _month_number(dates.date_lit(as_of)) - _month_number(F.col("month"))
    cohorts = (loans.groupBy("month").agg(F.count(F.lit(1)).alias("loans")).where(age > 0)
               .withColumn("months_on_book", F.explode(F.sequence(F.lit(1), age))))
    # A loan's runs do not overlap, so each of its months in arrears comes up once.
    from_month = _first_of_month_from(F.col("start_day"))
    late = (arrears_episodes(schedule, as_of, rules).where(from_month <= F.col("end_day"))
            .select("applyid", F.explode(F.sequence(from_month, F.col("end_day"), F.expr("interval 1 month"))).alias("day"))
            .join(loans, "applyid")
            .groupBy("month", (_month_number(F.col("day")) - _month_number(F.col("month"))).alias("months_on_book"))
            .agg(F.count(F.lit(1)).alias("in_arrears")))
    in_arrears = F.coalesce("in_arrears", F.lit(0)).cast("bigint")
    return cohorts.join(late, ["month", "months_on_book"], "left").select(
        F.date_format("month", "yyyy-MM").alias("vintage"), "months_on_book", "loans",
        in_arrears.alias("in_arrears"), (in_arrears / F.col("loans")).alias("share"))


def credit_bureau_file(originations: DataFrame, applications: DataFrame, schedule: DataFrame, month,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per in-house loan begun before ``month`` (its first day): balance, overdue amount and payment profile.

    The profile holds one character for ``month`` and each of the 23 months
    before, newest first: the number of terms overdue on the first of that month,
    9 for more, or ``-`` before the loan began.  Payments of ``month`` or later are
    not known yet.  Amounts count repeated charges, skip NULLs, and are 0 when nothing is owed.
    """
    month = dates.as_date(month).replace(day=1)
    day = dates.date_lit(month)
    first, last = overdue_span(month)
    age = lambda d: _month_number(day) - _month_number(d)
    # Bit i of a charge's months is set if it was overdue on the first of the month i months ago.
    newest, oldest = age(F.col("last")), F.least(age(_first_of_month_from(F.col("first"))), F.lit(PROFILE_MONTHS - 1))
    bit = lambda n: F.call_function("shiftleft", F.lit(1).cast("bigint"), n)
    months = F.when(newest <= oldest, bit(oldest + 1) - bit(newest)).otherwise(F.lit(0).cast("bigint"))
    unpaid = F.coalesce(F.col("realpaiddate") >= dates.day_start(month), F.lit(True))
    owed = L.is_principal(rules) | L.is_balloon(rules)
    terms = (schedule.select("*", first.alias("first"), last.alias("last"))
             .groupBy("applyid", "seqno").agg(
                 L.sum_if(owed & unpaid, L.cents()).alias("balance"),
                 L.sum_if(L.is_instalment(rules) & (F.col("last") == day), L.cents()).alias("overdue"),
                 F.bit_or(months).alias("months"), L.any_true(L.is_waiver(rules)).alias("waived")))
    late = ~F.col("waived")
    per_loan = terms.groupBy("applyid").agg(
        F.sum("balance").alias("balance"), F.sum(F.when(late, F.col("overdue"))).alias("overdue"),
        *[L.count_if(late & (F.col("months").bitwiseAND(1 << i) != 0)).alias(f"m{i}") for i in range(PROFILE_MONTHS)])
    closed = (applications.where(F.col("closedate") < dates.day_start(month))
              .groupBy("applyid").agg(F.min("closedate").cast("date").alias("closed_on")))
    began = lambda i: F.col("start") < F.add_months(day, -i)
    profile = F.concat(*[F.when(began(i), F.least(F.coalesce(f"m{i}", F.lit(0)), F.lit(9)).cast("string")).otherwise("-")
                         for i in range(PROFILE_MONTHS)])
    money = lambda name: L.from_cents(F.coalesce(name, F.lit(0))).alias(name)
    return (loan_starts(originations).where(F.col("start") < day).join(in_house_ids(applications, rules), "applyid")
            .join(closed, "applyid", "left").join(per_loan, "applyid", "left")
            .select("applyid", "closed_on", money("balance"), money("overdue"), profile.alias("profile")))


def time_to_cure(applications: DataFrame, schedule: DataFrame, as_of, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How long arrears last at each institution: the share of episodes that outlast each number of days.

    An episode still running on D counts as at risk up to its present length, so
    it lowers no share.  A loan belongs to the lowest institution code that any
    snapshot row gives it.  One row per institution and length of a cured episode.
    """
    institution = (applications.where(F.col("fininstid").isNotNull())
                   .groupBy("applyid").agg(F.min("fininstid").alias("fininstid")))
    lengths = (arrears_episodes(schedule, as_of, rules).join(institution, "applyid").groupBy("fininstid", "days")
               .agg(F.count(F.lit(1)).alias("episodes"), L.count_if(~F.col("ongoing")).alias("cured")))
    # From here on there is one row per institution and day count, so the ordered passes are bounded by the calendar.
    days = Window.partitionBy("fininstid").orderBy("days")
    longer = Window.partitionBy("fininstid").orderBy(F.desc("days"))
    return (lengths.withColumn("at_risk", F.sum("episodes").over(longer))
            .withColumn("still_in_arrears", F.product(1 - F.col("cured") / F.col("at_risk")).over(days))
            .where(F.col("cured") > 0).select("fininstid", "days", "at_risk", "cured", "still_in_arrears"))
