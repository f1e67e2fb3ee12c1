"""What the loan book is likely to lose and to collect, from how it behaved before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import dates
from loanbook.functions import ledger as L
from loanbook.operators import ledger
from loanbook.operators.arrears import PROFILE_MONTHS, credit_bureau_file, loan_starts
from loanbook.rules import DEFAULT_RULES, Rules

DEFAULT_STATE = 3  # overdue terms from which a loan counts as in default
HORIZON_MONTHS = 6


def default_shares(moves: dict[tuple[int, int], int], months: int) -> list[float]:
    """Chance of being in default after so many moves, from each state, given how often each move was seen.

    Default is never left; neither is a state from which no move was seen.
    """
    states = range(DEFAULT_STATE + 1)
    rates = []
    for s in states:
        seen = [moves.get((s, t), 0) for t in states]
        stays = s == DEFAULT_STATE or not sum(seen)
        rates.append([float(s == t) for t in states] if stays else [n / sum(seen) for n in seen])
    share = [float(s == DEFAULT_STATE) for s in states]
    for _ in range(months):
        share = [sum(rate * after for rate, after in zip(rates[s], share)) for s in states]
    return share


def default_forecast(originations: DataFrame, applications: DataFrame, schedule: DataFrame, as_of,
                     months: int = 12, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Balance expected to be in default within ``months``, by present number of overdue terms (3 stands for more, too).

    Monthly moves between these states are counted over all payment profiles of
    the credit-bureau file of D's month, up to each loan's closing.
    """
    month = dates.as_date(as_of).replace(day=1)
    place = F.col("place")
    # One digit a day; a dash, or the end of the profile, is no state.
    terms = lambda at: F.substring("profile", at + 1, 1).try_cast("int")
    state = lambda at: F.when(terms(at) < DEFAULT_STATE, terms(at)).when(terms(at).isNotNull(), DEFAULT_STATE)
    profiles = credit_bureau_file(originations, applications, schedule, month, rules)
    # Place 0 of a profile is the newest; a loan has a state until it closes.
    open_then = F.coalesce(F.add_months(dates.date_lit(month), -place) <= F.col("closed_on"), F.lit(True))
    counted = (profiles.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(PROFILE_MONTHS - 1))))
               .select(state(place + 1).alias("before"), state(place).alias("state"), open_then.alias("open_then"),
                       F.when((place == 0) & F.col("closed_on").isNull(), F.col("balance")).alias("balance"))
               .groupBy("before", "state").agg(
                   L.count_if(F.col("open_then") & F.col("before").isNotNull() & F.col("state").isNotNull()).alias("moves"),
                   F.count("balance").alias("loans"), F.coalesce(F.sum("balance"), F.lit(0)).cast("decimal(28,2)").alias("balance")))
    seen = counted.collect()  # at most 25 rows
    moves = {(r["before"], r["state"]): r["moves"] for r in seen if r["moves"]}
    shares = default_shares(moves, months)
    rows = []
    for s, share in enumerate(shares):
        loans, balance = (sum(r[name] for r in seen if r["state"] == s) for name in ("loans", "balance"))
        rows.append((s, sum(n for (before, _), n in moves.items() if before == s), loans, balance or None, share))
    table = schedule.sparkSession.createDataFrame(rows, "state int, moves bigint, loans bigint, balance decimal(28,2), default_share double")
    return table.withColumn("balance", F.coalesce("balance", F.lit(0).cast("decimal(28,2)"))).select(
        "*", (F.col("balance") * F.col("default_share")).alias("expected_default"))


def _collections(originations: DataFrame, schedule: DataFrame, start, rules: Rules) -> DataFrame:
    """Instalments due and collected, in cents, in each of six months from ``start`` on, by terms overdue as it began.

    Covers the loans begun before ``start``; ``terms`` is 3 for more, too.  A row for each ``terms`` with loans and month.
    """
    day = dates.date_lit(start)
    month = lambda c: F.floor(F.months_between(F.trunc(c, "month"), day))
    late = ledger.overdue_summary(L.as_known_before(schedule, start), start, rules).select("applyid", "dueterms")
    terms = F.least(F.coalesce("dueterms", F.lit(0)), F.lit(DEFAULT_STATE)).cast("int")
    loans = loan_starts(originations).where(F.col("start") < day).join(late, "applyid", "left").select("applyid", terms.alias("terms"))
    numbers = range(HORIZON_MONTHS)
    sums = (schedule.where((F.col("seqno") > 0) & L.is_instalment(rules) & F.col("amount").isNotNull()).groupBy("applyid")
            .agg(*[L.sum_if(month(c) == k, L.cents()).alias(f"{c}{k}") for c in ("repaydate", "realpaiddate") for k in numbers]))
    totals = loans.join(sums, "applyid", "left").groupBy("terms").agg(
        F.count(F.lit(1)).alias("loans"),
        *[F.coalesce(F.sum(f"{c}{k}"), F.lit(0)).alias(f"{c}{k}") for c in ("repaydate", "realpaiddate") for k in numbers])
    months = F.array(*[F.struct(F.lit(k).alias("month"), F.col(f"repaydate{k}").alias("due"), F.col(f"realpaiddate{k}").alias("collected"))
                       for k in numbers])
    return totals.select("terms", "loans", F.explode(months).alias("of")).select("terms", "loans", "of.*")


def collections_forecast(originations: DataFrame, schedule: DataFrame, month, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Instalments likely to be collected in ``month`` (its first day) and the five after it, by loans in arrears and others.

    What falls due is known.  How much of it comes in is taken from the half-year before: the
    share collected in the month at the same place, from loans with as many terms overdue when
    that half-year began.  So no payment of ``month`` or later has a part in the forecast.
    ``actual`` is what was really collected, as far as the ledger knows.
    """
    month = dates.as_date(month).replace(day=1)
    half_year_ago = month.replace(year=month.year - (month.month <= 6), month=(month.month + 5) % 12 + 1)
    before = _collections(originations, schedule, half_year_ago, rules)
    whole = before.groupBy("terms").agg((F.sum("collected") / F.nullif(F.sum("due"), F.lit(0))).alias("usual"))
    share = before.select("terms", "month", (F.col("collected") / F.nullif("due", F.lit(0))).alias("share"))
    # Where such loans had nothing due in that month, their share of the half-year counts; where there were none, all that is due.
    likely = F.col("due") * F.coalesce("share", "usual", F.lit(1.0))
    groups = (_collections(originations, schedule, month, rules).join(share, ["terms", "month"], "left").join(whole, "terms", "left")
              .groupBy((F.col("terms") > 0).alias("in_arrears"), "month")
              .agg(F.sum("loans").alias("loans"), F.sum("due").alias("due"), (F.sum(likely) / 100).alias("forecast"), F.sum("collected").alias("actual")))
    return groups.select("in_arrears", F.date_format(F.add_months(dates.date_lit(month), F.col("month")), "yyyy-MM").alias("month"), "loans",
                         L.from_cents("due").alias("due"), "forecast", L.from_cents("actual").alias("actual"))
