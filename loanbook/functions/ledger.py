"""Column expressions over the charge ledger.

A charge is *paid* when ``realpaiddate`` is set (whenever that was), its *due
day* is the calendar date of ``repaydate``, and it has *matured* on D when it
fell due before D and its billing month, compared as text, is not after D's.
A NULL due time or billing month never matures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.dates import day_start, month_key
from loanbook.rules import DEFAULT_RULES, Rules


def due_day(ts: str | Column = "repaydate") -> Column:
    """Calendar date of a due or payment time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.cast("date")


def is_paid() -> Column:
    return F.col("realpaiddate").isNotNull()


def is_unpaid() -> Column:
    return F.col("realpaiddate").isNull()


def is_matured(as_of) -> Column:
    """Due before D (so before D's midnight) and billed in D's month or earlier."""
    return (F.col("repaydate") < day_start(as_of)) & (F.col("repaymonth") <= F.lit(month_key(as_of)))


def is_past_due(as_of) -> Column:
    """Matured, unpaid, and of a real term (term 0 is never overdue)."""
    return is_matured(as_of) & is_unpaid() & (F.col("seqno") > 0)


def paytype_in(codes) -> Column:
    return F.col("paytype").isin(list(codes))


def is_principal(rules: Rules = DEFAULT_RULES) -> Column:
    return paytype_in(rules.principal)


def is_interest(rules: Rules = DEFAULT_RULES) -> Column:
    return paytype_in(rules.interest)


def is_balloon(rules: Rules = DEFAULT_RULES) -> Column:
    return paytype_in(rules.balloon)


def is_instalment(rules: Rules = DEFAULT_RULES) -> Column:
    """Principal, interest or balloon."""
    return is_principal(rules) | is_interest(rules) | is_balloon(rules)


def is_penalty(rules: Rules = DEFAULT_RULES) -> Column:
    return paytype_in(rules.penalty)


def is_legal_fee(rules: Rules = DEFAULT_RULES) -> Column:
    return paytype_in(rules.legal_fee)


def is_collection_fee(rules: Rules = DEFAULT_RULES) -> Column:
    return F.col("paytype").between(rules.collection_fee_low, rules.collection_fee_high)


def is_waiver(rules: Rules = DEFAULT_RULES) -> Column:
    """A penalty whose waiver removes its whole term from arrears."""
    return is_penalty(rules) & (F.col("resultflg") == rules.waived_flag)


def is_penalty_owed(rules: Rules = DEFAULT_RULES) -> Column:
    """Unpaid penalty with a flag that is neither waived nor not-owed (NULL flag: not owed)."""
    flag = F.col("resultflg")
    return (is_penalty(rules) & is_unpaid() & flag.isNotNull()
            & (flag != rules.waived_flag) & (flag != rules.not_owed_flag))


def sum_if(cond: Column, value: str | Column = "amount") -> Column:
    """Sum of ``value`` over rows meeting ``cond``, adding 0 for the other rows.

    The result is 0 when no row matches and NULL only when every row of the
    group matches with a NULL value; a NULL condition counts as not met.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(cond, v).otherwise(F.lit(0)))


def sum_among(rows: Column, cond: Column, value: str | Column = "amount") -> Column:
    """``sum_if`` restricted to the sub-bag ``rows``; NULL when no row is in it.

    Rows outside ``rows`` contribute nothing (not even a 0), so a group of
    partial sums can later be re-added with plain ``sum`` and keep the NULL
    rules of a ``sum_if`` over the sub-bag alone.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(rows, F.when(cond, v).otherwise(F.lit(0))))


def cents(value: str | Column = "amount") -> Column:
    """A money value (two decimals) as an exact count of cents in a long.

    Sums of longs stay in Spark's fast fixed-width aggregation buffers, while
    a ``decimal(28,2)`` sum is kept as a big decimal per update; summing cents
    and converting once per group is exact and several times faster.  Under
    ANSI mode an overflow fails the job rather than wrapping.
    """
    v = F.col(value) if isinstance(value, str) else value
    return (v * F.lit(100)).cast("long")


def from_cents(value: str | Column, to: str = "decimal(28,2)") -> Column:
    """Cents back to a two-decimal money value (exact)."""
    v = F.col(value) if isinstance(value, str) else value
    return (v.cast("decimal(20,0)") * F.lit(0.01).cast("decimal(2,2)")).cast(to)


def count_if(cond: Column) -> Column:
    """Rows whose condition is true (NULL counts as false); never NULL."""
    return F.count(F.when(cond, F.lit(1)))


def any_true(cond: Column) -> Column:
    """Whether any row meets ``cond`` (NULL counts as false); never NULL."""
    return F.max(F.when(cond, F.lit(True)).otherwise(F.lit(False)))


def charge_category(rules: Rules = DEFAULT_RULES) -> Column:
    """principal, interest, penalty, fee or other, by pay type."""
    return (F.when(is_principal(rules) | is_balloon(rules), F.lit("principal"))
            .when(is_interest(rules), F.lit("interest"))
            .when(is_penalty(rules), F.lit("penalty"))
            .when(is_legal_fee(rules) | is_collection_fee(rules), F.lit("fee"))
            .otherwise(F.lit("other")))


def as_known_before(schedule: DataFrame, day) -> DataFrame:
    """The ledger as it was known when ``day`` began: payments of that day or later are not there yet."""
    known = F.when(F.col("realpaiddate") < day_start(day), F.col("realpaiddate"))
    return schedule.withColumn("realpaiddate", known)
