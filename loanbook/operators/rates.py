"""Effective interest rates of loans, from the dates and amounts of their cash flows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions import ledger as L
from loanbook.operators.arrears import loan_starts
from loanbook.operators.loans import in_house_ids
from loanbook.rules import DEFAULT_RULES, Rules

HIGHEST_RATE = 10.0
NEWTON_STEPS = 30


def yearly_rate(flows: Column, lent: Column) -> Column:
    """The r in [0, 10] at which ``flows`` (days after the start, amount), each divided by (1+r)^(days/365), add up to ``lent``.

    NULL if there is none.  Solved for x = log(1+r) by Newton's method on the logarithm of the sum,
    which falls with x and is convex; from 0 on the steps then lead to the root without passing it.
    """
    present = lambda x, by: F.aggregate(flows, F.lit(0.0), lambda total, f: total + f["amount"] * by(f) * F.exp(-x * f["days"] / 365))
    value = lambda x: present(x, lambda _: F.lit(1.0))
    slope = lambda x: present(x, lambda f: f["days"] / F.lit(365.0))

    def step(x: Column) -> Column:
        now = value(x)
        return F.when(now > lent, x + F.log(now / lent) * now / slope(x)).otherwise(x)

    root = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), lambda x, _: step(x))
    cent = 1e-9 * lent  # sums of doubles may miss equality by rounding
    solvable = (lent > 0) & (value(F.lit(0.0)) >= lent - cent) & (value(F.lit(math.log1p(HIGHEST_RATE))) <= lent + cent)
    return F.when(solvable, F.expm1(root))


def effective_rates(originations: DataFrame, applications: DataFrame, schedule: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Yearly effective rate of each in-house loan: as agreed, by due days, and as paid, by payment days with penalties.

    A repeated charge counts once.  The principal and balloon amounts count as lent on the loan's
    first day.  A rate is NULL if nothing was lent, if it would be negative or above 1000 %, or if it would
    use a negative amount or a day not after the start; paid_rate also while an instalment is unpaid.
    Charges are summed by day before they are put together, so a loan's list is bounded by the calendar.
    """
    loans = loan_starts(originations).join(in_house_ids(applications, rules), "applyid")
    charges = (schedule.where((F.col("seqno") > 0) & F.col("amount").isNotNull() & F.col("repaydate").isNotNull()
                              & (L.is_instalment(rules) | L.is_penalty(rules)))
               .select("applyid", "seqno", "paytype", "amount", L.due_day().alias("due"), "realpaiddate").distinct())
    instalment, paid_day = L.is_instalment(rules), L.due_day("realpaiddate")
    # An instalment is a flow on its due day and, once paid, on its payment day; a penalty only when paid.
    flows = F.array(F.struct(F.lit(False).alias("paid"), F.when(instalment, F.col("due")).alias("day")),
                    F.struct(F.lit(True).alias("paid"), paid_day.alias("day")))
    owed = L.is_principal(rules) | L.is_balloon(rules)
    by_day = (charges.select("*", instalment.alias("instalment"), F.explode(flows).alias("flow"))
              .groupBy("applyid", "flow.paid", "flow.day")
              .agg(F.sum(L.cents()).alias("cents"), F.min("amount").alias("least"), L.count_if(F.col("instalment")).alias("instalments"),
                   L.sum_if(owed, L.cents()).alias("lent_cents")))
    used = F.col("day").isNotNull()
    days = F.datediff("day", "start")
    listed = lambda paid: F.collect_list(F.when(used & (F.col("paid") == paid), F.struct(days.alias("days"), (F.col("cents") / 100).alias("amount"))))
    sound = lambda paid: ~L.any_true((F.col("paid") == paid) & used & ((F.col("least") < 0) | (days <= 0)))
    per_loan = (by_day.join(loans, "applyid").groupBy("applyid").agg(
        F.sum(F.when(~F.col("paid"), F.col("lent_cents"))).alias("lent_cents"), F.sum("instalments").alias("instalments"),
        listed(False).alias("agreed"), listed(True).alias("paid"), sound(False).alias("agreed_sound"), sound(True).alias("paid_sound"),
        L.any_true(F.col("paid") & ~used & (F.col("instalments") > 0)).alias("open")).where("instalments > 0"))
    lent = F.col("lent_cents") / 100
    return per_loan.select("applyid", L.from_cents("lent_cents").alias("lent"),
                           F.when(F.col("agreed_sound"), yearly_rate(F.col("agreed"), lent)).alias("agreed_rate"),
                           F.when(F.col("paid_sound") & ~F.col("open"), yearly_rate(F.col("paid"), lent)).alias("paid_rate"))
