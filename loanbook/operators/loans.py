"""Operators on the application snapshot: which loans a report for D covers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.dates import iso
from loanbook.rules import DEFAULT_RULES, Rules


def snapshot(applications: DataFrame, as_of) -> DataFrame:
    """Rows of the snapshot taken on D (``dt`` is D as ``yyyy-MM-dd``)."""
    return applications.where(F.col("dt") == F.lit(iso(as_of)))


def open_loans(applications: DataFrame, as_of) -> DataFrame:
    """Snapshot rows of D whose loan has no close date, repeats kept."""
    return snapshot(applications, as_of).where(F.col("closedate").isNull())


def in_house_loans(loans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows of the in-house institutions."""
    return loans.where(F.col("fininstid").isin(list(rules.in_house_institutions)))


def in_house_ids(applications: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct ids of loans that any snapshot row gives to an in-house institution."""
    return applications.where(F.col("fininstid").isin(list(rules.in_house_institutions))).select("applyid").distinct()


def exclude_contracts(df: DataFrame, exclusions: DataFrame | Sequence[str] | None) -> DataFrame:
    """Drop rows whose contract code is NULL or listed (exact text match).

    ``exclusions`` is a table with a column ``applycd``, joined whatever its
    size, or a list of codes.  The explicit NULL test matters: ``NOT IN`` over
    an empty list would keep a NULL code.
    """
    kept = df.where(F.col("applycd").isNotNull())
    if isinstance(exclusions, DataFrame):
        return kept.join(exclusions.select("applycd"), "applycd", "left_anti").select(*df.columns)
    codes = [c for c in exclusions or () if c is not None]
    return kept.where(~F.col("applycd").isin(codes)) if codes else kept


def eligible_snapshot_rows(applications: DataFrame, exclusions, as_of,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Snapshot rows of D that pass every in-house eligibility rule."""
    return exclude_contracts(in_house_loans(open_loans(applications, as_of), rules), exclusions)


def eligible_in_house_loans(applications: DataFrame, exclusions, as_of,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (applyid, applycd) of open in-house loans of D with a code not excluded.

    The rows are hash-partitioned by applyid before deduplication: a snapshot
    holds about one row per loan, so pre-aggregating would save nothing, and
    the same partitioning then serves the join with per-loan ledger figures
    without a second shuffle.
    """
    return (eligible_snapshot_rows(applications, exclusions, as_of, rules)
            .select("applyid", "applycd").repartition("applyid").distinct())


def eligible_with_institution(applications: DataFrame, exclusions, as_of,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible pairs with the lowest institution code among their eligible rows
    (partitioned by applyid, as ``eligible_in_house_loans``)."""
    return (eligible_snapshot_rows(applications, exclusions, as_of, rules)
            .select("applyid", "applycd", "fininstid").repartition("applyid")
            .groupBy("applyid", "applycd")
            .agg(F.min("fininstid").alias("fininstid")))
