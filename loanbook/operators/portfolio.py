"""Portfolio views over the delinquency report: totals per institution,
days-overdue buckets, roll rates, top exposures and day-to-day changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = (1, 31, 61, 91, 181)


def _bucket(days: "F.Column", starts: Sequence[int], below=None) -> "F.Column":
    """Largest bucket start <= days; ``below`` when days is NULL or smaller."""
    starts = sorted(starts)
    expr = F.lit(below)
    for s in starts:
        expr = F.when(days >= s, F.lit(s)).otherwise(expr)
    return expr


def _zero_sum(c: str) -> "F.Column":
    """Total of a money column, 0 when empty; added as decimals, so that row order cannot change it."""
    return F.coalesce(F.sum(F.col(c).cast("decimal(18,2)")).cast("double"), F.lit(0.0)).alias(c)


def arrears_by_institution(report_tagged: DataFrame) -> DataFrame:
    """Report totals per funding institution: loans, loans in arrears, and the
    overdue principal, interest, penalty and remaining principal."""
    return (report_tagged.groupBy(F.col("fininstid").cast("int").alias("fininstid"))
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.count(F.when(F.col("dueterms") > 0, 1)).alias("overdue_loans"),
                 _zero_sum("dueseed"), _zero_sum("dueinterest"), _zero_sum("overduefine"),
                 _zero_sum("remainseed")))


def overdue_ageing_buckets(spark: SparkSession, report: DataFrame,
                           starts: Sequence[int] = DEFAULT_BUCKETS) -> DataFrame:
    """Report rows per days-overdue bucket (empty buckets included)."""
    starts = sorted(starts)
    rows = report.where(F.col("overduedays") >= starts[0]).select(
        _bucket(F.col("overduedays"), starts).alias("bucket_start"), "dueseed", "dueinterest")
    per = rows.groupBy("bucket_start").agg(F.count(F.lit(1)).alias("loans"),
                                           _zero_sum("dueseed"), _zero_sum("dueinterest"))
    all_starts = spark.createDataFrame([(int(s),) for s in starts], "bucket_start int")
    return (all_starts.join(per, "bucket_start", "left")
            .select("bucket_start",
                    F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
                    F.coalesce("dueseed", F.lit(0.0)).alias("dueseed"),
                    F.coalesce("dueinterest", F.lit(0.0)).alias("dueinterest")))


def roll_rate_matrix(report_d1: DataFrame, report_d2: DataFrame,
                     starts: Sequence[int] = DEFAULT_BUCKETS) -> DataFrame:
    """Loans (applyid, applycd pairs present on both dates) moving from one
    days-overdue bucket on D1 to another on D2; bucket 0 is not overdue."""
    def buckets(r, tag):
        return (r.groupBy("applyid", "applycd").agg(F.max("overduedays").alias("d"))
                .select("applyid", "applycd", _bucket(F.col("d"), starts, 0).alias(tag)))

    both = _join_pairs(buckets(report_d1, "from_bucket"), buckets(report_d2, "to_bucket"))
    return (both.groupBy(F.col("from_bucket").cast("int").alias("from_bucket"),
                         F.col("to_bucket").cast("int").alias("to_bucket"))
            .agg(F.count(F.lit(1)).alias("loans")))


def _join_pairs(a: DataFrame, b: DataFrame, how: str = "inner") -> DataFrame:
    """Join two per-(applyid, applycd) tables treating NULL keys as equal."""
    a2 = a.withColumnRenamed("applyid", "_id_a").withColumnRenamed("applycd", "_cd_a")
    b2 = b.withColumnRenamed("applyid", "_id_b").withColumnRenamed("applycd", "_cd_b")
    cond = F.col("_id_a").eqNullSafe(F.col("_id_b")) & F.col("_cd_a").eqNullSafe(F.col("_cd_b"))
    j = a2.join(b2, cond, how)
    return j.select(F.coalesce("_id_a", "_id_b").alias("applyid"),
                    F.when(F.col("_id_a").isNotNull() | F.col("_cd_a").isNotNull(), F.col("_cd_a"))
                    .otherwise(F.col("_cd_b")).alias("applycd"),
                    *[c for c in j.columns if c not in ("_id_a", "_id_b", "_cd_a", "_cd_b")])


def top_overdue_loans(report: DataFrame, k: int = 100) -> DataFrame:
    """The k report rows with the largest total overdue amount (principal,
    interest, balloon and penalty, NULL as 0), ranked 1..k; ties by applyid
    then applycd.  ``orderBy().limit()`` keeps a per-partition top k, so only
    k rows per task reach the final merge."""
    total = (F.coalesce("dueseed", F.lit(0.0)) + F.coalesce("dueinterest", F.lit(0.0))
             + F.coalesce("dueremain", F.lit(0.0)) + F.coalesce("overduefine", F.lit(0.0)))
    order = [F.col("total").desc(), F.col("applyid").asc_nulls_first(), F.col("applycd").asc_nulls_first()]
    top = report.select("applyid", "applycd", total.alias("total"), "overduedays").orderBy(*order).limit(k)
    # The ranking window is unpartitioned but sees only the k rows kept.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "applyid", "applycd", "total", "overduedays")


def approx_overdue_loans_by_institution(report_tagged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct loans in arrears per institution (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    return (report_tagged.where(F.col("dueterms") > 0)
            .groupBy(F.col("fininstid").cast("int").alias("fininstid"))
            .agg(F.approx_count_distinct("applyid", rsd).alias("overdue_loans")))


def approx_overdue_days_quantiles(report_tagged: DataFrame, probabilities=(0.5, 0.9, 0.99),
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of days overdue per book (rank error about n/accuracy)."""
    ps = [float(p) for p in probabilities]
    q = (report_tagged.where(F.col("overduedays") > 0)
         .groupBy("book")
         .agg(F.percentile_approx("overduedays", ps, accuracy).alias("qs")))
    return q.select("book", F.posexplode("qs").alias("i", "overduedays")).select(
        "book", F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"),
        F.col("overduedays").cast("int").alias("overduedays"))


def report_daily_changes(report_d1: DataFrame, report_d2: DataFrame) -> DataFrame:
    """Per (applyid, applycd) in either report: where it appears and its largest
    dueterms and overduedays on each date."""
    def side(r, tag):
        return r.groupBy("applyid", "applycd").agg(
            F.max("dueterms").alias(f"dueterms_{tag}"), F.max("overduedays").alias(f"overduedays_{tag}"),
            F.lit(True).alias(f"in_{tag}"))

    j = _join_pairs(side(report_d1, "d1"), side(report_d2, "d2"), "full_outer")
    return j.select("applyid", "applycd",
                    F.coalesce("in_d1", F.lit(False)).alias("in_d1"),
                    F.coalesce("in_d2", F.lit(False)).alias("in_d2"),
                    F.col("dueterms_d1").cast("int"), F.col("overduedays_d1").cast("int"),
                    F.col("dueterms_d2").cast("int"), F.col("overduedays_d2").cast("int"))


def newly_overdue_loans(report_d1: DataFrame, report_d2: DataFrame) -> DataFrame:
    """Report rows of D2 in arrears (dueterms > 0) whose (applyid, applycd) was
    not in arrears on D1: absent then, or with no overdue term.  This is the
    day's intake for collections, with the overdue amounts and age."""
    before = (report_d1.where(F.col("dueterms") > 0).select("applyid", "applycd").distinct())
    now = report_d2.where(F.col("dueterms") > 0)
    fresh = now.join(before, (now["applyid"].eqNullSafe(before["applyid"]))
                     & (now["applycd"].eqNullSafe(before["applycd"])), "left_anti")
    return fresh.select("applyid", "applycd", "dueterms", "dueseqno", "duedate", "overduedays",
                        "dueseed", "dueinterest", "dueremain", "overduefine")
