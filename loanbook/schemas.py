"""Declared schemas of the input tables and of the published report."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

APPLICATIONS = T.StructType([
    T.StructField("applyid", T.LongType()),
    T.StructField("applycd", T.StringType()),
    T.StructField("fininstid", T.IntegerType()),
    T.StructField("closedate", T.TimestampNTZType()),
    T.StructField("dt", T.StringType()),
])

SCHEDULE = T.StructType([
    T.StructField("applyid", T.LongType()),
    T.StructField("applycd", T.StringType()),
    T.StructField("seqno", T.IntegerType()),
    T.StructField("paytype", T.IntegerType()),
    T.StructField("amount", MONEY),
    T.StructField("resultflg", T.IntegerType()),
    T.StructField("repaydate", T.TimestampNTZType()),
    T.StructField("realpaiddate", T.TimestampNTZType()),
    T.StructField("repaymonth", T.StringType()),
])

PARTNER_SUMMARY = T.StructType([
    T.StructField("applyid", T.LongType()),
    T.StructField("ovdprin", MONEY),
    T.StructField("ovdint", MONEY),
    T.StructField("ovdprinpenint", MONEY),
    T.StructField("ovdintpenint", MONEY),
])

PARTNER_TERMS = T.StructType([
    T.StructField("applyid", T.LongType()),
    T.StructField("applycd", T.StringType()),
    T.StructField("termno", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("termenddate", T.DateType()),
    T.StructField("termnomprin", MONEY),
    T.StructField("termnomint", MONEY),
    T.StructField("termovdprin", MONEY),
    T.StructField("termovdint", MONEY),
    T.StructField("paidprinbal", MONEY),
    T.StructField("paidintbal", MONEY),
])

CONTRACT_EXCLUSIONS = T.StructType([
    T.StructField("applycd", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("added_on", T.DateType()),
])

# The published report: 23 columns in this order.  Money is shown as double,
# dates as yyyy-MM-dd text, counts as int.
REPORT = T.StructType([
    T.StructField("applyid", T.LongType()),
    T.StructField("applycd", T.StringType()),
    T.StructField("remainseed", T.DoubleType()),
    T.StructField("remaininterest", T.DoubleType()),
    T.StructField("remainremain", T.DoubleType()),
    T.StructField("remaincount", T.IntegerType()),
    T.StructField("realreceiverefundamount", T.DoubleType()),
    T.StructField("remainamount", T.DoubleType()),
    T.StructField("legalfee", T.DoubleType()),
    T.StructField("collectfee", T.DoubleType()),
    T.StructField("recentdeducttime", T.TimestampNTZType()),
    T.StructField("overduefine", T.DoubleType()),
    T.StructField("receiverefundamount", T.DoubleType()),
    T.StructField("dueseqno", T.IntegerType()),
    T.StructField("chuckflg", T.IntegerType()),
    T.StructField("dueinterest", T.DoubleType()),
    T.StructField("dueremain", T.DoubleType()),
    T.StructField("dueseed", T.DoubleType()),
    T.StructField("dueterms", T.IntegerType()),
    T.StructField("maxduedate", T.StringType()),
    T.StructField("duedate", T.StringType()),
    T.StructField("overduedays", T.IntegerType()),
    T.StructField("leasehold", T.IntegerType()),
])

REPORT_HISTORY = T.StructType([T.StructField("as_of", T.DateType())] + list(REPORT.fields))

ORIGINATIONS = T.StructType([
    T.StructField("applyid", T.LongType()),
    T.StructField("origdate", T.DateType()),
    T.StructField("termcount", T.IntegerType()),
])

# Input tables by the name they carry in a tables folder or catalog.
INPUTS = {
    "loan_applications": APPLICATIONS,
    "repay_schedule": SCHEDULE,
    "partner_summary": PARTNER_SUMMARY,
    "partner_terms": PARTNER_TERMS,
    "contract_exclusions": CONTRACT_EXCLUSIONS,
    "loan_originations": ORIGINATIONS,
}
