"""A small hand-built loan book with every column of the report worked out by
hand (business date 2020-03-15, excluded code X7).  All rows are made up for
the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from loanbook import schemas
from loanbook.sources.tables import LoanTables

AS_OF = dt.date(2020, 3, 15)
D = "2020-03-15"


def ts(s):
    if s is None:
        return None
    return dt.datetime.fromisoformat(s if " " in s else s + " 00:00:00")


def m(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


APPLICATIONS = [
    (1, "A1", 4, None, D),
    (2, "A2", 5, None, D),
    (3, "A3", 6, None, D),
    (4, "A4", 4, "2020-03-01", D),
    (5, "A5", 9, None, D),
    (6, None, 4, None, D),
    (7, "X7", 4, None, D),
    (8, "A8", 4, None, "2020-03-14"),
    (9, "A9", 4, None, D),
]

# applyid, seqno, paytype, amount, resultflg, repaydate, realpaiddate, repaymonth
SCHEDULE = [
    (1, 0, 12, 500, 1, "2019-12-01", None, "201912"),
    (1, 0, 9, 40, 1, "2020-03-01", None, "202003"),
    (1, 0, 7, 20, 1, "2020-03-01", None, "202003"),
    (1, 1, 12, 100, 2, "2020-01-10", "2020-01-10 09:30:00", "202001"),
    (1, 1, 13, 10, 3, "2020-01-20", None, "202001"),
    (1, 2, 12, 100, 3, "2020-02-10", None, "202002"),
    (1, 2, 22, 8, 4, "2020-02-10", None, "202002"),
    (1, 2, 16, 5, 4, "2020-02-11", None, "202002"),
    (1, 2, 16, 7, None, "2020-02-12", None, "202002"),
    (1, 2, 16, 9, 8, "2020-02-13", None, "202002"),
    (1, 3, 12, 100, 1, "2020-03-15", None, "202003"),
    (1, 4, 14, 300, 1, "2020-03-01", None, "202004"),
    (3, 1, 14, 200, 3, "2020-02-01", None, "202002"),
    (3, 1, 16, 6, 6, "2020-02-02", None, "202002"),
    (3, 2, 12, 50, 2, "2020-04-01", "2020-03-05 12:00:00", "202004"),
    (9, 1, 19, 15, 1, "2020-03-14 23:59:59", None, "202003"),
]

# applyid, applycd, termno, status, termenddate, nomprin, nomint, ovdprin, ovdint, paidprin, paidint
PARTNER_TERMS = [
    (20, "P20", 1, "clear", "2020-01-15", 0, 0, 0, 0, 100, 10),
    (20, "P20", 2, "ovd", "2020-02-15", 0, 0, 60, 6, 40, 4),
    (20, "P20", 3, "normal", "2020-03-15", 100, 10, 0, 0, 0, 0),
    (20, "P20", 4, None, "2020-04-15", 100, 10, 0, 0, 0, 0),
    (21, "P21", 1, "normal", "2020-04-15", 50, 5, 0, 0, 0, 0),
    (22, "X7", 1, "normal", "2020-04-15", 50, 5, 0, 0, 0, 0),
    (23, "P23", 1, "clear", "2020-01-15", 0, 0, 0, 0, 80, 8),
]

PARTNER_SUMMARY = [
    (20, 60, 6, 2, 1),
    (22, 0, 0, 0, 0),
    (23, 0, 0, 4, None),
    (24, 9, 9, 9, 9),
]

EXCLUSIONS = [("X7", "made-up test exclusion", dt.date(2020, 1, 1))]

COLUMNS = [f.name for f in schemas.REPORT.fields]
# Expected report, one tuple per column: values for loans 1, 2, 3, 9, 20, 23.
EXPECTED_BY_COLUMN = {
    "applyid": (1, 2, 3, 9, 20, 23),
    "applycd": ("A1", "A2", "A3", "A9", "P20", "P23"),
    "remainseed": (700, 0, 0, 0, 160, 0),
    "remaininterest": (18, 0, 0, 0, 16, 0),
    "remainremain": (300, 0, 200, 0, 0, 0),
    "remaincount": (3, 0, 1, 0, 2, 0),
    "realreceiverefundamount": (100, 0, 50, 0, 154, 88),
    "remainamount": (100, 0, 0, 0, 220, 0),
    "legalfee": (40, 0, 0, 0, 0, 0),
    "collectfee": (20, 0, 0, 0, 0, 0),
    "recentdeducttime": ("2020-01-10 09:30:00", None, "2020-03-05 12:00:00", None, None, None),
    "overduefine": (5, 0, 0, 0, 3, 0),
    "receiverefundamount": (718, 0, 0, 0, 154, 88),
    "dueseqno": (1, None, None, 1, 2, None),
    "chuckflg": (1, 0, 0, 0, 0, 0),
    "dueinterest": (18, None, None, 0, 6, 0),
    "dueremain": (0, None, None, 0, 0, 0),
    "dueseed": (100, None, None, 0, 60, 0),
    "dueterms": (2, 0, 0, 1, 1, 0),
    "maxduedate": ("2020-02-13", None, None, "2020-03-14", "2020-02-15", None),
    "duedate": ("2020-01-10", None, None, "2020-03-14", "2020-02-15", None),
    "overduedays": (65, None, None, 1, 29, None),
    "leasehold": (1, 0, 1, 0, 1, 1),
}


def expected_rows():
    out = {}
    for i in range(6):
        row = {}
        for c in COLUMNS:
            v = EXPECTED_BY_COLUMN[c][i]
            if c == "recentdeducttime":
                v = ts(v)
            elif v is not None and schemas.REPORT[c].dataType.typeName() == "double":
                v = float(v)
            row[c] = v
        out[row["applyid"]] = row
    return out


def tables(spark, applications=None, schedule=None, partner_terms=None, partner_summary=None,
           exclusions=None) -> LoanTables:
    apps = [(a, c, f, ts(cd), d) for a, c, f, cd, d in (applications or APPLICATIONS)]
    sched = [(a, None, s, p, m(amt), r, ts(rd), ts(pd), mo)
             for a, s, p, amt, r, rd, pd, mo in (schedule or SCHEDULE)]
    terms = [(a, c, n, st, dt.date.fromisoformat(e) if e else None, *[m(x) for x in rest])
             for a, c, n, st, e, *rest in (partner_terms or PARTNER_TERMS)]
    summ = [(a, *[m(x) for x in rest]) for a, *rest in (partner_summary or PARTNER_SUMMARY)]
    excl = EXCLUSIONS if exclusions is None else exclusions
    return LoanTables(
        applications=spark.createDataFrame(apps, schemas.APPLICATIONS),
        schedule=spark.createDataFrame(sched, schemas.SCHEDULE),
        partner_terms=spark.createDataFrame(terms, schemas.PARTNER_TERMS),
        partner_summary=spark.createDataFrame(summ, schemas.PARTNER_SUMMARY),
        exclusions=spark.createDataFrame(excl, schemas.CONTRACT_EXCLUSIONS),
    )
