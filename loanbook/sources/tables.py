"""Reading the loan tables with their declared schemas.

A source is either a folder holding ``<name>.parquet`` (a file or a folder of
files, possibly partitioned) or a catalog table name.  Columns are checked
against the declared schema before anything is computed, so a missing column
fails the job up front instead of turning into silent NULLs; types are then
cast to the declared ones.  Only the declared columns are selected, so column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook import schemas
from loanbook.functions.dates import iso


class MissingColumnsError(ValueError):
    """An input lacks columns the declared schema requires."""


def _conform(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    found = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in found]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns {missing}")
    cols = []
    for f in schema.fields:
        src = found[f.name.lower()].dataType
        c = F.col(f.name)
        if src != f.dataType:
            # Text times are read leniently: an empty or malformed value is NULL.
            # Unreadable ids and amounts must fail, or they would drop out of the sums.
            time = isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))
            c = c.try_cast(f.dataType) if time and isinstance(src, T.StringType) else c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read input table ``name`` from a folder (``source/name.parquet``) or,
    when ``source`` starts with ``catalog:``, from ``<database>.<name>``."""
    schema = schemas.INPUTS[name]
    if source.startswith("catalog:"):
        database = source[len("catalog:"):]
        df = spark.table(f"{database}.{name}" if database else name)
        return _conform(df, schema, name)
    path = table_path(source, name)
    df = spark.read.parquet(path)
    return _conform(df, schema, path)


def read_applications(spark: SparkSession, source: str, as_of) -> DataFrame:
    """The application snapshot of business date D: rows whose ``dt`` is D as
    ``yyyy-MM-dd``.  The bare column is compared with a literal, so a table
    partitioned by ``dt`` reads one partition.  A missing day gives no rows."""
    return read_table(spark, source, "loan_applications").where(F.col("dt") == F.lit(iso(as_of)))


def read_schedule(spark: SparkSession, source: str) -> DataFrame:
    """The whole charge ledger, every row kept."""
    return read_table(spark, source, "repay_schedule")


def read_partner_summary(spark: SparkSession, source: str) -> DataFrame:
    """The partner bank's per-loan arrears summary, every row kept."""
    return read_table(spark, source, "partner_summary")


def read_partner_terms(spark: SparkSession, source: str) -> DataFrame:
    """The partner bank's per-term plan lines, every row kept."""
    return read_table(spark, source, "partner_terms")


def read_contract_exclusions(spark: SparkSession, source: str) -> DataFrame:
    """Contract codes to keep out of the report."""
    return read_table(spark, source, "contract_exclusions")


class LoanTables:
    """The five inputs of the report.

    Built either from DataFrames (in the order applications, schedule,
    partner_terms, partner_summary, exclusions) or with ``LoanTables.read``,
    which reads each table with its declared schema on first use, so a job
    touching two tables lists and inspects only those two.
    ``applications`` holds every snapshot day; operators select the day of D
    themselves.
    """

    _NAMES = {
        "applications": "loan_applications",
        "schedule": "repay_schedule",
        "partner_terms": "partner_terms",
        "partner_summary": "partner_summary",
        "exclusions": "contract_exclusions",
    }

    def __init__(self, applications: DataFrame | None = None, schedule: DataFrame | None = None,
                 partner_terms: DataFrame | None = None, partner_summary: DataFrame | None = None,
                 exclusions: DataFrame | None = None, *, spark: SparkSession | None = None,
                 source: str | None = None):
        self._frames = {"applications": applications, "schedule": schedule, "partner_terms": partner_terms,
                        "partner_summary": partner_summary, "exclusions": exclusions}
        self._spark, self._source = spark, source

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> "LoanTables":
        return cls(spark=spark, source=source)

    def _get(self, attr: str) -> DataFrame:
        df = self._frames[attr]
        if df is None:
            if self._source is None:
                raise ValueError(f"no {attr} table given")
            df = read_table(self._spark, self._source, self._NAMES[attr])
            self._frames[attr] = df
        return df

    @property
    def applications(self) -> DataFrame:
        return self._get("applications")

    @property
    def schedule(self) -> DataFrame:
        return self._get("schedule")

    @property
    def partner_terms(self) -> DataFrame:
        return self._get("partner_terms")

    @property
    def partner_summary(self) -> DataFrame:
        return self._get("partner_summary")

    @property
    def exclusions(self) -> DataFrame:
        return self._get("exclusions")
