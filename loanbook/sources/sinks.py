"""Where the report goes: a JDBC table, a catalog table, or a folder of
Parquet files partitioned by business date.

Every sink replaces a whole unit (all rows of a table, or one date's
partition), so rerunning a write after a failure converges to the result of
one clean run instead of doubling rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 num_partitions: int | None = None, batch_size: int = 1000) -> None:
    """Replace every row of a database table, keeping its definition (columns,
    key, generated columns): the table is truncated, not dropped, and rows
    are inserted by column name.  ``num_partitions`` bounds the number of
    concurrent connections."""
    props = dict(properties or {})
    writer = (df.write.mode("overwrite").option("truncate", "true")
              .option("batchsize", str(batch_size)))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=props)


def publish_table(df: DataFrame, table: str) -> None:
    """Replace every row of a catalog table.

    An existing table keeps its definition: columns are matched by name and
    cast to the table's types; those that ``df`` lacks take their defaults.
    An absent table is created with the report's schema.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        try:
            df.write.format("parquet").saveAsTable(table)
            return
        except Exception as e:
            if "LOCATION_ALREADY_EXISTS" not in str(e):
                raise
            # The catalog forgot the table but its managed folder remains (a
            # session-scoped catalog): register the table over that folder,
            # then replace its rows below.
            spark.catalog.createTable(table, path=_managed_location(spark, table),
                                      source="parquet", schema=df.schema)
    if spark.catalog.tableExists(table):
        have = set(df.columns)
        fields = [f for f in spark.table(table).schema.fields if f.name in have]
        names = ", ".join(f"`{f.name}`" for f in fields)
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
        spark.sql(f"INSERT OVERWRITE TABLE {table} ({names}) SELECT * FROM {{rows}}", rows=rows)


def _managed_location(spark: SparkSession, table: str) -> str:
    """Where Spark keeps a managed table: its database folder plus its name."""
    parts = table.split(".")
    name = parts[-1]
    if len(parts) > 1:
        base = spark.catalog.getDatabase(parts[-2]).locationUri
    else:
        base = spark.catalog.getDatabase(spark.catalog.currentDatabase()).locationUri
    return base.rstrip("/") + "/" + name


def write_dated_partition(df: DataFrame, folder: str, as_of, column: str = "as_of") -> None:
    """Write ``df`` as the partition ``column = as_of`` of a Parquet folder,
    replacing only that partition (dynamic partition overwrite).  Spark stages
    the files and moves the partition into place at commit, so a rerun after
    a stop leaves exactly one copy of the date."""
    from loanbook.functions.dates import as_date

    d = as_date(as_of)
    out = df.select(F.lit(d).alias(column), *[c for c in df.columns if c != column])
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(column)
     .parquet(folder))


def write_dated_partitions(df: DataFrame, folder: str, column: str = "as_of") -> None:
    """Write ``df`` into a Parquet folder partitioned by ``column``, replacing
    exactly the partitions of the dates present in ``df`` (dynamic partition
    overwrite); other dates stay."""
    out = df.select(column, *[c for c in df.columns if c != column])
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(column)
     .parquet(folder))


def empty_dated_partition(spark: SparkSession, folder: str, day, schema, column: str = "as_of") -> None:
    """Replace the partition ``column = day`` of a Parquet folder with no rows
    (a date whose new content is empty; dynamic overwrite cannot express it)."""
    from loanbook.functions.dates import as_date

    fields = [f for f in schema.fields if f.name != column]
    empty = spark.createDataFrame([], T.StructType(fields))
    empty.write.mode("overwrite").parquet(folder.rstrip("/") + f"/{column}={as_date(day).isoformat()}")


def read_dated_folder(spark: SparkSession, folder: str, schema, column: str = "as_of") -> DataFrame:
    """Read a date-partitioned report folder back with the declared columns."""
    df = spark.read.schema(schema).option("basePath", folder).parquet(folder)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_or_empty(spark: SparkSession, folder: str, schema) -> DataFrame:
    """A Parquet folder with the columns of ``schema``, partition columns included; no rows if it is absent."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], schema)
        raise


def warehouse_path(spark: SparkSession, name: str) -> str:
    """A folder under the session's warehouse directory, the shared storage a
    cluster keeps its tables in."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/" + name


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder (``spark.checkpoint.dir``).

    Only a single-machine session may leave that setting out; it then gets a
    folder under the warehouse directory.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path is None:
            if not (sc.master == "local" or sc.master.startswith("local[")):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            path = warehouse_path(spark, "_checkpoints")
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir()
