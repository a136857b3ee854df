"""Catalog databases and tables, and JDBC reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.sources.files import DELIMITED_NULL, parse_delimited


def use_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create database ``name`` if absent (at ``location`` if given) and make it current."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")
    spark.catalog.setCurrentDatabase(name)


def save_tables(spark: SparkSession, database: str, tables: dict[str, DataFrame], location: str) -> None:
    """Save each DataFrame in a new folder of ``location`` and name it in the catalog.

    A name saved this way before moves on to the new files and leaves the old ones alone.
    Replacing a managed table would delete its data, so such a name is an error.
    """
    for name, df in tables.items():
        table = f"`{database}`.`{name}`"
        known = spark.catalog.tableExists(table)
        if known and spark.catalog.getTable(table).tableType == "MANAGED":
            raise ValueError(f"{table} exists and holds its own data")
        df.write.parquet(f"{location}/{name}")
        if known:
            spark.sql(f"DROP TABLE {table}")
        spark.catalog.createTable(table, path=f"{location}/{name}", source="parquet")


def list_tables_with_counts(spark: SparkSession, database: str) -> DataFrame:
    """One row per table of ``database``: namespace, name, temporary flag and scanned row count.

    The listing is catalog metadata (a handful of names); each count is a Spark scan.
    """
    parts = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        parts.append(spark.table(f"`{database}`.`{t.name}`").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(database).alias("namespace"), F.lit(t.name).alias("table_name"),
                             F.lit(bool(t.isTemporary)).alias("is_temporary"), "rows"))
    if not parts:
        return spark.createDataFrame([], "namespace string, table_name string, is_temporary boolean, rows bigint")
    return reduce(DataFrame.unionByName, parts)


def create_table(spark: SparkSession, database: str, name: str, schema: T.StructType) -> None:
    """Declare an empty catalog table with ``schema`` (Parquet storage) unless it exists."""
    spark.createDataFrame([], schema).write.mode("ignore").saveAsTable(f"`{database}`.`{name}`")


def load_delimited_table(spark: SparkSession, database: str, name: str, schema: T.StructType,
                         path: str, sep: str = "\t", null_text: str = DELIMITED_NULL) -> None:
    """Append a delimited text file to a declared catalog table.

    Fields are read as a Hive text table reads them: ``null_text`` is NULL, numbers
    that do not parse are NULL, other text (including 'null') is kept.
    """
    rows = parse_delimited(spark.read.text(path), schema, sep, null_text)
    rows.write.mode("append").insertInto(f"`{database}`.`{name}`")


def read_jdbc(spark: SparkSession, url: str, table: str, user: str | None = None,
              password: str | None = None, driver: str | None = None, **options: str) -> DataFrame:
    """Read a database table over JDBC with caller-supplied URL and credentials."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (("user", user), ("password", password), ("driver", driver)):
        if v is not None:
            reader = reader.option(k, v)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", **options: str) -> None:
    """Write rows to a database table over JDBC; the writer batches inserts per partition."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
