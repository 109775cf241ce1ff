"""Reading the landed tables.

Tables live as Parquet under a folder (one ``<name>.parquet`` file or folder per
table) or in the catalog. Reads are lazy, so Spark prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table from a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str, partition: dict[str, str] | None = None) -> DataFrame:
    """A catalog table, restricted to one partition (pruned at planning time)."""
    df = spark.table(name)
    for key, value in (partition or {}).items():
        df = df.where(F.col(key) == F.lit(value))
    return df


def inline_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Literal rows as a table, for lookups and small reference data."""
    return spark.createDataFrame(rows, schema)


def query_views(spark: SparkSession, sql: str, views: dict[str, DataFrame], cache: bool = False) -> DataFrame:
    """Register DataFrames under view names (optionally cached) and run SQL on them."""
    for name, df in views.items():
        (df.persist() if cache else df).createOrReplaceTempView(name)
    return spark.sql(sql)
