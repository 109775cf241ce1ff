"""Writing query results into catalog tables.

Tables are Parquet data-source tables with an explicit location under shared
storage. Every write is either an append by position or a partition overwrite,
so reruns of a job replace their own output instead of doubling it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def create_table(
    spark: SparkSession,
    name: str,
    columns: str,
    location: str,
    partition_by: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
    buckets: int = 8,
) -> None:
    """Create an empty Parquet table (``columns`` is a DDL column list) if it is absent."""
    partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    bucketed = f" CLUSTERED BY ({', '.join(bucket_by)}) INTO {buckets} BUCKETS" if bucket_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns}) USING parquet"
        f"{partitioned}{bucketed} LOCATION '{location}'"
    )


def point_table(spark: SparkSession, name: str, columns: str, location: str) -> None:
    """Let a table show the files in a folder: a new table, or one that showed another folder so far."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        create_table(spark, name, columns, location)


def insert_select(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append (or overwrite) a result into an existing table, binding columns by position."""
    df.write.insertInto(table, overwrite=overwrite)


def insert_partition(df: DataFrame, table: str, partition: dict[str, str], overwrite: bool = True) -> None:
    """Write rows into one static partition; with ``overwrite`` a rerun replaces only it.

    ``df`` holds the table's non-partition columns in table order.
    """
    spark = df.sparkSession
    view = f"_insert_{abs(hash((table, tuple(partition.items())))) % 10**9}"
    df.createOrReplaceTempView(view)
    spec = ", ".join(f"{key} = '{value}'" for key, value in partition.items())
    mode = "OVERWRITE" if overwrite else "INTO"
    spark.sql(f"INSERT {mode} TABLE {_quote(table)} PARTITION ({spec}) SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    ``df`` holds the table's columns in table order, partition columns last.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        _by_partition(df, _partition_columns(spark, table)).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows gathered by partition before they are written, so that partitions get few files.

    Adaptive execution splits large partitions between tasks and merges small ones.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def create_table_as(
    df: DataFrame,
    table: str,
    location: str,
    partition_by: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
    buckets: int = 8,
    sort_by: Sequence[str] = (),
) -> None:
    """Store a result as a new table, optionally partitioned and bucketed.

    Bucketing by a join or group key lets later jobs on that key skip the
    shuffle; each task writes at most ``buckets`` files per partition.
    """
    writer = _by_partition(df, partition_by).write.mode("errorifexists").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(buckets, *bucket_by)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    writer.saveAsTable(table)
