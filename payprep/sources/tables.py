"""Landed Parquet tables, one folder or file per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition a scan that arrives in fewer partitions than there are cores.

    A landed table written as one large row group is read by a single task,
    which leaves the cluster idle for every pass over it. At scale the table
    spans many files and row groups, the scan is already wide, and this is a
    no-op.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, wide: bool = False) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan.

    With ``wide`` a narrow scan is spread over the cluster's cores first.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread(df) if wide else df
