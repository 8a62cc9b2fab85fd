"""Reading the service's tables from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_location(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """One table of ``base_dir``; ``columns`` prunes the scan to what a job needs."""
    df = spark.read.parquet(table_location(base_dir, name))
    return df.select(*columns) if columns else df
