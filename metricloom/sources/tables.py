"""Input tables stored as Parquet, one folder (or file) per table name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one table; selecting ``columns`` here lets the scan prune the rest."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df
