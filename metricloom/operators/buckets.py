"""Keyed tables that grow by deliveries and rewrite only the part that a delivery touches.

The rows of a table are spread over buckets by a hash of their key. A merge reads the buckets that hold
keys of the delivery, and writes their new state as a run of its own. Earlier runs stay as they are;
readers take each bucket from the newest finished run that has it, so a merge that fails leaves
the table as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.sources.files import newest_partitions, write_run

BUCKETS = 64


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def read_buckets(spark: SparkSession, root: str, name: str, schema: str, only: set[int] | None = None) -> DataFrame:
    """The current rows of a table, or of some of its buckets."""
    paths = {int(bucket): path for bucket, path in newest_partitions(spark, root, name, "bucket").items()}
    paths = [path for bucket, path in sorted(paths.items()) if only is None or bucket in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_into_buckets(spark: SparkSession, delivery: DataFrame, key: str, root: str, name: str, schema: str,
                       merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Replace the touched buckets by ``merge(their rows, delivery)`` and return the whole table."""
    touched = {r[0] for r in delivery.select(bucket_of(key)).distinct().collect()}
    if touched:
        merged = merge(read_buckets(spark, root, name, schema, touched), delivery)
        write_run(merged.withColumn("bucket", bucket_of(key)).hint("rebalance", "bucket"), root, name, partition_by=["bucket"])
    return read_buckets(spark, root, name, schema)
