"""Sources and sinks: CSV and zipped-CSV scans, run folders and the text extract round-trip exactly."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricloom.sources.files import (complete_runs, read_latest_run, scan_csv, scan_csv_headerless,
                                      scan_zipped_csv, sink_csv, write_run)
from metricloom.sources.tables import read_table

ORDER_SCHEMA = "order_id long, buyer_id long, order_date timestamp_ntz, status string, total_amount decimal(18,2)"


def test_extract_round_trip(spark, sf001):
    rows = read_table(spark, sf001, "shop_orders", ["order_id", "buyer_id", "order_date", "status", "total_amount"])
    root = tempfile.mkdtemp(prefix="extract-")
    path = sink_csv(rows.repartition(4), root, "orders", sep=";")
    parts = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    assert len(parts) > 2
    joined = os.path.join(tempfile.mkdtemp(prefix="joined-"), "orders.csv")
    with open(joined, "w") as out:
        for part in parts:
            with open(os.path.join(path, part)) as handle:
                out.write(handle.read())
    back = scan_csv(spark, joined, ORDER_SCHEMA, sep=";", timestamp_format="yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    assert rows.exceptAll(back).count() == 0 and back.exceptAll(rows).count() == 0
    with open(joined) as handle:
        lines = handle.read().splitlines()
    header = "order_id;buyer_id;order_date;status;total_amount"
    assert lines[0] == header and lines.count(header) == 1


def test_headerless_scan_names_and_drops(spark):
    d = tempfile.mkdtemp(prefix="headerless-")
    with open(os.path.join(d, "part.csv"), "w") as handle:
        handle.write("0,10,web,1.5\n1,11,ios,2.0\n")
    schema = T.StructType([T.StructField(n, t) for n, t in
                           [("rn", T.IntegerType()), ("user_id", T.LongType()), ("platform", T.StringType()),
                            ("hours", T.DoubleType())]])
    df = scan_csv_headerless(spark, d, ["rn", "user_id", "platform", "hours"], drop=["rn"], schema=schema)
    assert df.columns == ["user_id", "platform", "hours"]
    assert sorted(tuple(r) for r in df.collect()) == [(10, "web", 1.5), (11, "ios", 2.0)]


def test_zipped_csv_scan(spark, sf001):
    rows = read_table(spark, sf001, "startups", ["name", "funding_rounds", "funding_total_usd"]).toPandas()
    d = tempfile.mkdtemp(prefix="zips-")
    half = len(rows) // 2
    for i, part in enumerate([rows.iloc[:half], rows.iloc[half:]]):
        with zipfile.ZipFile(os.path.join(d, f"export_{i}.zip"), "w") as archive:
            archive.writestr("startups.csv", part.to_csv(index=False))
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("funding_rounds", T.DoubleType()),
                           T.StructField("funding_total_usd", T.StringType())])
    got = scan_zipped_csv(spark, os.path.join(d, "*.zip"), schema)
    want = spark.createDataFrame(rows, schema).select(
        F.nullif(F.col("name"), F.lit("")).alias("name"), "funding_rounds",
        F.nullif(F.col("funding_total_usd"), F.lit("")).alias("funding_total_usd"))
    assert got.count() == len(rows)
    assert got.exceptAll(want).count() == 0


def test_runs_are_immutable_and_latest_wins(spark):
    root = tempfile.mkdtemp(prefix="runs-")
    write_run(spark.range(3), root, "t")
    write_run(spark.range(5), root, "t")
    assert len(complete_runs(spark, root, "t")) == 2
    assert read_latest_run(spark, root, "t").count() == 5
