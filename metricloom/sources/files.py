"""File scans (CSV, zipped CSV), a named catalogue, and table sinks.

Result tables are written run by run: every run of a job writes a new folder
``<root>/<name>/run=<run id>`` and never deletes or overwrites earlier output.
Spark's commit protocol only publishes a run's files (and its ``_SUCCESS``
marker) when the whole write succeeded, so a run stopped part-way leaves no
visible rows, and readers take the newest complete run. Rerunning a job
therefore yields the same table instead of doubling it.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricloom.session import new_run_id, output_root
from metricloom.sources.tables import read_table


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str,
             sep: str = ",", date_format: str | None = None,
             timestamp_format: str | None = None) -> DataFrame:
    """Headered CSV with an explicit schema (no inference pass over the data)."""
    reader = spark.read.schema(schema).option("header", True).option("sep", sep)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.csv(path)


def scan_csv_headerless(spark: SparkSession, path: str, names: list[str],
                        drop: Iterable[str] = (), schema: T.StructType | None = None) -> DataFrame:
    """Headerless CSV: columns named by position, helper columns dropped.

    With ``schema`` the types are taken as given; without one Spark infers them,
    which costs an extra pass and is meant for exploration only.
    """
    reader = spark.read.option("header", False)
    if schema is not None:
        df = reader.schema(schema).csv(path)
    else:
        df = reader.option("inferSchema", True).csv(path)
    df = df.toDF(*names)
    return df.drop(*[c for c in drop if c in df.columns])


def _unzip_members(schema_names: list[str], sep: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for member in archive.namelist():
                        if member.endswith("/"):
                            continue
                        with archive.open(member) as handle:
                            for chunk in pd.read_csv(handle, sep=sep, dtype=str,
                                                     keep_default_na=False,
                                                     chunksize=50_000):
                                chunk.columns = [c.strip() for c in chunk.columns]
                                out = pd.DataFrame({n: chunk[n] if n in chunk.columns else None
                                                    for n in schema_names})
                                yield out.replace({"": None})
    return run


def scan_zipped_csv(spark: SparkSession, glob: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read headered CSV files packed in ZIP archives, many archives in parallel.

    Each archive is one task (ZIP is not splittable); inside it members are
    streamed in chunks. Cells arrive as text and are cast to ``schema`` with
    ``try_cast`` so a malformed cell becomes NULL instead of failing the job.
    """
    names = [f.name for f in schema.fields]
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = spark.read.format("binaryFile").load(glob).select("content")
    parsed = raw.mapInPandas(_unzip_members(names, sep), schema=text_schema)
    return parsed.select(*[
        F.col(f.name).try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType()
        else F.col(f.name) for f in schema.fields])


def load_catalog(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> DataFrame:
    """Register each table under its name and report rows and columns per table.

    The row counts come from one union of per-table counts, which Spark answers
    from Parquet footers without reading column data.
    """
    parts = []
    for name in tables:
        df = read_table(spark, data_dir, name)
        df.createOrReplaceTempView(name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(len(df.columns)).cast("int").alias("column_count")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def format_for_text(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Render columns as text: fixed decimals for money, ISO timestamps."""
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DecimalType):
            c = F.format_number(c, decimals)
            c = F.regexp_replace(c, ",", "")
        elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        elif isinstance(field.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.cast("string").alias(field.name))
    return df.select(*cols)


def sink_csv(df: DataFrame, root: str, name: str, sep: str = ";", decimals: int = 2,
             single_file: bool = False) -> str:
    """Write ``df`` as headered, ``sep``-separated text in a new run folder.

    Amounts get ``decimals`` fixed decimals and timestamps ISO text. The extract
    is written in parallel, one file per partition, of which only the first has the header line:
    joined in the order of their names, the files are one extract. ``single_file`` asks for
    one file, which funnels the write through one task and is meant for small
    extracts only. Returns the run folder.
    """
    path = f"{root.rstrip('/')}/{name}/run={new_run_id()}"
    text = format_for_text(df, decimals)
    if single_file:
        text = text.coalesce(1)
    else:
        header = df.sparkSession.range(0, 1, 1, 1).select(*[F.lit(c).alias(c) for c in text.columns])
        text = header.unionAll(text)
    # Leading and trailing blanks are part of the values, so the writer must not trim them.
    (text.write.mode("errorifexists").option("header", single_file).option("sep", sep)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", "").csv(path))
    return path


def write_run(df: DataFrame, root: str, name: str, partition_by: Iterable[str] = (),
              fmt: str = "parquet") -> str:
    """Write ``df`` as a new, immutable run of table ``name``; return its folder."""
    path = f"{root.rstrip('/')}/{name}/run={new_run_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(path)
    return path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def complete_runs(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders of the runs of ``name`` that finished (they hold ``_SUCCESS``), oldest first."""
    fs, base, jvm = _hadoop_fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return []
    runs = []
    for status in fs.listStatus(base):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("run="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                runs.append(p.toString())
    return sorted(runs)


def newest_partitions(spark: SparkSession, root: str, name: str, column: str) -> dict[str, str]:
    """For each value of a partition column, its folder in the newest complete run that has it."""
    found = {}
    for run in complete_runs(spark, root, name):
        fs, path, _ = _hadoop_fs(spark, run)
        for status in fs.listStatus(path):
            folder = status.getPath()
            if folder.getName().startswith(f"{column}="):
                found[folder.getName().split("=", 1)[1]] = folder.toString()
    return found


def read_latest_run(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the newest complete run of table ``name``."""
    runs = complete_runs(spark, root, name)
    if not runs:
        raise FileNotFoundError(f"no complete run of {name} under {root}")
    return spark.read.format(fmt).load(runs[-1])


def resolve_root(spark: SparkSession, out_dir: str | None) -> str:
    return output_root(spark, out_dir)
