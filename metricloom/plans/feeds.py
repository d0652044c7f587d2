"""Import of delivered text files into typed tables, with damaged records and files set aside."""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricloom.functions.stats import clamp_floor
from metricloom.functions.text import column_name
from metricloom.session import output_root
from metricloom.sources.files import write_run

REVIEWS = "review_id bigint, user_id bigint, product_id bigint, rating double, comment string, review_date timestamp_ntz"

# Stands for a quoted empty text while Spark reads, which takes a bare empty field as NULL.
_EMPTY = "\u0000empty text\u0000"
_DAMAGED = "_damaged_record"

_PATTERNS = {"bigint": r"^\s*[+-]?[0-9]+\s*$", "int": r"^\s*[+-]?[0-9]+\s*$",
             "double": r"^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"}


def typed(field: T.StructField) -> Column:
    """The field's text as its type; NULL when the text doesn't state such a value from end to end."""
    text, kind = F.col(field.name), field.dataType
    if isinstance(kind, T.StringType):
        return text
    pattern = _PATTERNS.get(kind.simpleString(), _PATTERNS["double"] if isinstance(kind, T.DecimalType) else None)
    return F.when(text.rlike(pattern), text.try_cast(kind)) if pattern else text.try_cast(kind)


def read_text_feed(spark: SparkSession, path: str, schema: str, sep: str = ";") -> DataFrame:
    """Records of separated text files with a header line: the columns of ``schema``, ``file`` and ``damage``.

    Titles become column names by trimming, lower-casing and writing ``_`` for blanks; all files of a delivery
    have the same titles, in any order. Quoted fields may hold separators, quotes and line breaks. An
    empty field is NULL, a quoted empty one an empty text. ``damage`` says why a record is unusable: a wrong number
    of fields, or a column whose text isn't of its type; it is NULL for sound records.

    A file is read by one task, as only a reader from its start can tell line breaks within quotes from others.
    """
    fields = T.StructType.fromDDL(schema)
    reader = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"').option("multiLine", True)
              .option("lineSep", "\n").option("emptyValue", _EMPTY).option("enforceSchema", False))
    titles = reader.csv(path).columns
    names = [column_name(title) for title in titles]
    missing = set(fields.names) - set(names)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    text = T.StructType([*[T.StructField(t, T.StringType()) for t in titles], T.StructField(_DAMAGED, T.StringType())])
    raw = reader.schema(text).option("columnNameOfCorruptRecord", _DAMAGED).csv(path)
    rows = raw.select(F.col("_metadata.file_name").alias("file"), F.col(_DAMAGED), *[
        F.when(F.col(f"`{t}`") == _EMPTY, "").otherwise(F.col(f"`{t}`")).alias(n) for t, n in zip(titles, names) if n in fields.names])
    return _judged(rows, fields, F.when(F.col(_DAMAGED).isNotNull(), "wrong number of fields"), F.col(_DAMAGED))


def _judged(rows: DataFrame, fields: T.StructType, damage: Column, text: Column) -> DataFrame:
    """Typed columns of sound records; file, damage and text of the others."""
    wrong = [F.when(F.col(f.name).isNotNull() & typed(f).isNull(), F.lit(f"{f.name} is not a {f.dataType.simpleString()}")) for f in fields]
    damage = F.coalesce(damage, *wrong)
    record = F.coalesce(text, F.to_json(F.struct(*fields.names)))
    return rows.select("file", damage.alias("damage"), F.when(damage.isNotNull(), record).alias("record"), *[
        F.when(damage.isNull(), typed(f)).alias(f.name) for f in fields])


def import_text_feed(spark: SparkSession, path: str, schema: str, name: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write a delivery's records as one run of table ``name``; return its sound rows and its quarantine.

    Both come from one reading of the files: damaged records lie in a partition of their own, with the name of
    their file, what is wrong and their text.
    """
    rows = read_text_feed(spark, path, schema).withColumn("damaged", F.col("damage").isNotNull().cast("string"))
    written = spark.read.parquet(write_run(rows, output_root(spark, out_dir), name, partition_by=["damaged"]))
    return written.filter("damaged = 'false'").drop("file", "damage", "record", "damaged"), written.filter("damaged = 'true'").select("file", "damage", "record")


def import_reviews(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Import delivered review files into the typed table ``reviews_import`` and return it."""
    return import_text_feed(spark, path, REVIEWS, "reviews_import", out_dir)[0]


PRODUCTS = "product_id bigint, seller_id bigint, category_id bigint, title string, description string, price decimal(18,2), stock_quantity int"
_UNREADABLE = "archive can't be read to its end"


def _archive_rows(content: bytes, names: list[str], sep: str) -> Iterator[tuple[pa.RecordBatch | None, list[str]]]:
    """Text columns of all files of an archive, block by block, and records with a wrong number of fields.

    The archive's checksums are verified first.
    """
    odd: list[str] = []

    def set_aside(row: pacsv.InvalidRow) -> str:
        odd.append(row.text)
        return "skip"
    options = pacsv.ParseOptions(delimiter=sep, newlines_in_values=True, invalid_row_handler=set_aside)
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if archive.testzip() is not None:
            raise zipfile.BadZipFile
        for member in archive.infolist():
            if member.is_dir():
                continue
            with archive.open(member) as file:
                titles = pacsv.open_csv(file, parse_options=options).schema.names
            odd.clear()
            kinds = pacsv.ConvertOptions(column_types={t: pa.string() for t in titles}, strings_can_be_null=True,
                                         quoted_strings_can_be_null=False, null_values=[""])
            with archive.open(member) as file:
                for batch in pacsv.open_csv(file, pacsv.ReadOptions(block_size=8 << 20), options, kinds):
                    yield batch.rename_columns([column_name(t) for t in titles]).select(names), []
            yield None, odd


def read_archives(spark: SparkSession, path: str, schema: str, sep: str = ";") -> DataFrame:
    """Records of zipped text files, as ``read_text_feed`` gives them; an unreadable archive is one damaged record.

    Archives are read in parallel, each by one task. Their checksums are verified first, so an archive
    that breaks off adds no row.
    """
    fields = T.StructType.fromDDL(schema)
    names = fields.names

    columns = ["file", "wrong", "record", *names]

    def damaged(file: str, wrong: str, records: list[str | None]) -> pa.RecordBatch:
        empty = pa.nulls(len(records), pa.string())
        return pa.record_batch([pa.array([file] * len(records)), pa.array([wrong] * len(records)), pa.array(records, pa.string()), *[empty] * len(names)], columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                try:
                    for rows, odd in _archive_rows(content.as_py(), names, sep):
                        if odd:
                            yield damaged(file, "wrong number of fields", odd)
                        if rows is not None:
                            empty = pa.nulls(len(rows), pa.string())
                            yield pa.record_batch([pa.array([file] * len(rows), pa.string()), empty, empty, *rows.columns], columns)
                except (zipfile.BadZipFile, zlib.error, EOFError):
                    yield damaged(file, _UNREADABLE, [None])
    files = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_name").alias("file"), "content")
    rows = files.mapInArrow(run, ", ".join(["file string", "wrong string", "record string", *[f"`{n}` string" for n in names]]))
    return _judged(rows, fields, F.col("wrong"), F.col("record"))


def import_catalogue(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Import zipped catalogue exports into the typed table ``catalogue_import`` and return it.

    Rows that are equal in all columns count once, however many archives hold them. Negative prices become 0. Damaged records
    and unreadable archives lie in a partition of their own; how many prices were repaired is reported in ``catalogue_import_report``.
    """
    rows = read_archives(spark, path, PRODUCTS)
    sound = F.col("damage").isNull()
    rows = rows.withColumn("file", F.when(~sound, F.col("file"))).distinct()
    rows = rows.withColumns({"price": clamp_floor(F.col("price")).cast("decimal(18,2)"), "repaired": sound & F.coalesce(F.col("price") < 0, F.lit(False)),
                             "damaged": (~sound).cast("string")})
    root = output_root(spark, out_dir)
    written = spark.read.parquet(write_run(rows, root, "catalogue_import", partition_by=["damaged"]))
    report = written.agg(F.count_if(F.col("damage").isNull()).alias("rows"), F.count_if("repaired").alias("repaired_prices"), F.count("damage").alias("set_aside"))
    write_run(report, root, "catalogue_import_report")
    return written.filter("damaged = 'false'").drop("file", "damage", "record", "repaired", "damaged")
