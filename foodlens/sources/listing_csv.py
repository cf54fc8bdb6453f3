"""Listing CSV folders: headed UTF-8 CSV under the wire names, one row per search result.

Reading uses a declared schema (no inference), a doubled quote as the escape inside quoted
fields, and keeps outer spaces; the file stem can be exposed as ``source_file``.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens import schemas
from foodlens.sources import versioned

LISTING_WIRE = schemas.wire_schema(schemas.LISTING)

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "mode": "PERMISSIVE",
}


def to_wire(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(c).alias(schemas.WIRE_NAMES[c]) for c in schemas.LISTING_COLUMNS])


def from_wire(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(schemas.WIRE_NAMES[c]).alias(c) for c in schemas.LISTING_COLUMNS])


# Read-side stand-in for a quoted empty field, so that it stays apart from an unquoted (NULL) one.
_EMPTY = "\u0000"


def read_listings(spark: SparkSession, path: str, with_source_file: bool = False) -> DataFrame:
    """Read one CSV file, or every ``*.csv`` file of a folder, under the declared listing schema.

    An unquoted empty field is NULL and a quoted empty field is the empty string.
    """
    df = spark.read.options(**dict(CSV_OPTIONS, emptyValue=_EMPTY)).schema(LISTING_WIRE).csv(path)
    cols = []
    for c in schemas.LISTING_COLUMNS:
        v = F.col(schemas.WIRE_NAMES[c])
        if schemas.LISTING[c].dataType == schemas.S:
            v = F.when(v == F.lit(_EMPTY), F.lit("")).otherwise(v)
        cols.append(v.alias(c))
    if not with_source_file:
        return df.select(*cols)
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)\.csv(/[^/]+)?$", 1)
    stem = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return df.select(stem.alias("source_file"), *cols)


def write_listings(rows: DataFrame, root: str) -> str:
    """Write listing rows as a headed CSV folder in place of the one at ``root``."""
    staged = _staging(root)
    to_wire(rows).write.options(**CSV_OPTIONS).csv(staged)
    return versioned.put_in_place(rows.sparkSession, staged, root)


def export_per_file(rows: DataFrame, root: str) -> str:
    """Write one headed ``<source_file>.csv`` per listing file, in ``line_no`` order, in place of ``root``.

    A file's rows are written by one task, as one search's results are few.  The export appears
    under its name only when it is complete.
    """
    spark = rows.sparkSession
    staged = _staging(root)
    ordered = rows.repartition("source_file").sortWithinPartitions("source_file", "line_no")
    wire = ordered.select("source_file", *[F.col(c).alias(schemas.WIRE_NAMES[c]) for c in schemas.LISTING_COLUMNS])
    wire.write.partitionBy("source_file").options(**CSV_OPTIONS).csv(f"{staged}/_parts")
    fs, base, jvm = versioned.file_system(spark, f"{staged}/_parts")
    for folder in fs.listStatus(base):
        name = folder.getPath().getName()
        if folder.isDirectory() and name.startswith("source_file="):
            part = next(s.getPath() for s in fs.listStatus(folder.getPath()) if s.getPath().getName().endswith(".csv"))
            fs.rename(part, jvm.org.apache.hadoop.fs.Path(staged, unquote(name[len("source_file="):]) + ".csv"))
    return versioned.put_in_place(spark, staged, root)


def _staging(root: str) -> str:
    return f"{root.rstrip('/')}-writing-{versioned.new_stamp()}"


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``.csv`` directly in ``path`` with the file stem as ``source_file``."""
    return read_listings(spark, f"{path.rstrip('/')}/*.csv", with_source_file=True)
