"""JSON-lines documents loaded into a document table keyed by line number.

Loading numbers every line 0, 1, 2, ... in file order, keeps the lines that are one JSON
object, and upserts them by id into a versioned table: an existing id is replaced, other ids
stay, so loading the same file again leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens.functions.codec import is_object
from foodlens.operators.tables import assign_ordinal_ids
from foodlens.sources import versioned

DOCUMENT_SCHEMA = "id bigint, doc string"


def upsert_by_id(current: DataFrame | None, new: DataFrame, key: str = "id") -> DataFrame:
    if current is None:
        return new
    return current.join(new.select(key), key, "left_anti").unionByName(new)


def load_documents(spark: SparkSession, path: str, table: str, report: str | None = None) -> DataFrame:
    """Load a JSON-lines file (or folder of part files) into the document table at ``table``.

    Returns the table after the load.  The number of lines read, loaded and skipped goes to
    ``report`` (default: ``<table>_report``).
    """
    lines = assign_ordinal_ids(spark.read.text(path))
    checked = lines.select("id", F.col("value").alias("doc"), is_object("value").alias("ok"))
    counts = checked.agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("ok").alias("documents"), F.count_if(~F.col("ok")).alias("skipped")
    )
    docs = checked.filter("ok").select("id", "doc")
    merged = upsert_by_id(versioned.read_current(spark, table), docs)
    written = versioned.replace(merged, table)
    versioned.write_version(counts, report or f"{table.rstrip('/')}_report")
    return written


def read_json_lines(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """One JSON document per line, non-ASCII text kept.

    With a schema the documents are parsed into columns; without one each line stays an
    opaque ``value`` string, to be parsed or validated later.
    """
    if schema is None:
        return spark.read.text(path)
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
