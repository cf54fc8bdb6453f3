"""Tables that are replaced by writing a new version next to the old one.

A table root holds complete versions ``v=<stamp>-<id>``; each is a normal Parquet folder with
Spark's ``_SUCCESS`` marker.  Readers take the newest complete version, so replacing a table
never deletes anything and a writer that dies half-way leaves the current version intact.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def versions(spark: SparkSession, root: str) -> list[str]:
    """Complete versions under ``root``, oldest first."""
    fs, p, jvm = file_system(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(name)
    return [f"{root.rstrip('/')}/{n}" for n in sorted(out)]


def current(spark: SparkSession, root: str) -> str | None:
    vs = versions(spark, root)
    return vs[-1] if vs else None


def put_in_place(spark: SparkSession, staged: str, target: str) -> str:
    """Give a finished folder its final name; an older folder there is set aside, not deleted."""
    target = target.rstrip("/")
    fs, path, jvm = file_system(spark, target)
    if fs.exists(path):
        fs.rename(path, jvm.org.apache.hadoop.fs.Path(f"{target}-replaced-{new_stamp()}"))
    fs.mkdirs(path.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), path):
        raise OSError(f"could not move {staged} to {target}")
    return target


def new_stamp() -> str:
    """Version names sort by creation time; the suffix keeps concurrent writers apart."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the newest version of the table at ``root``; returns its path."""
    path = f"{root.rstrip('/')}/v={new_stamp()}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    path = current(spark, root)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def replace(df: DataFrame, root: str) -> DataFrame:
    """Write a new version and return it read back (the lineage ends at the written files)."""
    path = write_version(df, root)
    return df.sparkSession.read.parquet(path)
