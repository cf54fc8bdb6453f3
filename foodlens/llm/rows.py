"""Row identity for tables whose own ids may be missing or repeated."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window, functions as F

from foodlens.workspace import materialize


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def column_named(df: DataFrame, name: str) -> str:
    """The spelling of the column that Spark reads as ``name``."""
    return name if name in df.columns else next(c for c in df.columns if c.lower() == name.lower())


def number_rows(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """``df`` with a unique number per row, and the number's column.

    Rows read from files are numbered by file and place in the file, which stay the same however
    often they are read; such a ``df`` may be filtered, but must not repeat rows of the files.
    Rows from elsewhere are stored first, because computing them again could deal them out
    differently.
    """
    name, path = unused_name(df, "row_number"), unused_name(df, "file_path")
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(name))
    except AnalysisException:
        return materialize(df.withColumn(name, F.monotonically_increasing_id()), job, "rows"), name
    files = placed.select(path).distinct().withColumn("file_number", F.row_number().over(Window.orderBy(path)))
    files = materialize(files.withColumnRenamed(path, "file"), job, "files")
    number = F.col("file_number") * F.lit(1 << 40) + F.col(name)
    return placed.join(files, F.col(path) == F.col("file")).select(*df.columns, number.alias(name)), name
