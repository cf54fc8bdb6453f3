"""Generic table operators: projection with wire names, constants, NULL filters, unions,
latest-wins merges, previews and gap-free line numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from foodlens.schemas import NO_DATA, UNRATED, WIRE_NAMES


def project_columns(df: DataFrame, mapping: dict[str, str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Rename (old -> new) and drop columns; dropping an absent column does nothing."""
    out = df.withColumnsRenamed(mapping or {})
    return out.drop(*(drop or []))


def to_wire_names(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({k: v for k, v in WIRE_NAMES.items() if k in df.columns})


def from_wire_names(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({v: k for k, v in WIRE_NAMES.items() if v in df.columns})


def add_constant(df: DataFrame, name: str, value) -> DataFrame:
    return df.withColumn(name, F.lit(value))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with NULL (or NaN) in any column."""
    return df.na.drop("any")


def keep_rated(df: DataFrame, rating: str = "rating") -> DataFrame:
    """Drop unrated rows ('_._'), and rows with a NULL rating with them."""
    return df.filter(F.col(rating) != UNRATED)


def drop_placeholder_comments(df: DataFrame, comment: str = "comment") -> DataFrame:
    return df.filter(F.col(comment) != NO_DATA)


def union_aligned(dfs: list[DataFrame]) -> DataFrame:
    """Bag union on the first input's columns, matched by name; extra columns are dropped."""
    cols = dfs[0].columns
    return reduce(lambda a, b: a.unionByName(b.select(*cols)), dfs[1:], dfs[0])


def concat_results(dfs: list[DataFrame]) -> DataFrame:
    """Bag union over the union of all columns; a missing column is NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs[1:], dfs[0])


def merge_latest(dfs: list[DataFrame], key: str) -> DataFrame:
    """One row per key; a row of a later input wins over an earlier one."""
    tagged = concat_results([d.withColumn("_input", F.lit(i)) for i, d in enumerate(dfs)])
    values = [c for c in tagged.columns if c not in (key, "_input")]
    best = F.max_by(F.struct(*values), F.col("_input")).alias("v")
    return tagged.groupBy(key).agg(best).select(key, "v.*")


def head_rows(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a total order (each task forwards only its own top ``n``)."""
    return df.orderBy(*(order_by or df.columns)).limit(n)


def assign_ordinal_ids(lines: DataFrame, id_col: str = "id") -> DataFrame:
    """Number the rows of a file scan 0, 1, 2, ... in file order, with no gaps.

    Rows keep their scan position: within one file split they are contiguous inside a task, so
    the position is the row's monotonically increasing id minus the split's first one.  Splits
    are counted (one row per split, a small table), their cumulative sizes give each split's
    first id, and that offset is joined back.  No global sort and no single-task window over
    the rows themselves.  ``lines`` must come straight from a file read.
    """
    scan = lines.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = scan.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_mid0"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = scan.join(offsets, ["_file", "_block"])
    ident = (F.col("_start") + F.col("_mid") - F.col("_mid0")).alias(id_col)
    return numbered.select(ident, *lines.columns)
