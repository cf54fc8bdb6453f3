"""Work that needs the messages of a link in order: what came before, and which version of a record holds.

A chain store can own a large share of the messages, so no step takes all messages of a link as one
group.  Messages are put in order within ranges of offsets; only one value per link and range is
carried on to the next range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from foodlens import workspace
from foodlens.schemas import RESTAURANT_COLUMNS

#: Offsets per range; the messages of one link in one range are one group.
OFFSET_RANGE = 100_000
_FIELDS = [c for c in RESTAURANT_COLUMNS if c != "link"]


def with_previous(rows: DataFrame, value: Column, name: str, offset_range: int = OFFSET_RANGE) -> DataFrame:
    """Add ``name``: ``value``, a struct, of the link's row with the next smaller msg_offset; NULL for the first."""
    ranged = rows.withColumns({"_range": F.floor(F.col("msg_offset") / offset_range), "_value": value})
    last = ranged.groupBy("link", "_range").agg(F.max_by("_value", "msg_offset").alias("_last"))
    carried = last.select("link", "_range", F.lag("_last").over(Window.partitionBy("link").orderBy("_range")).alias("_carried"))
    own = F.lag("_value").over(Window.partitionBy("link", "_range").orderBy("msg_offset"))
    found = ranged.withColumn("_own", own).join(carried, ["link", "_range"])
    return found.select(*rows.columns, F.coalesce("_own", "_carried").alias(name))


def record_versions(decoded: DataFrame, offset_range: int = OFFSET_RANGE) -> DataFrame:
    """One row per version of every link's record, with the messages between which it held.

    A version starts with the link's first valid message and with every one that differs from the
    message before it; NULL equals NULL.  ``to_offset`` is where the next version starts.
    """
    record = F.struct(*_FIELDS)
    valid = decoded.where("valid AND link IS NOT NULL").select("link", "msg_offset", "arrived_at", *_FIELDS)
    compared = with_previous(valid, record, "previous", offset_range)
    starts = (~record.eqNullSafe(F.col("previous"))).cast("bigint")
    marked = compared.select("*", F.floor(F.col("msg_offset") / offset_range).alias("range"), starts.alias("starts")).drop("previous")
    marked = workspace.materialize(marked, "restaurant_history", "marked")

    earlier = Window.partitionBy("link").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = marked.groupBy("link", "range").agg(F.sum("starts").alias("n")).select(
        "link", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("starts").over(Window.partitionBy("link", "range").orderBy("msg_offset"))
    numbered = marked.withColumn("own", so_far).join(before, ["link", "range"]).withColumn(
        "version", F.col("before") + F.col("own"))

    first = F.min_by(F.struct("arrived_at", *_FIELDS), "msg_offset").alias("first")
    versions = numbered.groupBy("link", "version").agg(
        F.min("msg_offset").alias("from_offset"), F.count(F.lit(1)).alias("messages"), first)
    versions = workspace.materialize(versions, "restaurant_history", "versions")
    following = versions.select("link", (F.col("version") - 1).alias("version"), F.col("from_offset").alias("to_offset"))
    return versions.join(following, ["link", "version"], "left").select(
        "link", "version", "from_offset", "to_offset", F.col("first.arrived_at").alias("valid_from"), "messages",
        *(F.col(f"first.{c}").alias(c) for c in _FIELDS))
