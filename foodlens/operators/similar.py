"""Restaurants with nearly the same aspect scores, by an exact nearest-neighbour join.

Equal score vectors are compared once.  The vectors of a city are sorted along a Z-order curve and
cut into blocks.  Neighbours within its own block tell how far a block has to look, and only
blocks whose bounding boxes lie that near are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from foodlens.schemas import SCORE_COLUMNS
from foodlens.workspace import materialize

#: Blocks hold at most two to this power vectors.
BLOCK_BITS = 9
#: Distances are rounded to this many decimals before they are compared.
DECIMALS = 6
_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"


def nearest_by_scores(restaurants: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` restaurants of the same city whose aspect scores are nearest to each restaurant's.

    ``restaurants`` has one row per ``link``, with ``city`` and the five scores as text; rows
    without a city or with a score that is not a number are left out.  ``distance`` is the sum of
    squared differences; equal distances are ordered by link.
    """
    usable = reduce(lambda a, b: a & b, (F.col(c).rlike(_NUMBER) for c in SCORE_COLUMNS), F.col("city").isNotNull())
    scores = F.array(*(F.col(c).try_cast("double") for c in SCORE_COLUMNS))
    rated = materialize(restaurants.where(usable).select("link", "city", scores.alias("scores")), "similar", "rated")
    blocks = materialize(_blocks(rated, k), "similar", "blocks")
    found = _pairs(blocks).mapInArrow(_nearest(k), "city string, scores array<double>, distance double, link string")
    order = Window.partitionBy("city", "scores").orderBy("distance", "link")
    near = (found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
            .groupBy("city", "scores").agg(F.sort_array(F.collect_list(F.struct("distance", "link"))).alias("near")))
    others = F.slice(F.filter("near", lambda other: other.link != F.col("link")), 1, k)
    listed = rated.join(near, ["city", "scores"]).select("link", "city", F.posexplode(others).alias("at", "other"))
    return listed.select("link", (F.col("at") + 1).alias("rank"), F.col("other.link").alias("similar_link"), "city",
                         F.col("other.distance").alias("distance"))


def _curve(scores: Column) -> Column:
    """Place on a Z-order curve: the upper bits of all scores, then the next ones, and so on."""
    cells = [F.least(scores[i] * 25, F.lit(255.0)).cast("bigint") for i in range(len(SCORE_COLUMNS))]
    return reduce(add, (F.shiftleft(F.shiftright(cell, bit).bitwiseAND(F.lit(1)), len(cells) * bit + i)
                        for i, cell in enumerate(cells) for bit in range(8)))


def _blocks(rated: DataFrame, k: int) -> DataFrame:
    """(city, block, scores, links, low, high, reach): neighbouring score vectors side by side.

    No answer needs more than the first ``k + 1`` links of one vector.
    """
    same = Window.partitionBy("city", "scores").orderBy("link")
    vectors = (rated.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1)
               .groupBy("city", "scores").agg(F.sort_array(F.collect_list("link")).alias("links")))
    placed = vectors.orderBy("city", _curve(F.col("scores")), "scores").select(
        "*", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block"))
    axes = range(len(SCORE_COLUMNS))
    blocks = materialize(placed, "similar", "vectors").groupBy("city", "block").agg(
        F.collect_list(F.struct("scores", "links")).alias("members"),
        F.array(*(F.min(F.col("scores")[i]) for i in axes)).alias("low"),
        F.array(*(F.max(F.col("scores")[i]) for i in axes)).alias("high"))

    @F.arrow_udf("double")
    def reach(scores: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array([_reach(_matrix(s.values), n.values.to_numpy(), k + 1) for s, n in zip(scores, counts)], pa.float64())

    blocks = blocks.select("city", "block", "members.scores", "members.links", "low", "high")
    return blocks.withColumn("reach", reach("scores", F.transform("links", F.size)))


def _matrix(scores: pa.ListArray) -> np.ndarray:
    return scores.flatten().to_numpy().reshape(len(scores), -1)


def _distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.round(((some[:, None, :] - others[None, :, :]) ** 2).sum(axis=2), DECIMALS)


def _reach(scores: np.ndarray, counts: np.ndarray, k: int) -> float:
    """The distance within which every vector of a block has ``k`` links of that block."""
    if counts.sum() < k:
        return float("inf")
    distances = _distances(scores, scores)
    order = np.argsort(distances, axis=1)
    enough = (np.cumsum(counts[order], axis=1) >= k).argmax(axis=1)
    rows = np.arange(len(scores))
    return float(distances[rows, order[rows, enough]].max())


def _pairs(blocks: DataFrame) -> DataFrame:
    """Each block with every block of its city that can hold neighbours; itself included."""
    boxes = blocks.select("city", "block", "low", "high", "reach")
    other = boxes.select("city", F.col("block").alias("other"), F.col("low").alias("from"), F.col("high").alias("to"))
    gaps = (F.greatest(F.col("low")[i] - F.col("to")[i], F.col("from")[i] - F.col("high")[i], F.lit(0.0))
            for i in range(len(SCORE_COLUMNS)))
    apart = reduce(add, (gap * gap for gap in gaps))
    near = boxes.join(other, "city").where(apart <= F.col("reach") + 10.0 ** -DECIMALS).select("city", "block", "other")
    members = blocks.select("city", F.col("block").alias("other"), F.col("scores").alias("other_scores"), "links")
    return near.join(blocks.select("city", "block", "scores"), ["city", "block"]).join(members, ["city", "other"])


def _nearest(k: int):
    """For each vector of a block, the first ``k + 1`` links of the other block by distance and link.

    A batch holds many blocks, so only one pair of them at a time leaves its Arrow form.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for city, own, others, links in zip(*(batch[c] for c in ("city", "scores", "other_scores", "links"))):
                distances, names = _distances(_matrix(own.values), _matrix(others.values)), links.as_py()
                last = min(k, distances.shape[1] - 1)
                limits = np.partition(distances, last, axis=1)[:, last]
                rows = []
                for place, (away, limit) in enumerate(zip(distances, limits)):
                    found = sorted((away[i], link) for i in np.flatnonzero(away <= limit) for link in names[i])
                    rows += [(place, distance, link) for distance, link in found[:k + 1]]
                places, found, near = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([city.as_py()] * len(rows), pa.string()), own.values.take(pa.array(places)),
                     pa.array(found, pa.float64()), pa.array(near, pa.string())], ["city", "scores", "distance", "link"])

    return compare
