"""Link near-duplicate embeddings with an epsilon grid order join.

Unit vectors whose cosine is at least a threshold lie within a fixed distance of each other.  The
vectors are projected on their leading principal directions, where distances can only shrink, and
sorted by the grid cells of that width.  A run of the sorted vectors is a block with a bounding
box of cells.  Block pairs are found by descending from wide intervals of blocks to single ones,
skipping every pair whose boxes are more than a cell apart (Böhm et al., "Epsilon Grid Order",
2001).  Only the pairs left are compared vector by vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from foodlens.llm.components import connected_components
from foodlens.workspace import materialize

DIRECTIONS = 4
BLOCK_VECTORS = 2048
FANOUT = 16
#: Blocks on each side of the square of pairs that one task compares.
SQUARE = 8
#: Rows of one side compared at a time within a task.
STRIP = 256


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = 0.95) -> DataFrame:
    """Count the links of each vector and name its component.

    Two vectors are linked when their cosine in double precision is at least ``cosine`` (above
    0).  Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable, itself included) and ``kept`` (the id is its
    component's).  A vector that is NULL, empty or zero, holds NULL or non-finite numbers, or has
    a NULL id links with nothing; vectors of different lengths never link.  Equal vectors are
    compared once, whatever their number.  Other columns are ignored.
    """
    rows = materialize(_read_vectors(vectors, id_col, vector_col), "vector_links", "rows")
    classes = (rows.where("code is not null").groupBy("code")
               .agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")))
    classes = materialize(classes, "vector_links", "classes")
    blocks = materialize(_blocks(classes, cosine), "vector_links", "blocks")
    found = materialize(_compare(blocks, _near_blocks(blocks), cosine), "vector_links", "links")
    merged = materialize(connected_components(found.where("other is not null"), "rep", "other"),
                         "vector_links", "merged")
    linked = found.groupBy("rep").agg(F.sum("weight").alias("linked"))
    known = (classes.join(linked, "rep", "left").join(merged.withColumnRenamed("node", "rep"), "rep", "left")
             .select("code", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "rep").alias("component")))
    known = materialize(known, "vector_links", "known")
    component = F.coalesce("component", "id")
    return rows.join(known, "code", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def _read_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, code): the vector's doubles as bytes, or NULL where it can't link."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for owner, vector in zip(batch.column(0), batch.column(1)):
                numbers = None
                if owner.is_valid and vector.is_valid and len(vector.values) and not vector.values.null_count:
                    numbers = vector.values.to_numpy(zero_copy_only=False) + 0.0
                    if not np.isfinite(numbers).all() or not numbers.any():
                        numbers = None
                codes.append(None if numbers is None else numbers.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], ["id", "code"])

    return rows.mapInArrow(encode, f"id {id_type}, code binary")


def _unit(codes: list[bytes]) -> np.ndarray:
    """Vectors of one length as unit rows; scaled first so that squares stay finite."""
    rows = np.frombuffer(b"".join(codes), np.float64).reshape(len(codes), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _principal_directions(classes: DataFrame) -> dict[int, np.ndarray]:
    """The leading principal directions for every vector length.

    Each task adds its vectors to one second-moment matrix per length; only these are shuffled.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, (_, unit, _) in _by_width(batch.column(0).to_pylist()).items():
                sums[width] = sums.get(width, 0) + unit.T @ unit
        for width, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([width] * width, pa.int32()), pa.array(range(width), pa.int32()), pa.array(list(total))],
                ["width", "line", "sums"])

    lines = classes.select("code").mapInArrow(moments, "width int, line int, sums array<double>")
    cells = lines.select("width", "line", F.posexplode("sums")).groupBy("width", "line", "pos").agg(F.sum("col").alias("s"))
    found: dict[int, np.ndarray] = {}
    for width, line, pos, total in cells.collect():
        found.setdefault(width, np.zeros((width, width)))[line, pos] = total
    return {width: np.linalg.eigh(m)[1][:, ::-1][:, :DIRECTIONS] for width, m in found.items()}


def _by_width(codes: list[bytes]) -> dict[int, tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Group vectors by length: their places in the list, unit rows and codes."""
    widths = np.array([len(c) // 8 for c in codes])
    groups = {}
    for width in np.unique(widths):
        places = np.flatnonzero(widths == width)
        own = [codes[i] for i in places]
        groups[int(width)] = places, _unit(own), own
    return groups


def _blocks(classes: DataFrame, cosine: float) -> DataFrame:
    """Sort the distinct vectors in epsilon grid order and cut them into blocks."""
    directions = _principal_directions(classes)
    reach = math.sqrt(max(0.0, 2 - 2 * cosine)) * (1 + 1e-9) + 1e-9
    id_type = classes.schema["rep"].dataType.simpleString()

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_pylist()
            cells = np.zeros((len(codes), DIRECTIONS), dtype=np.int32)
            for width, (places, unit, _) in _by_width(codes).items():
                spots = np.floor(unit @ directions[width] / reach)
                cells[places, :spots.shape[1]] = spots
            widths = pa.array([len(c) // 8 for c in codes], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, widths, pa.array(list(cells), pa.list_(pa.int32()))],
                                             [*batch.schema.names, "width", "cells"])

    located = classes.mapInArrow(locate, f"code binary, rep {id_type}, copies bigint, width int, cells array<int>")
    order = ["width", *(F.col("cells")[i] for i in range(DIRECTIONS)), "rep"]
    ordered = located.repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        names = ["code", "rep", "copies", "width", "cells"]
        held: dict[str, list] = {name: [] for name in names}

        def close() -> pa.RecordBatch:
            cells = np.array(held["cells"], dtype=np.int32)
            return pa.RecordBatch.from_pydict({
                "task": pa.array([task], pa.int32()), "number": pa.array([number], pa.int32()),
                "width": pa.array(held["width"][:1], pa.int32()),
                "low": pa.array([cells.min(axis=0)]), "high": pa.array([cells.max(axis=0)]),
                "reps": pa.array([held["rep"]]), "copies": pa.array([held["copies"]], pa.list_(pa.int64())),
                "codes": pa.array([b"".join(held["code"])], pa.binary())})

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held["code"] and (len(held["code"]) >= BLOCK_VECTORS or row[3] != held["width"][0]):
                    yield close()
                    number += 1
                    held = {name: [] for name in names}
                for name, value in zip(names, row):
                    held[name].append(value)
        if held["code"]:
            yield close()

    cut_blocks = ordered.mapInArrow(cut, f"task int, number int, width int, low array<int>, high array<int>, "
                                         f"reps array<{id_type}>, copies array<bigint>, codes binary")
    stored = materialize(cut_blocks, "vector_links", "cut")
    place = F.row_number().over(Window.orderBy("task", "number")) - 1
    return stored.join(stored.select("task", "number", place.cast("long").alias("block")), ["task", "number"])


def _near_blocks(blocks: DataFrame) -> DataFrame:
    """(x, y) with x <= y for all blocks that may hold vectors within reach of each other."""
    leaves = materialize(blocks.select("block", "width", "low", "high"), "vector_links", "boxes")
    count = leaves.count()
    height = max(1, math.ceil(math.log(max(count, 2), FANOUT)))

    def level(step: int) -> DataFrame:
        sides = [f(F.col(name)[i]).alias(f"{name}{i}") for i in range(DIRECTIONS)
                 for f, name in ((F.min, "low"), (F.max, "high"))]
        return (leaves.groupBy(F.floor(F.col("block") / FANOUT ** step).alias("node"))
                .agg(F.min("width").alias("width0"), F.max("width").alias("width1"), *sides)
                .withColumn("parent", F.floor(F.col("node") / FANOUT)))

    pairs = level(height).select(F.col("node").alias("x"), F.col("node").alias("y"))
    for step in range(height - 1, -1, -1):
        nodes = materialize(level(step), "vector_links", f"level_{step}")
        left, right = nodes.alias("l"), nodes.alias("r")
        near = (F.col("l.node") <= F.col("r.node")) & (F.col("l.width0") <= F.col("r.width1")) & (
            F.col("r.width0") <= F.col("l.width1"))
        one_width = (F.col("l.width0") == F.col("l.width1")) & (F.col("r.width0") == F.col("r.width1"))
        for i in range(DIRECTIONS):
            apart = (F.col(f"l.low{i}") > F.col(f"r.high{i}") + 1) | (F.col(f"r.low{i}") > F.col(f"l.high{i}") + 1)
            near = near & ~(one_width & apart)
        pairs = (pairs.join(left, F.col("x") == F.col("l.parent"))
                 .join(right, (F.col("y") == F.col("r.parent")) & near)
                 .select(F.col("l.node").alias("x"), F.col("r.node").alias("y")))
        pairs = materialize(pairs, "vector_links", f"pairs_{step}")
    return pairs


def _compare(blocks: DataFrame, pairs: DataFrame, cosine: float) -> DataFrame:
    """(rep, weight, other): links of each vector within a pair of blocks.

    ``weight`` is the number of rows linked, ``other`` a linked vector; together the (rep, other)
    rows of a pair connect whatever its links connect.  The pairs of ``SQUARE`` by ``SQUARE`` blocks
    are compared by one task, so a block is sent once per square and not once per pair.
    """
    id_type = blocks.schema["reps"].dataType.elementType.simpleString()
    square = [F.floor(F.col(side) / SQUARE).alias(f"square_{side}") for side in "xy"]
    placed = pairs.select(*square, "x", "y")
    partners = placed.groupBy("square_x", "square_y", F.col("x").alias("block")).agg(F.collect_list("y").alias("partners"))
    others = placed.select("square_x", "square_y", F.col("y").alias("block")).distinct()
    sent = others.join(partners, ["square_x", "square_y", "block"], "full_outer").join(
        blocks.select("block", "reps", "copies", "codes"), "block")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in batches:
            for block, partners, reps, copies, codes in zip(*(batch[name] for name in ("block", "partners", "reps", "copies", "codes"))):
                held[block.as_py()] = (partners.as_py() or [], reps.as_py(), copies.values.to_numpy().astype(float),
                                       _block_units(codes, reps))
        for x, (partners, reps_x, copies_x, left) in held.items():
            for y in partners:
                _, reps_y, copies_y, right = held[y]
                near = np.empty((len(left), len(right)), dtype=bool)
                for at in range(0, len(left), STRIP):
                    near[at:at + STRIP] = left[at:at + STRIP] @ right.T >= cosine
                same = x == y
                if same:
                    np.fill_diagonal(near, False)
                if not near.any():
                    continue
                weights = [near @ copies_y]
                if not same:
                    weights.append(near.T @ copies_x)
                names = reps_x if same else reps_x + reps_y
                weight = np.concatenate(weights).astype(np.int64)
                other = _spanning(near, same)
                own = np.flatnonzero(weight)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[i] for i in own]), pa.array(weight[own]),
                     pa.array([names[other[i]] for i in own])], ["rep", "weight", "other"])

    return sent.groupBy("square_x", "square_y").applyInArrow(links, f"rep {id_type}, weight bigint, other {id_type}")


def _block_units(codes: pa.Scalar, reps: pa.Scalar) -> np.ndarray:
    data = codes.as_buffer().to_pybytes()
    width = len(data) // len(reps.values)
    return _unit([data[i:i + width] for i in range(0, len(data), width)])


def _spanning(near: np.ndarray, same: bool) -> np.ndarray:
    """For every row (and column, unless both are the ``same`` vectors) one member of its component."""
    rows, columns = near.shape
    start = 0 if same else rows
    root = np.arange(rows if same else rows + columns)
    done_rows, done_columns = np.zeros(rows, bool), np.zeros(columns, bool)
    for first in np.flatnonzero(near.any(axis=1)):
        if done_rows[first]:
            continue
        fresh = np.array([first])
        while len(fresh):
            done_rows[fresh] = True
            root[fresh] = first
            reached = near[fresh].any(axis=0) & ~done_columns
            done_columns |= reached
            root[start + np.flatnonzero(reached)] = first
            if same:
                fresh = np.flatnonzero(reached & ~done_rows)
            else:
                fresh = np.flatnonzero(near[:, reached].any(axis=1) & ~done_rows)
    return root
