"""Mix document sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words.  Its documents are all taken the same whole number of
times, and a balanced sample of them once more.  The sample starts from equal fractional
inclusion probabilities and moves them along directions that change neither the expected number
of documents nor the expected number of words, until they are 0 or 1 (Deville and Tillé,
"Efficient balanced sampling: the cube method", 2004).  A source that fits one block is decided at
once.  Of a larger one, the longest documents are decided first, so that all others can balance
them; those are moved in blocks, and the few that each block leaves undecided go on to the next round.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from foodlens.workspace import materialize

BLOCK_DOCUMENTS = 4096
_UNDECIDED = 1e-9
_MOVED = "source string, row long, draw long, size long, chance double"


def word_count(text: str) -> F.Column:
    """Number of runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rotating_weights(sources: DataFrame, source_col: str = "source", cycle: int = 3) -> DataFrame:
    """Give the sources weights 1, 2, ... ``cycle``, repeating, in code point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last()))
    return sources.select(source_col).distinct().select(source_col, ((place - 1) % cycle + 1).alias("weight"))


def source_targets(totals: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Share all words of ``totals`` (source, weight, source_size) out by weight.

    A target stops at ``most_repeats`` times its source's size; what is left over is shared again
    by weight among the others, until no target is above its limit.  Returns the input columns
    and ``target``.
    """
    limit = most_repeats * F.col("source_size")
    everything = totals.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, None
    while True:
        at_limit = F.lit(share) * F.col("weight") >= limit if full is not None else F.lit(False)
        row = totals.agg(
            F.sum(F.when(at_limit, limit).otherwise(0)).alias("fixed"),
            F.sum(F.when(~at_limit, F.col("weight"))).alias("weight"),
            F.count(F.when(at_limit, 1)).alias("full")).first()
        if row["full"] == full or not row["weight"]:
            break
        full, share = row["full"], (everything - row["fixed"]) / row["weight"]
    return totals.withColumn("target", F.least(F.lit(share) * F.col("weight"), limit.cast("double")))


def mix_sources(documents: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", most_repeats: int = 3) -> DataFrame:
    """Decide how often the mix takes each document.

    ``weights`` holds one row (source, weight) per source; a source without one, or with a weight
    that is not positive, is not taken.  NULL is a source of its own.  Returns one row per input
    row: the id, ``size`` (words), ``source_size``, ``target`` and ``taken`` (words taken, repeats
    counted; always a multiple of the size).  Documents without words are never taken.  Ids and
    texts alone settle the draws, so equal rows give equal output in any order and file layout;
    rows that repeat an id are decided one by one.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                            word_count(text_col).alias("size"), F.xxhash64(id_col, text_col).alias("draw"),
                            F.monotonically_increasing_id().alias("row"))
    rows = materialize(rows, "mixing", "sizes")
    totals = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("documents"))
    named = weights.select(F.col(source_col).alias("name"), "weight")
    totals = totals.join(named, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
    totals = totals.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)))
    targets = materialize(source_targets(totals, most_repeats), "mixing", "targets")
    picked = _balanced_sample(rows, targets)
    plan = targets.select(F.col("source").alias("name"), "source_size", "target", _ratio().alias("ratio"))
    times = F.floor("ratio") + F.coalesce("extra", F.lit(0))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("name"))).join(picked, "row", "left")
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * times).cast("long").alias("taken")))


def _ratio() -> F.Column:
    return F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)


def _balanced_sample(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """(row, extra = 1) for every document that is taken once more than its source's others.

    Fewer than ``BLOCK_DOCUMENTS`` documents can each hold more than that fraction of their
    source's words, so the long documents of any source fit one block.
    """
    chance = _ratio() - F.floor(_ratio())
    plan = targets.select(F.col("source").alias("name"), chance.alias("chance"), "documents", "source_size").where("chance > 0")
    large = F.col("documents") > BLOCK_DOCUMENTS
    long = F.col("size") * BLOCK_DOCUMENTS > F.col("source_size")
    sized = rows.where("size > 0")
    first = _with_plan(sized, plan).where(~large | long)
    landed = materialize(first.groupBy("source").applyInPandas(_land, _MOVED), "mixing", "landed")
    picked = _picked(landed)
    if plan.where(large).isEmpty():
        return picked
    plan = materialize(_after_long(plan.where(large), landed), "mixing", "plan")
    open_rows = _with_plan(sized, plan).where(~long)
    while not plan.isEmpty():
        blocks = F.ceil(F.col("documents") / BLOCK_DOCUMENTS)
        dealt = open_rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("draw"), "blocks"))
        moved = materialize(dealt.groupBy("source", "block").applyInPandas(_move, _MOVED), "mixing", "moved")
        picked = picked.unionByName(_picked(moved))
        undecided = moved.where("chance > 0 and chance < 1")
        left = undecided.groupBy(F.col("source").alias("name")).agg(F.count(F.lit(1)).alias("documents"))
        plan = materialize(left, "mixing", "left")
        open_rows = undecided.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    return picked


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("name")))
            .select("source", "row", "draw", "size", "chance", "documents", "source_size"))


def _picked(moved: DataFrame) -> DataFrame:
    return moved.where(F.col("chance") == 1.0).select("row", F.lit(1).alias("extra"))


def _after_long(plan: DataFrame, landed: DataFrame) -> DataFrame:
    """Give the other documents of each source the chance that makes up for its long ones."""
    done = landed.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"), F.sum(F.col("size") * F.col("chance")).alias("taken"))
    n, words, taken = (F.coalesce(name, F.lit(0)) for name in ("n", "words", "taken"))
    chance = (F.col("chance") * F.col("source_size") - taken) / (F.col("source_size") - words)
    return plan.join(done, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "name", F.greatest(F.lit(0.0), F.least(F.lit(1.0), chance)).alias("chance"),
        (F.col("documents") - n).alias("documents"), "source_size")


def _move(block: pd.DataFrame) -> pd.DataFrame:
    """Decide a source's last block completely, and of any other one all but a few documents."""
    blocks = int(block["blocks"].iloc[0])
    return _land(block) if blocks == 1 else _fly(block, max(2, BLOCK_DOCUMENTS // 2 // blocks))


def _fly(block: pd.DataFrame, kept: int) -> pd.DataFrame:
    """Move the probabilities of a block until at most two of them are fractions.

    Its ``kept`` smallest documents stay as they are, to balance what is left of all blocks.
    """
    block = block.sort_values(["size", "draw"], ascending=[False, True]).reset_index(drop=True)
    size, chance = block["size"].to_numpy(float), block["chance"].to_numpy(float).copy()
    chance[:-kept] = flight(size[:-kept], chance[:-kept])
    return block.assign(chance=chance)[["source", "row", "draw", "size", "chance"]]


def _land(block: pd.DataFrame) -> pd.DataFrame:
    """Decide all documents of a block, so that the words taken come close to those expected.

    The larger half goes first.  Its at most two fractions are rounded, and the words this gains
    or loses move the chances of the smaller documents, which are then landed the same way.
    """
    block = block.sort_values(["size", "draw"], ascending=[False, True]).reset_index(drop=True)
    size, chance = block["size"].to_numpy(float), block["chance"].to_numpy(float).copy()
    wanted, start = chance @ size, 0
    while start < len(size):
        end = min(len(size), start + max(2, (len(size) - start) // 2))
        chance[start:end] = flight(size[start:end], chance[start:end])
        rest = start + np.flatnonzero((chance[start:end] > 0) & (chance[start:end] < 1))
        due = wanted - chance @ size + chance[rest] @ size[rest]
        chance[rest] = min(product((0.0, 1.0), repeat=len(rest)), key=lambda pick: abs(np.dot(pick, size[rest]) - due))
        if end < len(size):
            chance[end:] = np.clip(chance[end:] + (wanted - chance @ size) / size[end:].sum(), 0.0, 1.0)
        start = end
    return block.assign(chance=chance)[["source", "row", "draw", "size", "chance"]]


def flight(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Fix all but two probabilities at 0 or 1, keeping their sum and the expected size.

    Three open documents always leave one direction that keeps both totals: the cross product of
    (1, 1, 1) and their sizes.  A step along it, forward or back so that the probabilities hold
    on average, fixes at least one of the three, and the next document takes its place.
    """
    result = chance.copy()
    draws = np.random.default_rng(len(size) + 1).random(2 * len(size) + 3).tolist()
    sizes, open_units, at = size.tolist(), [], 0
    chances = chance.tolist()
    for unit in range(len(sizes)):
        open_units.append(unit)
        while len(open_units) == 3:
            a, b, c = open_units
            step = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
            if not any(step):
                step = (1.0, -1.0, 0.0)
            forward = min(_room(chances[u], s) for u, s in zip(open_units, step) if s)
            back = min(_room(chances[u], -s) for u, s in zip(open_units, step) if s)
            move = forward if draws[at % len(draws)] * (forward + back) < back else -back
            at += 1
            for u, s in zip(open_units, step):
                p = chances[u] + move * s
                chances[u] = 0.0 if p < _UNDECIDED else 1.0 if p > 1 - _UNDECIDED else p
            open_units = [u for u in open_units if 0.0 < chances[u] < 1.0]
    result[:] = chances
    return result


def _room(chance: float, step: float) -> float:
    return (1 - chance) / step if step > 0 else chance / -step
