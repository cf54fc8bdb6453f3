"""Exact duplicate documents through content-defined chunks.

A document's text is cut into chunks where a rolling hash of its last bytes hits a pattern, so
equal passages give equal chunks.  Each document becomes a recipe: the ordered list of its
chunk identifiers.  Only recipes are shuffled and compared; the texts are read once and never
move, however long they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from foodlens.llm.text_hash import mix, slices
from foodlens.workspace import materialize

CHUNK_BYTES = 2048
MAX_CHUNK_BYTES = 65536
_WINDOW = 32
_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def normalized_text(text: str) -> F.Column:
    """The text with every run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_exact_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      id_bytes: int = 8) -> DataFrame:
    """Group documents with equal normalised texts and keep the smallest id of each group.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Texts that are empty, NULL or only white space differ as their normalised
    forms do (NULL equals empty).  Rows that repeat an id with the same text are all marked
    kept.  A NULL id never stays while its group has another id; in a group of NULL ids only,
    ``keep_id`` is NULL and nothing is kept.  Other columns are ignored.

    ``id_bytes`` is the length of a chunk identifier, cut from the chunk's SHA-256.  All
    identifiers are verified against the full digests first; if two different chunks share one,
    recipes of full digests are compared instead.
    """
    recipes = materialize(chunk_recipes(documents, id_col, text_col, id_bytes), "exact_dedup", "recipes")
    recipe = "chunk_ids" if _identifiers_are_unique(recipes) else "digests"
    groups = recipes.groupBy(recipe).agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = materialize(groups.where("group_size > 1"), "exact_dedup", "groups")
    single = F.col("group_size").isNull()
    return recipes.join(groups, recipe, "left").select(
        F.col("id").alias(id_col),
        F.when(single, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.when(single, F.col("id").isNotNull()).otherwise(F.col("id") == F.col("keep_id")),
                   F.lit(False)).alias("kept"),
        "text_sha256",
    )


def chunk_recipes(documents: DataFrame, id_col: str, text_col: str, id_bytes: int = 8) -> DataFrame:
    """(id, text_sha256, chunk_ids, digests): the ordered chunks of each normalised text."""
    text = normalized_text(text_col)
    rows = documents.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", F.sha2(F.encode("text", "utf-8"), 256).alias("text_sha256"), "text")
    id_type = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = [], []
            for part in slices(batch.column(2)):
                for body in _chunks(part.data, part.offsets):
                    full = [hashlib.sha256(chunk).digest() for chunk in body]
                    digests.append(full)
                    ids.append([int.from_bytes(d[:id_bytes], "little", signed=True) for d in full])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(ids, pa.list_(pa.int64())),
                 pa.array(digests, pa.list_(pa.binary()))], ["id", "text_sha256", "chunk_ids", "digests"])

    return rows.mapInArrow(cut, f"id {id_type}, text_sha256 string, chunk_ids array<bigint>, digests array<binary>")


def _chunks(data: np.ndarray, offsets: np.ndarray) -> Iterator[list[memoryview]]:
    """The chunks of every row.  A cut depends on the 32 bytes before it, all of the same row."""
    rolling = _GEAR[data]
    span = 1
    while span < _WINDOW:
        rolling[span:] += rolling[:-span] << np.uint32(span)
        span *= 2
    cuts = np.flatnonzero((rolling >> np.uint32(8)) % np.uint32(CHUNK_BYTES) == 0) + 1
    view = memoryview(np.ascontiguousarray(data))
    first = np.searchsorted(cuts, offsets[:-1] + _WINDOW, "left")
    last = np.searchsorted(cuts, offsets[1:], "left")
    for start, end, a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), first.tolist(), last.tolist()):
        row, begin = [], start
        for cut in [*cuts[a:b].tolist(), end]:
            while cut - begin > MAX_CHUNK_BYTES:
                row.append(view[begin:begin + MAX_CHUNK_BYTES])
                begin += MAX_CHUNK_BYTES
            if cut > begin:
                row.append(view[begin:cut])
            begin = cut
        yield row


def _identifiers_are_unique(recipes: DataFrame) -> bool:
    chunks = recipes.select(F.explode(F.arrays_zip("chunk_ids", "digests")).alias("c"))
    seen = chunks.groupBy(F.col("c.chunk_ids").alias("chunk_id")).agg(
        F.min("c.digests").alias("low"), F.max("c.digests").alias("high"))
    return seen.where("low <> high").isEmpty()
