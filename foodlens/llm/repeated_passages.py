"""Remove passages that already occur in an earlier document.

A passage is a window of consecutive words.  Hashing the window at every word would move more
data than the texts themselves, so short anchors are hashed first, and only at places whose
number modulo a period lies in a difference cover: any two positions have a common offset below
the period that brings both into the cover, so documents that share a window always share an
anchor inside it.  Windows are then hashed only around anchors that several documents have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from foodlens.llm.text_hash import slices, split_words, window_hashes
from foodlens.workspace import materialize

#: Perfect difference sets: every number below the period is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (1, 5, 11, 24, 25, 27)}


def drop_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = 50) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words known from a smaller id.

    A window is known when its exact word sequence also starts in a document with a smaller id;
    this is judged on the texts as given, not on what is left of them.  Returns one row per input
    row: the id, ``n_words``, ``n_removed`` and ``text`` (the words kept, joined by one space;
    NULL counts as empty).  Documents shorter than a window are kept whole.  Rows that repeat an
    id lose nothing to each other.  A document with a NULL id neither loses words nor takes them
    from others.
    """
    period = max(p for p in COVERS if p == 1 or p <= 0.65 * window)
    width = window - period + 1
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    anchors = texts.mapInArrow(_anchors(period, width), f"hash bigint, id {id_type}, version bigint, place int")
    anchors = anchors.where("id is not null")
    shared = materialize(_in_several_documents(anchors), "repeated_passages", "anchors")
    spots = (anchors.join(shared.select("hash"), "hash").groupBy("id", "version")
             .agg(F.collect_list("place").alias("places")))
    near = texts.join(spots, ["id", "version"]).select("id", "version", "text", "places")
    windows = materialize(near.mapInArrow(_windows(window, width), anchors.schema), "repeated_passages", "windows")

    known = materialize(_in_several_documents(windows), "repeated_passages", "known")
    covered = (windows.join(known, "hash").where("id > first").groupBy("id", "version")
               .agg(F.collect_list("place").alias("places")))
    rows = texts.join(covered, ["id", "version"], "left").select("id", "text", "places")
    return rows.mapInArrow(_remove(window, id_col), f"`{id_col}` {id_type}, n_words bigint, n_removed bigint, text string")


def _in_several_documents(places: DataFrame) -> DataFrame:
    """(hash, first): hashes that occur in more than one document, with the smallest id."""
    return (places.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
            .where("first < last").select("hash", "first"))


def _place_rows(batch: pa.RecordBatch, rows: list[np.ndarray], hashes: list[np.ndarray], places: list[np.ndarray],
                ) -> pa.RecordBatch:
    owner = pa.array(np.concatenate(rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(hashes).view(np.int64)), batch.column(0).take(owner), batch.column(1).take(owner),
         pa.array(np.concatenate(places).astype(np.int32))], ["hash", "id", "version", "place"])


def _anchors(period: int, width: int):
    cover = np.isin(np.arange(period), COVERS[period])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(2)):
                words = split_words(part)
                hashes = window_hashes(words.hashes, width)
                counts = np.diff(words.first)
                row = np.repeat(np.arange(len(counts)), counts)[:len(hashes)]
                place = np.arange(len(hashes)) - words.first[row]
                chosen = np.flatnonzero(cover[place % period] & (place <= counts[row] - width))
                yield _place_rows(batch, [row[chosen] + part.first], [hashes[chosen]], [place[chosen]])

    return find


def _windows(window: int, width: int):
    """Hash all windows that contain one of the row's places."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(2)):
                words = split_words(part)
                hashes = window_hashes(words.hashes, window)
                rows, found, places = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                for row in range(part.first, part.last):
                    first, end = words.first[row - part.first:row - part.first + 2]
                    starts = end - first - window + 1
                    if starts <= 0:
                        continue
                    spots = batch.column(3)[row].values.to_numpy(zero_copy_only=False)
                    place = np.flatnonzero(_covered(np.maximum(spots - (window - width), 0), spots + 1, starts))
                    rows.append(np.full(len(place), row))
                    found.append(hashes[first + place])
                    places.append(place)
                yield _place_rows(batch, rows, found, places)

    return find


def _covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in one of the half-open ranges."""
    change = np.bincount(np.minimum(starts, length), minlength=length + 1)
    change = change - np.bincount(np.minimum(ends, length), minlength=length + 1)
    return np.cumsum(change)[:length] > 0


def _remove(window: int, id_col: str):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                words = text.as_buffer().to_pybytes().split()
                totals.append(len(words))
                if places.is_valid:
                    starts = places.values.to_numpy(zero_copy_only=False)
                    drop = _covered(starts, starts + window, len(words)).tolist()
                    words = [word for word, gone in zip(words, drop) if not gone]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                [id_col, "n_words", "n_removed", "text"])

    return keep
