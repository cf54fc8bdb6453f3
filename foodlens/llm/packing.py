"""Pack token pieces into fixed-length sequences by bulk-synchronous best fit.

Pieces are placed from the longest to the shortest, each into the open sequence with the smallest
gap that still holds it.  Pieces of one length, and sequences with one gap, are interchangeable,
so a round places all pieces of a length at once: it looks up the next larger gap, hands the
pieces out by their rank, updates the gaps and repeats.  The rounds need only the number of
pieces per length, which is at most ``capacity`` numbers whatever the size of the corpus.  All
tasks take part in sorting the pieces by length, which ranks them, and in placing them.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from foodlens.llm.rows import unused_name
from foodlens.llm.tokens import open_tokenizer
from foodlens.workspace import materialize

#: ``monotonically_increasing_id`` keeps the row's place in its task in this many lower bits.
TASK_BITS = 33


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole documents and pack them into sequences of at most ``capacity`` tokens.

    Each document is its token ids followed by ``end_id``; NULL counts as empty.  Only documents
    longer than a sequence are cut, into full pieces and a rest.  Returns one row per piece: the
    id, ``piece``, ``start`` (tokens of the document before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  Rows that repeat an id, and NULL ids, are packed like others.
    """
    return pack_pieces(token_pieces(documents, tokenizer, capacity, end_id, id_col, text_col), capacity)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str,
                 text_col: str) -> DataFrame:
    """(id, piece, start, length, ids_crc32) for every piece of at most ``capacity`` tokens."""
    rows = documents.select(id_col, F.encode(F.coalesce(text_col, F.lit("")), "utf-8").alias("text"))
    id_type = rows.schema[0].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = open_tokenizer(tokenizer)
        for batch in batches:
            owner, found = [], []
            for row, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_buffer().to_pybytes()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    owner.append(row)
                    found.append((piece, at // 4, len(own) // 4, zlib.crc32(own)))
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), *columns],
                                                 [id_col, "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(cut, f"`{id_col}` {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_pieces(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    A piece whose length is NULL or outside that range gets NULL for both.
    """
    ranked, size, place = _sort_by_length(pieces, capacity, length_col)
    # The rows are sorted, so this has at most one row per length and one more per task.
    task = F.shiftright(place, TASK_BITS).cast("int")
    counts = ranked.groupBy(task, size).count().collect()
    sizes = np.zeros(capacity + 1, dtype=np.int64)
    in_task = np.zeros(max((t for t, _, _ in counts), default=-1) + 1, dtype=np.int64)
    for number, length, n in counts:
        sizes[length] += n
        in_task[number] += n
    before_task = np.cumsum(in_task) - in_task
    longer = sizes[::-1].cumsum()[::-1] - sizes
    steps = best_fit_rounds(sizes, capacity)
    located = _locate(steps, before_task, longer)(F.col(size), F.col(place))
    at = unused_name(ranked, "at")
    placed = ranked.select(*pieces.columns, located.alias(at))
    return placed.select(*pieces.columns, f"{at}.sequence_id", f"{at}.offset")


def best_fit_rounds(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Place ``sizes[n]`` pieces of each length n; one result row per bulk step.

    A row (length, rank, sequence, offset, each) says: from ``rank`` on, pieces of this length go
    into consecutive sequences from ``sequence``, ``each`` of them side by side from ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    occupied = opened = 0
    steps = []

    def leave(gap: int, first: int, count: int) -> None:
        nonlocal occupied
        if gap and count:
            gaps[gap].append((first, count))
            occupied |= 1 << gap

    for length in range(capacity, 0, -1):
        rank, left = 0, int(sizes[length])
        while left:
            fitting = occupied >> length
            if not fitting:
                new = -(-left // (capacity // length))
                leave(capacity, opened, new)
                opened += new
                continue
            gap = length + (fitting & -fitting).bit_length() - 1
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                occupied &= ~(1 << gap)
            each = gap // length
            full, part = min(count, left // each), 0
            if full < count:
                part = left - full * each
                leave(gap, first + full + bool(part), count - full - bool(part))
            steps.append((length, rank, first, capacity - gap, each))
            leave(gap - each * length, first, full)
            leave(gap - part * length, first + full, int(bool(part)))
            rank += full * each + part
            left -= full * each + part
    return np.array(steps, dtype=np.int64).reshape(-1, 5)


def _sort_by_length(pieces: DataFrame, capacity: int, length_col: str) -> tuple[DataFrame, str, str]:
    """Store the pieces from long to short, with the names of two new columns.

    The first is the length, 0 where it is not valid; the second holds the task in its upper bits
    and the row's place in that task below them.  Pieces of one length may spread over many tasks.
    """
    stored = materialize(pieces, "packing", "pieces")
    size, tie, place = (unused_name(pieces, name) for name in ("size", "tie", "place"))
    length = F.when(F.col(length_col).between(1, capacity), F.col(length_col)).otherwise(0).cast("int")
    keyed = stored.select("*", length.alias(size), F.monotonically_increasing_id().alias(tie))
    ordered = keyed.orderBy(F.desc(size), tie).drop(tie)
    return materialize(ordered.select("*", F.monotonically_increasing_id().alias(place)), "packing", "sorted"), size, place


def _locate(steps: np.ndarray, before_task: np.ndarray, longer: np.ndarray) -> Callable[..., Column]:
    """A function that looks up every piece's step by its length and its rank among equal lengths."""
    length, rank, sequence, offset, each = steps[np.lexsort((steps[:, 1], steps[:, 0]))].T
    begins = np.searchsorted(length, np.arange(len(longer) + 1))

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def locate(sizes: pa.Array, places: pa.Array) -> pa.Array:
        own, at = (c.to_numpy(zero_copy_only=False) for c in (sizes, places))
        ranks = before_task[at >> TASK_BITS] + (at & (1 << TASK_BITS) - 1) - longer[own]
        found = np.zeros((2, len(own)), dtype=np.int64)
        for size in np.unique(own[own > 0]):
            here = own == size
            first, last = begins[size], begins[size + 1]
            step = first + np.searchsorted(rank[first:last], ranks[here], "right") - 1
            local = ranks[here] - rank[step]
            found[:, here] = sequence[step] + local // each[step], offset[step] + local % each[step] * size
        return pa.StructArray.from_arrays([pa.array(v, mask=own == 0) for v in found], ["sequence_id", "offset"])

    return locate
