"""Find stretches of text that repeat themselves, word for word, at least twice in a row.

The words of a text are read once, in order.  A word that also stands ``lag`` words earlier
continues a match on that lag's diagonal; a diagonal whose match is long enough is a run with period
``lag``.  Only few diagonals ever matter: a run of at least ``min_length`` words holds a match of half
that many words, so a diagonal is opened only where that many words recur, and only at the match's
first word.  A match is followed to its end at once, and its run is emitted there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from foodlens.llm.text_hash import window_hashes

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def collapse_periodic_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_length: int = 12) -> DataFrame:
    """Report the periodic runs of every text and cut each down to its first period.

    Words are separated by ASCII white space and numbered from 0.  A run is a longest stretch of at
    least ``min_length`` words, and two periods, in which words ``period`` apart are equal; the
    period is the smallest such number.  Returns one row per input row: the id, ``n_words``,
    ``runs`` (start, length and period, in that order) and ``text``: the words, joined by one
    space, that no run holds beyond its first period.  NULL and empty texts have no words and no
    runs.  Repeated and NULL ids are treated one by one; other columns are ignored.  A task holds
    one text at a time.
    """
    rows = documents.select(id_col, F.encode(F.coalesce(text_col, F.lit("")), "utf-8").alias("text"))
    id_type = rows.schema[0].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, texts = [], [], []
            for text in batch.column(1):
                words = text.as_buffer().to_pybytes().split()
                runs = find_runs(words, min_length)
                counts.append(len(words))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                if runs:
                    keep = np.ones(len(words), dtype=bool)
                    for start, length, period in runs:
                        keep[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, run_type),
                 pa.array(texts, pa.binary()).cast(pa.string())], [id_col, "n_words", "runs", "text"])

    return rows.mapInArrow(read, f"`{id_col}` {id_type}, n_words bigint, runs array<{RUN}>, text string")


def find_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, ascending."""
    width = (min_length + 1) // 2
    if len(words) < max(min_length, 2):
        return []
    numbers: dict = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    keys = window_hashes(ids.astype(np.uint64), width)
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return []
    places = np.flatnonzero(np.isin(keys, repeated))
    before = np.append(-1, ids)[places]

    # Places of one group of words lie together, and among them those after the same word.
    by_left = np.lexsort((places, before, keys[places]))
    grouped = places[by_left]
    new_key = np.append(True, np.diff(keys[grouped]) != 0)
    new_left = new_key | np.append(True, np.diff(before[by_left]) != 0)
    bounds = np.empty((len(places), 4), dtype=np.int64)
    for column, opens in ((0, new_key), (1, new_left)):
        edges = np.append(np.flatnonzero(opens), len(grouped))
        number = np.cumsum(opens) - 1
        bounds[by_left, column], bounds[by_left, 3 - column] = edges[number], edges[number + 1]

    order, grouped = ids.tolist(), grouped.tolist()
    runs: list[tuple[int, int, int]] = []
    current: list[tuple[int, int, int]] = []
    for place, (first, own, other, last) in zip(places.tolist(), bounds.tolist()):
        current = [run for run in current if run[0] + run[1] > place]
        # Diagonals to places after the same word were opened further to the left.
        for a, b in ((first, own), (other, last)):
            if a == b:
                continue
            for lag in _open_diagonals(order, place, grouped[a:b], min_length):
                if any(lag % run[2] == 0 and place - lag >= run[0] for run in current):
                    continue  # a multiple of a period that holds here already
                matched = _match_length(ids, place - lag, place)
                if matched >= max(min_length - lag, lag):
                    runs.append((place - lag, lag + matched, lag))
                    current.append(runs[-1])
    return sorted(runs)


def _open_diagonals(order: list[int], place: int, starts: list[int], min_length: int) -> Iterator[int]:
    """Lags from ``place`` back to ``starts`` whose match may last long enough."""
    room = len(order) - place
    for start in starts:
        lag = place - start
        if 0 < lag <= room:
            need = max(min_length - lag, lag)
            if need <= room and order[place + need - 1] == order[start + need - 1]:
                yield lag


def _match_length(ids: np.ndarray, left: int, right: int) -> int:
    """How many words from ``left`` on equal those from ``right`` on."""
    done, step = 0, 32
    while right + done < len(ids):
        ahead = ids[right + done:right + done + step]
        differ = np.flatnonzero(ids[left + done:left + done + len(ahead)] != ahead)
        if len(differ):
            return done + int(differ[0])
        done += len(ahead)
        step *= 2
    return done
