"""Recover speaker roles in plain-text transcripts and render them as chat turns.

Each line of a transcript is observed through its speaker marker ("User:", "**Bot**:", "Anna:",
none), whether a blank line stands before it, whether it asks something, and its length.  A hidden
Markov model explains the lines by roles and by whether a line opens a turn; the Viterbi path gives
the most likely turns.  The model is fitted by counting labelled lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

ROLES = ("system", "user", "assistant")
#: Names that speakers go by, lower case.
MARKERS = {
    "system": {"system", "context", "instructions", "system prompt"},
    "user": {"user", "human", "question", "q", "customer", "prompter", "me", "you"},
    "assistant": {"assistant", "ai", "bot", "answer", "a", "agent", "model", "response"},
}
_KNOWN = {name: place + 1 for place, role in enumerate(ROLES) for name in MARKERS[role]}
_MARKER = re.compile(r"^[\s#*<|\[>(]*([^\W\d_](?:[\w .'-]{0,28}\w)?)[\s*|\])>]*(?::(?!//)[\s*]*|(?<=[|\]>])\s*)")
#: How many values each observation takes: marker kind (none, a known role, first or second new
#: name, any other), blank line before, question, length.
_SIZES = (7, 2, 2, 4)
_STATES = [(role, opens) for role in range(len(ROLES)) for opens in (True, False)]


class Line(NamedTuple):
    """A non-blank line with the blank lines before it, the name it starts with, and what follows that."""

    whole: str
    name: str | None
    body: str


def observe(text: str) -> tuple[list[Line], np.ndarray]:
    """The non-blank lines, and one row of observations for each."""
    names: dict[str, int] = {}
    lines, seen, blank = [], [], ""
    for line in re.split(r"\r\n|[\r\n]", text):
        if not line.strip():
            blank += line + "\n"
            continue
        found, kind = _MARKER.match(line), 0
        if found:
            name = found[1].lower()
            kind = _KNOWN.get(name) or min(6, 4 + names.setdefault(name, len(names)))
        seen.append((kind, int(bool(blank)), int(line.rstrip().endswith("?")), min(3, len(line) // 80)))
        lines.append(Line(blank + line, found and found[1].lower(), line[found.end():] if found else line))
        blank = ""
    return lines, np.array(seen, dtype=np.int64).reshape(-1, len(_SIZES))


def _speakers(names: list[str | None]) -> set[str | None]:
    """Which of the names that turns open with are speakers.

    A name that is none of the usual ones and opens a single turn, where others open without any, is
    taken for text, such as "Ingredients: flour".
    """
    return {name for name in names if name in _KNOWN or names.count(name) > 1 or None not in names}


def fit_transcript_model(labelled: DataFrame, text_col: str = "text", states_col: str = "states") -> np.ndarray:
    """Count transitions and observations over transcripts with known lines.

    ``states_col`` holds one string per non-blank line: the role, with a "+" where the line opens
    a turn.  Transcripts whose number of states differs from their lines, or with other roles, are
    ignored.  Only the counts reach the driver; they are the same few hundred numbers for any input.
    """
    names = {f"{ROLES[role]}{'+' if opens else ''}": i for i, (role, opens) in enumerate(_STATES)}
    size = len(_start_counts())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for text, states in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                path = [names.get(s) for s in states or []]
                _, seen = observe(text or "")
                if path and None not in path and len(path) == len(seen):
                    _add(total, np.array(path), seen)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], ["place", "n"])

    counts = labelled.select(text_col, states_col).mapInArrow(count, "place int, n double")
    model = _start_counts()
    for place, n in counts.groupBy("place").agg(F.sum("n")).collect():
        model[place] += n
    return model


def _offsets() -> list[int]:
    """Where the tables for first states, transitions and each observation begin."""
    n = len(_STATES)
    return np.cumsum([0, n, n * n, *(n * size for size in _SIZES)]).tolist()


def _start_counts() -> np.ndarray:
    """Small counts for everything possible; only a line of the same role continues a turn.

    Known speaker names are least expected inside a turn.
    """
    start = np.full(_offsets()[-1], 0.1)
    for i, (role, opens) in enumerate(_STATES):
        if not opens:
            start[i] = 1e-9
            names = _offsets()[2] + i * _SIZES[0]
            start[names + 1:names + 4] = 0.01
            for j, (before, _) in enumerate(_STATES):
                if before != role:
                    start[len(_STATES) * (1 + j) + i] = 1e-9
    return start


def _add(total: np.ndarray, path: np.ndarray, seen: np.ndarray) -> None:
    first, moves, *tables = _offsets()[:-1]
    total[first + path[0]] += 1
    np.add.at(total, moves + path[:-1] * len(_STATES) + path[1:], 1)
    for table, size, values in zip(tables, _SIZES, seen.T):
        np.add.at(total, table + path * size + values, 1)


def _log_tables(model: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    bounds = _offsets()
    n = len(_STATES)
    tables = [model[a:b].reshape(-1, (b - a) // n if i else n) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]
    first, moves, *seen = [np.log(t / t.sum(axis=1, keepdims=True)) for t in tables]
    return first[0], moves, seen


def viterbi(first: np.ndarray, moves: np.ndarray, chances: np.ndarray) -> list[int]:
    """The most likely states for the rows of ``chances`` (log probability of a line by state)."""
    score, back = first + chances[0], []
    for line in chances[1:]:
        ways = score[:, None] + moves
        back.append(ways.argmax(axis=0))
        score = ways.max(axis=0) + line
    path = [int(score.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def format_transcripts(transcripts: DataFrame, model: np.ndarray, id_col: str = "conv_id", text_col: str = "text",
                       template: str = "<|{role}|>\n{text}\n") -> DataFrame:
    """Split transcripts into turns and render them.

    Returns one row per input row: the id, ``turns`` (role and text), and ``rendered``, where each
    turn fills ``template``.  Only a line that opens a turn loses its speaker's name; the others keep
    their text, indentation and the blank lines before them.  NULL, empty and blank texts have no turns and render as the empty
    text.  A text without any marker still gets the turns that the model finds likeliest.  Repeated
    rows and ids are formatted one by one; other columns are ignored.
    """
    first, moves, tables = _log_tables(model)
    rows = transcripts.select(id_col, F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = rows.schema[0].dataType.simpleString()
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                lines, seen = observe(text)
                turns: list[tuple[str, list[str]]] = []
                if lines:
                    path = viterbi(first, moves, sum(t[:, seen[:, i]].T for i, t in enumerate(tables)))
                    speakers = _speakers([line.name for state, line in zip(path, lines) if _STATES[state][1]])
                    for state, line in zip(path, lines):
                        role, opens = _STATES[state]
                        if opens or not turns:
                            turns.append((ROLES[role], []))
                        turns[-1][1].append(line.body if opens and line.name in speakers else line.whole)
                found.append([{"role": role, "text": "\n".join(own).strip("\r\n")} for role, own in turns])
            rendered = ["".join(template.format(**turn) for turn in turns) for turns in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, turn_type), pa.array(rendered, pa.string())],
                                             [id_col, "turns", "rendered"])

    return rows.mapInArrow(parse, f"`{id_col}` {id_type}, turns array<struct<role: string, text: string>>, rendered string")
