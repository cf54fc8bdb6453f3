"""Text quality scores from a support vector machine over naive Bayes features.

A text is described by which character trigrams occur in it, by how many of its word bigrams are
one word twice, and by its length.  Each indicator is scaled by the log ratio of its naive Bayes
class probabilities, and a linear model with hinge loss is fitted on the scaled indicators by dual coordinate descent (Wang and Manning, "Baselines and Bigrams", 2012;
Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM", 2008).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from foodlens.llm.text_hash import slices, split_words

#: Most labelled rows that the model is fitted on; the rows with the smallest id hashes are taken.
TRAINING_ROWS = 20_000
#: Characters fall into 64 classes: small letters, each ASCII mark, and one class each for
#: capitals, digits, spaces, other controls, and first and later bytes of other characters.
_CLASS = np.full(256, 63, dtype=np.int32)
_CLASS[:128] = 29
_CLASS[ord("a"):ord("z") + 1] = np.arange(26)
_CLASS[ord("A"):ord("Z") + 1] = 26
_CLASS[ord("0"):ord("9") + 1] = 27
_CLASS[ord(" ")] = 28
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
_CLASS[_MARKS] = np.arange(30, 30 + len(_MARKS))
_CLASS[192:] = 62
_FIRST_REPEAT = 64 ** 3
_FIRST_LENGTH = _FIRST_REPEAT + 8
N_FEATURES = _FIRST_LENGTH + 16
#: Shares of words that repeat the word before them, from which a text has one more feature.
_REPEAT_SHARES = np.array([0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.6, 0.8])


def score_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", training_rows: int = TRAINING_ROWS, threshold: float = 0.3,
                  score_col: str = "score", predicted_col: str = "predicted") -> DataFrame:
    """Add a score (0 to 1, higher: label 1 is likelier) and a 0/1 prediction to every document.

    The model learns from at most ``training_rows`` rows of ``labels`` (id, label 0 or 1); rows
    with other labels, NULLs or ids without a document are ignored.  With no example of one of
    the classes every score is the share of label 1 (0.5 without any example).  Only the text
    decides a score; NULL counts as empty, and all columns of ``documents`` are kept, except that
    columns named like the two new ones are replaced.
    """
    model = fit_quality_model(documents, labels, id_col, text_col, label_col, training_rows)
    score = _scorer(model)(F.coalesce(F.col(text_col), F.lit("")))
    others = [c for c in documents.columns if c.lower() not in (score_col.lower(), predicted_col.lower())]
    scored = documents.select(*others, score.alias(score_col))
    return scored.withColumn(predicted_col, (F.col(score_col) >= threshold).cast("int"))


def fit_quality_model(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                      training_rows: int) -> np.ndarray:
    """Feature weights, followed by the intercept and slope that turn a margin into a score."""
    sample = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col), F.col(label_col).cast("int"))
              .dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(training_rows))
    texts = documents.select(id_col, F.coalesce(text_col, F.lit("")).alias("text"))
    rows = (texts.join(F.broadcast(sample.toDF("labelled", "label")), F.col(id_col) == F.col("labelled"))
            .select(F.xxhash64(id_col).alias("place"), "label", "text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f.astype(np.int32).tobytes() for f in text_features(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             ["place", "label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(place, label, np.frombuffer(found, np.int32)) for batch in batches
                    for place, label, found in zip(*(c.to_pylist() for c in batch.columns))]
        examples.sort(key=lambda e: (e[0], e[1], e[2].tobytes()))
        model = train([e[2] for e in examples], np.array([e[1] for e in examples], dtype=int))
        yield pa.RecordBatch.from_arrays([pa.array([model.astype(np.float32).tobytes()], pa.binary())], ["model"])

    found = rows.mapInArrow(describe, "place bigint, label int, features binary")
    fitted = found.repartition(1).mapInArrow(fit, "model binary").first()
    return np.frombuffer(fitted["model"], np.float32)


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of every text, as indexes below ``N_FEATURES``."""
    seen = np.zeros(_FIRST_REPEAT, dtype=bool)
    for part in slices(column):
        kind = _CLASS[part.data]
        grams = (kind[:-2] << 12) + (kind[1:-1] << 6) + kind[2:]
        words = split_words(part)
        twice = np.append(0, np.cumsum(words.hashes[1:] == words.hashes[:-1]))
        for row, (start, end) in enumerate(zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist())):
            own = grams[start:max(start, end - 2)]
            seen[own] = True
            found = np.unique(own) if len(own) < 4000 else np.flatnonzero(seen)
            seen[found] = False
            first, last = words.first[row], words.first[row + 1]
            share = (twice[last - 1] - twice[first]) / (last - first - 1) if last - first > 1 else 0.0
            repeats = np.flatnonzero(share >= _REPEAT_SHARES) + _FIRST_REPEAT
            length = _FIRST_LENGTH + min(15, (end - start).bit_length())
            yield np.concatenate([found, repeats, [length]])


def train(features: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12) -> np.ndarray:
    """Fit the model on the texts' feature lists; see ``fit_quality_model`` for the result."""
    share = float(labels.mean()) if len(labels) else 0.5
    model = np.zeros(N_FEATURES + 2)
    if share in (0.0, 1.0) or not len(labels):
        model[-2] = np.log((share + 1e-3) / (1 - share + 1e-3))
        return model
    counts = np.ones((2, N_FEATURES))
    for label, found in zip(labels, features):
        counts[label, found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    held = np.arange(len(labels)) % 5 == 4
    weights = _descend(features, labels, ratio, np.flatnonzero(~held), cost, passes)
    margins = np.array([weights[f].sum() / np.sqrt(len(f)) for f, h in zip(features, held) if h])
    offset, slope = _calibrate(margins, labels[held])
    model[:-2] = weights
    model[-2:] = offset, slope
    return model


def _descend(features: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, rows: np.ndarray,
             cost: float, passes: int) -> np.ndarray:
    """Dual coordinate descent for the hinge loss over ratio-scaled indicators of unit length."""
    weights = np.zeros(N_FEATURES)
    signs = np.where(labels == 1, 1.0, -1.0)
    balance = np.where(labels == 1, 0.5 / max((labels == 1).mean(), 1e-6), 0.5 / max((labels == 0).mean(), 1e-6))
    scaled = {i: ratio[features[i]] / np.sqrt(len(features[i])) for i in rows}
    curve = {i: float(v @ v) + 1e-12 for i, v in scaled.items()}
    dual = np.zeros(len(labels))
    rng = np.random.default_rng(7)
    for _ in range(passes):
        for i in rng.permutation(rows):
            found, values = features[i], scaled[i]
            gradient = signs[i] * (weights[found] @ values) - 1
            new = min(max(dual[i] - gradient / curve[i], 0.0), cost * balance[i])
            if new != dual[i]:
                weights[found] += (new - dual[i]) * signs[i] * values
                dual[i] = new
    return weights * ratio


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve through held-out margins (Platt scaling)."""
    target = np.where(labels == 1, 1 - 1 / ((labels == 1).sum() + 2), 1 / ((labels == 0).sum() + 2))
    inputs = np.stack([np.ones(len(margins)), margins], axis=1)
    curve = np.array([0.0, 1.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        spread = inputs.T * (chance * (1 - chance)) @ inputs + 1e-3 * np.eye(2)
        curve = curve - np.linalg.solve(spread, inputs.T @ (chance - target) + 1e-3 * (curve - [0.0, 1.0]))
    return float(curve[0]), float(max(curve[1], 1e-6))


def _scorer(model: np.ndarray):
    weights, offset, slope = model[:-2], float(model[-2]), float(model[-1])

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = np.array([weights[f].sum(dtype=np.float64) / np.sqrt(len(f)) for f in text_features(texts)])
        return pa.array(1 / (1 + np.exp(-np.clip(offset + slope * margins, -30, 30))), pa.float64())

    return score
