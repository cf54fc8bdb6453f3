"""Fingerprint texts by the phrases that a Lempel-Ziv parse cuts them into.

The parse reads words and closes a phrase with the first word that makes it new, as LZ78 does when it
fills its dictionary.  Texts that would help to compress each other share phrases (Raff and Nicholas,
"An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance", 2017).  A fingerprint holds
the smallest value of the phrase set under each of ``SAMPLES`` hash functions, so the share of places
in which two fingerprints agree estimates the share of phrases that their texts have in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from foodlens.llm.text_hash import mix, slices, split_words

SAMPLES = 128
#: Hexadecimal digits kept of each smallest value.
DIGITS = 4

_BASE, _WRAP = 0x9E3779B97F4A7C15, (1 << 64) - 1
_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))
_FACTORS = (_SEEDS | np.uint64(1)).astype(np.uint32)
_SHIFTS = (_SEEDS >> np.uint64(32)).astype(np.uint32)


def phrase_fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text: ``SAMPLES`` numbers of ``DIGITS`` hexadecimal digits.

    It depends on the words and their order, not on the white space between them, so equal texts
    have equal fingerprints.  A text without words, or NULL, has an empty fingerprint.
    """

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = []
        for part in slices(texts):
            words = split_words(part)
            hashes = words.hashes.tolist()
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                found.append(smallest_values(phrases(hashes[a:b])))
        return pa.array(found, pa.string())

    return fingerprint(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def phrases(words: list[int]) -> set[int]:
    """Hashes of the phrases of a sequence of word hashes; the last one may be cut short."""
    found: set[int] = set()
    phrase = 0
    for word in words:
        phrase = (phrase * _BASE + word) & _WRAP
        if phrase not in found:
            found.add(phrase)
            phrase = 0
    return found


def smallest_values(found: set[int]) -> str:
    """The set's smallest value under every hash function, as text."""
    if not found:
        return ""
    values = (mix(np.fromiter(found, np.uint64, len(found))) >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(values), 256):
        np.minimum(lowest, (values[start:start + 256, None] * _FACTORS + _SHIFTS).min(axis=0), out=lowest)
    # The low digits of the smallest values are still spread evenly.
    return (lowest & np.uint32(16 ** DIGITS - 1)).astype(">u2").tobytes().hex()


def likeness(left: Column | str, right: Column | str) -> Column:
    """The share of phrases that two texts have in common, from 0 to 1, by their fingerprints.

    Both must be columns of the table already, not calls of ``phrase_fingerprint``.  Two empty fingerprints are alike, an empty one and another are not; NULL gives NULL.
    """
    left, right = (F.col(c) if isinstance(c, str) else c for c in (left, right))
    number = lambda text, i: F.substring(text, i * DIGITS + 1, F.lit(DIGITS))
    same = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: number(left, i) == number(right, i))
    return (F.when(left == right, F.lit(1.0)).when((left == "") | (right == ""), F.lit(0.0))
            .otherwise(F.size(same) / F.lit(float(SAMPLES))))
