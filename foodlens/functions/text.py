"""Text expressions over Vietnamese names and review comments.

Every function here returns a Spark ``Column``.  All but ``nfc`` are native expressions covered
by whole-stage code generation; ``nfc`` is an Arrow-batched pandas UDF, because Spark has no
built-in Unicode normalisation.
"""

from __future__ import annotations

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F

from foodlens.schemas import COMMENT_SEP, NO_DATA

# The 32 ASCII punctuation marks; each becomes one space when text is cleaned.
PUNCTUATION = string.punctuation

# Vowels of the Vietnamese alphabet with their ASCII base letter, and the five tone marks
# (acute, grave, hook above, tilde, dot below).  Bare vowels, each vowel with each tone
# mark, and the letter đ make the 67 non-ASCII lower-case letters that folding removes.
VOWEL_BASES = {"a": "a", "ă": "a", "â": "a", "e": "e", "ê": "e", "i": "i",
               "o": "o", "ô": "o", "ơ": "o", "u": "u", "ư": "u", "y": "y"}
TONE_MARKS = ["́", "̀", "̉", "̃", "̣"]


def _folding_table() -> tuple[str, str]:
    src, dst = [], []
    for vowel, base in VOWEL_BASES.items():
        forms = [vowel] + [unicodedata.normalize("NFC", vowel + mark) for mark in TONE_MARKS]
        for form in forms:
            if form != base:
                assert len(form) == 1, form
                src.append(form)
                dst.append(base)
    src.append("đ")
    dst.append("d")
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _folding_table()
assert len(FOLD_FROM) == 67

# Characters Python's str.strip() removes: Unicode white space and the four ASCII separators.
_OUTER_SPACE = r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fold_accents(col: Column | str) -> Column:
    """Lower-case, then map each precomposed Vietnamese letter to its ASCII base letter.

    Combining marks, punctuation and other letters stay; NULL stays NULL.
    """
    return F.translate(F.lower(_c(col)), FOLD_FROM, FOLD_TO)


def strip_outer_space(col: Column | str) -> Column:
    return F.regexp_replace(_c(col), _OUTER_SPACE, "")


def slugify(col: Column | str) -> Column:
    """Fold accents, strip outer white space, then turn each space into '-' (runs are kept)."""
    return F.translate(strip_outer_space(fold_accents(col)), " ", "-")


def collapse_space(col: Column | str) -> Column:
    """Trim outer white space and collapse inner runs to one space."""
    return F.regexp_replace(strip_outer_space(col), r"[\s\p{Z}]+", " ")


def replace_punctuation(col: Column | str) -> Column:
    """Each ASCII punctuation mark becomes one space; length is unchanged; NULL stays NULL."""
    return F.translate(_c(col), PUNCTUATION, " " * len(PUNCTUATION))


def strip_punctuation(col: Column | str) -> Column:
    """Punctuation to spaces, with NULL read as the 'no data' placeholder."""
    return F.coalesce(replace_punctuation(col), F.lit(NO_DATA))


def name_for_matching(col: Column | str) -> Column:
    """Lower-cased name with punctuation spaced out, as the category keywords expect."""
    return replace_punctuation(F.lower(_c(col)))


def contains_any(col: Column, words: list[str]) -> Column:
    """True when ``col`` contains one of ``words``; false for NULL."""
    cond = F.lit(False)
    for w in words:
        cond = cond | F.coalesce(col.contains(w), F.lit(False))
    return cond


def split_packed_loose(col: Column | str) -> Column:
    """Clean packed comments, then split on the bare letters 'sep'.

    Cleaning turns '<sep>' into ' sep ', so the pieces keep their padding and a word such as
    'september' is cut as well.  ``split_packed_exact`` keeps such words whole.
    """
    return F.split(strip_punctuation(col), "sep", -1)


def split_packed_exact(col: Column | str) -> Column:
    """Split packed comments on the real '<sep>' separator, before any cleaning."""
    return F.split(_c(col), _regex_quote(COMMENT_SEP), -1)


def pack_comments(col: Column | str) -> Column:
    """Join an array of comments with '<sep>'; an empty array gives ''."""
    return F.array_join(_c(col), COMMENT_SEP)


def tokens(col: Column | str) -> Column:
    """Lower-case and split on runs of ASCII white space, dropping empty tokens."""
    parts = F.split(F.lower(_c(col)), r"[ \t\n\x0B\f\r]+", -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def nfc(col: Column | str) -> Column:
    """Unicode canonical composition (NFC), computed in Arrow batches on the executors."""
    return _nfc_udf()(_c(col))


_NFC_UDF = None


def _nfc_udf():
    global _NFC_UDF
    if _NFC_UDF is None:

        @F.pandas_udf("string")
        def nfc_batch(s: pd.Series) -> pd.Series:
            import unicodedata as ud

            return s.map(lambda v: ud.normalize("NFC", v) if isinstance(v, str) else v)

        _NFC_UDF = nfc_batch
    return _NFC_UDF
