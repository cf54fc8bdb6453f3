"""Encode texts with a tokenizer file, one distinct word at a time."""

from __future__ import annotations

import os

import numpy as np

#: Distinct words kept per Python worker in each of two generations.
CACHED_WORDS = 500_000
#: A control character that stands between words; texts that hold it take a slower way.
MARK = "\x01"
_open: dict[str, "WordTokenizer"] = {}


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def open_tokenizer(path: str) -> "WordTokenizer":
    """The worker's tokenizer for ``path``; its cache lives on between tasks."""
    if path not in _open:
        _open[path] = WordTokenizer(path)
    return _open[path]


class WordTokenizer:
    """Token ids of texts for tokenizers that drop white space between words.

    Such a tokenizer encodes a text as the concatenation of its words' ids, so each distinct word
    is encoded once and looked up afterwards.  Where capitals and full stops don't change the rest
    of a word either, its forms share one encoding.  Words not met for a while are forgotten.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.added = [t.content.lower().encode() for t in self.model.get_added_tokens_decoder().values()]
        if self._encode_each(["It was\n\tred"]) != [b"".join(self._encode_each(["It", "was", "red"]))]:
            raise ValueError(f"{path} keeps white space; its words can't be encoded one by one")
        whole, parts = self._encode_each(["RED1.,", "Red."]), self._encode_each(["red1", ".,", "red", "."])
        self.folds = whole == [b"".join(parts[:2]), b"".join(parts[2:])]
        self.mark = np.frombuffer(self._encode_each([MARK])[0], "<u4")
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _encode_each(self, words: list[str]) -> list[bytes]:
        found = self.model.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word; all go through the tokenizer as one text with a mark between them."""
        text = f" {MARK} ".join(words)
        ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        marks = np.flatnonzero(ids == self.mark) if len(self.mark) == 1 else ()
        if len(marks) != len(words) - 1:
            return self._encode_each(words)
        joined, ends = ids.tobytes(), (4 * marks).tolist()
        return [joined[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(joined)])]

    def _learn(self, words: set[bytes]) -> None:
        """Put the ids of new words into the recent generation."""
        if len(self.recent) > CACHED_WORDS:
            self.older, self.recent = self.recent, {}
        recent, older, forms, new = self.recent, self.older, [], set()
        text = b" ".join(words).lower()
        folds = self.folds and not any(token in text for token in self.added)
        for word in words:
            if word in older:
                recent[word] = older[word]
                continue
            stem, end = word, b""
            if folds:
                low = word.lower()
                stem = low.rstrip(b".,")
                if stem[-1:].isalnum():
                    end = low[len(stem):]
                else:
                    stem = low
                if end or stem != word:
                    forms.append((word, stem, end))
                    if end and end not in recent:
                        new.add(end)
            if stem not in recent:
                new.add(stem)
        new = list(new)
        recent.update(zip(new, self._encode(b"\n".join(new).decode("utf-8").split("\n"))))
        for word, stem, end in forms:
            recent[word] = recent[stem] + recent[end] if end else recent[stem]

    def encode(self, text: bytes) -> bytes:
        """Ids of one UTF-8 text as little-endian 32-bit numbers."""
        words = text.split()
        found = list(map(self.recent.get, words))
        gaps = [place for place, ids in enumerate(found) if ids is None]
        if gaps:
            self._learn({words[place] for place in gaps})
            for place in gaps:
                found[place] = self.recent[words[place]]
        return b"".join(found)
