"""Periodic runs, phrase fingerprints and the source audit against plain Python."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from foodlens.llm.periodic_runs import collapse_periodic_runs, find_runs
from foodlens.llm.phrase_fingerprints import likeness, phrase_fingerprint, phrases
from foodlens.llm.source_divergence import SCALE, audit_sources


def runs_by_comparison(words, min_length):
    """Try every period at every place."""
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("min_length", [2, 3, 5, 12])
def test_runs_equal_those_of_all_periods(min_length):
    chance = random.Random(min_length)
    for _ in range(1500):
        letters = "ab"[:chance.choice([1, 2])] + "cde"[:chance.choice([0, 1, 3])]
        block = [chance.choice(letters) for _ in range(chance.randint(1, 12))]
        words = [chance.choice(letters) for _ in range(chance.randint(0, 20))] + block * chance.randint(0, 5)
        words += ["x"] * chance.randint(0, 1) + block * chance.randint(0, 3) + words[:chance.randint(0, 30)]
        assert find_runs(words, min_length) == runs_by_comparison(words, min_length), words


def test_a_run_is_cut_to_its_first_period(spark):
    texts = [(1, "start " + "na " * 20 + "end"), (2, "no  run\there\n"), (3, None), (4, ""), (4, "  "), (None, "ho ho " * 6),
             (5, "one two three " * 40_000), (6, "Ho ho ho " * 3)]
    rows = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"runs": F.lit(1), "n_words": F.lit("x")})
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in collapse_periodic_runs(rows).collect()),
                 key=str)
    assert got == sorted([
        (1, 22, [(1, 20, 1)], "start na end"), (2, 3, [], "no run here"), (3, 0, [], ""), (4, 0, [], ""), (4, 0, [], ""),
        (None, 12, [(0, 12, 1)], "ho"), (5, 120_000, [(0, 120_000, 3)], "one two three"), (6, 9, [], "Ho ho ho Ho ho ho Ho ho ho")],
        key=str)
    assert collapse_periodic_runs(rows.limit(0)).collect() == []


def test_likeness_follows_shared_phrases(spark):
    chance = random.Random(5)
    words = lambda n: [f"w{chance.randint(0, 3000)}" for _ in range(n)]
    base = words(2000)
    others = {"same": "\n".join(base), "half": " ".join(base[:1000] + words(1000)), "new": " ".join(words(2000)), "none": "",
              "late": " ".join(["extra", *base])}
    rows = spark.createDataFrame([(k, " ".join(base), v) for k, v in others.items()] + [("null", None, None)],
                                 "name string, base string, other string")
    rows = rows.select("name", phrase_fingerprint("base").alias("a"), phrase_fingerprint("other").alias("b"))
    got = {r["name"]: r["near"] for r in rows.select("name", likeness("a", "b").alias("near")).collect()}
    exact = lambda text: (lambda a, b: len(a & b) / len(a | b))(*(phrases([hash(w) for w in t]) for t in (base, text.split())))
    assert (got["same"], got["none"], got["null"]) == (1.0, 0.0, 1.0)
    for name in ("half", "new", "late"):
        assert got[name] == pytest.approx(exact(others[name]), abs=0.15), name
    assert got["late"] > got["half"] > got["new"]


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " \t", "one", "one ", "é" * 300_000, "word " * 200_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r[0] for r in rows.coalesce(1).orderBy("i").select(phrase_fingerprint("text")).collect()]
    assert got[:3] == ["", "", ""] and got[3] == got[4] and len({len(x) for x in got[3:]}) == 1
    assert rows.limit(0).select(phrase_fingerprint("text")).collect() == []


def audit_in_python(rows, min_documents, top):
    split = lambda text: "".join(c if c.isascii() and c.isalpha() or ord(c) > 127 else " " for c in text).split(" ")
    lower = lambda term: "".join(c.lower() if c.isascii() else c for c in term)
    rows = [(lang or "", source or "", [lower(t) for t in split(text or "") if t]) for text, lang, source in rows]
    found = set()
    for lang in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == lang]
        in_documents = Counter(t for r in own for t in set(r[2]))
        kept = [t for t, n in in_documents.items() if n >= min_documents]
        counts = {None: Counter()}
        for _, source, terms in own:
            counts.setdefault(source, Counter()).update(terms)
            counts[None].update(terms)
        share = {s: {t: 1 + SCALE * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept} for s, c in counts.items()}
        differ = lambda p, q: (p - q) ** 2 // q
        for source in counts.keys() - {None}:
            p = share[source]
            pairs = [(-sum(differ(p[t], share[o][t]) for t in kept), o.encode(), o) for o in counts.keys() - {None, source}]
            terms = [(-differ(p[t], share[None][t]), t.encode(), t) for t in kept if counts[source][t] and p[t] > share[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(items)}
    return found


@pytest.mark.parametrize("top", [3, 200])
def test_audit_equals_plain_counting(spark, top):
    chance = random.Random(top)
    vocabulary = ["the", "The", "of", "été", "Été", "phở", "a1b", "x-y", "日本", "zebra", *(f"t{chr(97 + i)}" for i in range(20))]
    rows = [(" ".join(chance.choice(vocabulary[:chance.randint(1, len(vocabulary))]) for _ in range(chance.randint(0, 30))),
             chance.choice(["en", "vi", None]), chance.choice(["a", "b", "c", None, "ü"])) for _ in range(120)]
    rows += [(None, "en", "silent"), ("", "xx", "only"), ("rare words here", "yy", "p"), (None, "yy", "q"), rows[0], rows[0],
             ("the " * 50_000, "en", "a")]
    table = spark.createDataFrame(rows, "text string, lang string, source string").withColumns(
        {"term": F.lit(1), "value": F.lit("clash"), "n": F.lit(0)})
    got = [tuple(r) for r in audit_sources(table, top_terms=top).collect()]
    assert len(got) == len(set(got)) and set(got) == audit_in_python(rows, 3, top)


def test_audit_of_nothing(spark):
    table = spark.createDataFrame([], "text string, lang string, source string")
    assert audit_sources(table).collect() == []
