"""Operators over texts, each against a brute-force version on small rows made up for the test."""

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

from foodlens.llm import exact_dedup, mixing, near_dedup, packing, quality, repeated_passages, token_shards
from foodlens.llm.tokens import default_tokenizer, open_tokenizer

SCHEMA = "doc_id long, text string, source string, score string, KEPT int"


def words(text):
    return [w for w in re.split("[ \t-\r]+", text or "") if w]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, ties, NULLs, empty and very long ones."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("Ab", "ce", "dí", "fo", "gu") for b in range(60)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [text(rng.randint(1, 300)) for _ in range(40)]
    passage = text(70)
    texts += [f"{text(30)} {passage} {text(20)}" for _ in range(6)]
    for base in (texts[3], texts[7], text(200)):
        texts += [base, base.replace(" ", "\n \t"), base]
        for _ in range(6):
            own = base.split()
            own[rng.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
    texts += [None, "", " \n ", "one", "one two three", "one two three", "x" * 70_000, text(9000), "a b"]
    rng.shuffle(texts)
    return [(i, t, rng.choice(["b", "a", "C", None]), "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("id_bytes", [8, 1])
def test_exact_copies(documents, rows, id_bytes):
    groups = {}
    normal = {i: re.sub("[ \t-\r]+", " ", t or "") for i, t, *_ in rows}
    for i, text in normal.items():
        groups.setdefault(text, []).append(i)
    got = exact_dedup.find_exact_copies(documents, id_bytes=id_bytes).collect()
    assert len(got) == len(rows)
    for r in got:
        group = groups[normal[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
        assert r.text_sha256 == hashlib.sha256(normal[r.doc_id].encode()).hexdigest()


def component_of(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("width", [4, 5])
def test_near_copies(documents, rows, width):
    sets = {}
    for i, text, *_ in rows:
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
        sets[i] = {tuple(own[k:k + width]) for k in range(max(1, len(own) - width + 1))} if own else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = component_of(sets, links)
    got = {r.doc_id: r for r in near_dedup.find_near_copies(documents, shingle_words=width).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in got.items())


def test_sketches_let_every_similar_pair_pass(spark):
    rng, pairs = np.random.default_rng(4), []
    for n in (1, 4, 9, 45, 200, 900, 4000, 20_000, 90_000):
        for common in (0.8, 0.5):
            for extra in (0.0, 0.5, 1.0):
                both, left = int(np.ceil(common * n)), round(extra * (n - int(np.ceil(common * n))))
                every = rng.integers(0, 1 << 63, n).astype(np.uint64)
                sets = every[:both + left], np.append(every[:both], every[both + left:])
                sides = [(len(s), *near_dedup.odd_sketch(s)) for s in sets]
                pairs.append((n, common, *[(size, samples, bits.tolist()) for size, samples, bits in sides]))
    sketch = "struct<size: bigint, samples: bigint, bits: array<bigint>>"
    table = spark.createDataFrame(pairs, f"n int, common double, x {sketch}, y {sketch}")
    table = table.select("n", "common", *near_dedup._numbers("x", "x"), *near_dedup._numbers("y", "y"))
    passed = table.select("n", "common", near_dedup._may_be_similar("x", "y", 80).alias("passed")).collect()
    assert all(r.passed for r in passed if r.common == 0.8)
    assert not any(r.passed for r in passed if r.common == 0.5 and 9 <= r.n <= 900)


def test_repeated_passages(documents, rows):
    seen, want = {}, {}
    for i, text, *_ in rows:
        own = (text or "").encode().split()
        windows = [tuple(own[k:k + 50]) for k in range(len(own) - 49)]
        gone = {k + j for k, w in enumerate(windows) if seen.get(w, i) < i for j in range(50)}
        for w in windows:
            seen.setdefault(w, i)
        want[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    got = repeated_passages.drop_repeated_passages(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want
    assert any(n for _, n, _ in want.values())


def test_difference_covers():
    for period, cover in repeated_passages.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.fixture(scope="module")
def token_ids(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t, *_ in rows}


def test_token_shards_round_trip(spark, documents, token_ids, scratch_dir):
    path = os.path.join(scratch_dir, "shards")
    token_shards.write_token_shards(documents, path, default_tokenizer(), shard_tokens=3000)
    got = token_shards.document_tokens(token_shards.read_token_shards(spark, path)).orderBy("doc_id").collect()
    start = 0
    for r in got:
        ids = token_ids[r.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(got) == len(token_ids)


def test_token_shards_answer_lookups(spark, documents, token_ids, scratch_dir):
    path = os.path.join(scratch_dir, "shards")
    token_shards.write_token_shards(documents, path, default_tokenizer(), shard_tokens=3000)
    shards, every = token_shards.read_token_shards(spark, path), np.concatenate([token_ids[i] for i in sorted(token_ids)])
    places = [0, 1, 2999, 3000, 3001, len(every) // 2, len(every) - 1]
    got = token_shards.tokens_at(shards, [*places, -1, len(every)]).collect()
    assert {r.place: r.token for r in got} == {p: every[p] for p in places} and len(got) == len(places)
    tokens = [1, int(every[0]), int(every[5000]), 49_000, 1 << 20]
    assert {r.token: r.n for r in token_shards.count_tokens(shards, tokens).collect()} == {t: (every == t).sum() for t in tokens}
    found = sorted((r.token, r.place) for r in token_shards.find_tokens(shards, tokens).collect())
    assert found == sorted((t, p) for t in tokens for p in np.flatnonzero(every == t).tolist())


def test_words_with_marks_and_added_tokens_encode_like_whole_texts():
    from tokenizers import Tokenizer

    tokenizer, encoder = Tokenizer.from_file(default_tokenizer()), open_tokenizer(default_tokenizer())
    for text in ["a\x01b \x01 Red", "\x01", "<|ENDOFTEXT|> <|endoftext|> Hi.", "It'S. 12.5, Ünï. ,., a|b", " ", ""]:
        expected = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.encode(text.encode()) == expected, text


@pytest.mark.parametrize("length, largest", [(3000, 90), (1024, 70_000), (511, 2), (512, 1), (1, 300), (0, 1)])
def test_wavelet_matrix_counts_and_finds(length, largest):
    ids = np.random.default_rng(1).integers(0, largest, length).astype(np.uint32)
    matrix = token_shards.WaveletMatrix(len(ids), *token_shards.WaveletMatrix.pack(ids))
    assert (matrix.unpack() == ids).all()
    assert (matrix.access(np.arange(length)) == ids).all()
    low, high = length // 5, length - length // 7
    for token in {0, 17, largest - 1, largest, 1 << 20, *ids[:5].tolist()}:
        assert matrix.count(token, low, high) == (ids[low:high] == token).sum()
        assert matrix.find(token, low, high).tolist() == (np.flatnonzero(ids[low:high] == token) + low).tolist()


def test_packed_pieces_fill_sequences_without_gaps(documents, token_ids):
    got = packing.pack_documents(documents, default_tokenizer(), capacity=512).collect()
    ends, pieces = {}, {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        own = token_ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == 512 * r.piece and r.ids_crc32 == zlib.crc32(own.tobytes())
        pieces[r.doc_id] = pieces.get(r.doc_id, 0) + r.length
    assert pieces == {i: len(ids) for i, ids in token_ids.items()}
    assert max(ends.values()) <= 512 and len(ends) <= 1.1 * sum(pieces.values()) / 512 + 1


def test_pieces_of_one_length_spread_over_tasks(spark):
    lengths = [7] * 3000 + [3] * 900 + [10, 1, 1, None, 0, 11, -2]
    random.Random(1).shuffle(lengths)
    pieces = spark.createDataFrame([(n, "x", i) for i, n in enumerate(lengths)], "length int, size string, place int")
    got = packing.pack_pieces(pieces, 10).collect()
    assert sorted((r.place, r.length, r.size) for r in got) == [(i, n, "x") for i, n in enumerate(lengths)]
    ends = {}
    for r in sorted((r for r in got if r.sequence_id is not None), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) == 10 and len(ends) == 3001
    assert all((r.sequence_id is None) == (r.offset is None) == (r.length not in range(1, 11)) for r in got)


def test_bulk_rounds_equal_best_fit_decreasing():
    for seed in range(20):
        rng = random.Random(seed)
        capacity = rng.choice([10, 64])
        lengths = [rng.randint(1, rng.choice([capacity, capacity // 3])) for _ in range(rng.randint(0, 200))]
        gaps = []
        for n in sorted(lengths, reverse=True):
            fitting = [i for i, gap in enumerate(gaps) if gap >= n]
            if fitting:
                gaps[min(fitting, key=gaps.__getitem__)] -= n
            else:
                gaps.append(capacity - n)
        steps = packing.best_fit_rounds(np.bincount(lengths, minlength=capacity + 1), capacity)
        used = set()
        for length in set(lengths):
            own = sorted(s.tolist() for s in steps if s[0] == length)
            for k in range(lengths.count(length)):
                step = [s for s in own if s[1] <= k][-1]
                used.add(step[2] + (k - step[1]) // step[4])
        assert len(used) == len(gaps)


def test_sources_reach_their_targets(documents, rows):
    mixed = mixing.mix_sources(documents, mixing.rotating_weights(documents))
    got = {r.doc_id: r for r in mixed.collect()}
    sizes = {i: len(words(t)) for i, t, *_ in rows}
    total = {s: sum(sizes[i] for i, _, own, *_ in rows if own == s) for s in ("C", "a", "b", None)}
    weights, target, full = dict(zip(total, (1, 2, 3, 1))), {}, set()
    while len(target) < 4:
        share = (sum(total.values()) - sum(target.values())) / sum(w for s, w in weights.items() if s not in target)
        full = {s: 3.0 * total[s] for s in total if s not in target and share * weights[s] >= 3 * total[s]}
        target |= full or {s: share * weights[s] for s in total if s not in target}
    for source in total:
        own = [got[i] for i, _, s, *_ in rows if s == source]
        assert all(abs(r.target - target[source]) < 1e-6 and r.source_size == total[source] for r in own)
        assert abs(sum(r.taken for r in own) - target[source]) <= max(r.size for r in own)
        assert all(r.size == sizes[r.doc_id] and 0 <= r.taken <= 3 * r.size for r in own)
        assert all(r.taken % r.size == 0 for r in own if r.size)
    moved = documents.repartition(5, "text")
    again = mixing.mix_sources(moved, mixing.rotating_weights(moved)).collect()
    assert {r.doc_id: r.taken for r in again} == {i: r.taken for i, r in got.items()}


def test_mix_balances_long_documents_beside_many(spark):
    """Made-up sizes: a source of one block and a larger one, each with a document of a fifth of its words."""
    sizes = [("few", 20 + i * 37 % 300) for i in range(300)] + [("few", 12_000)]
    sizes += [("many", 1 + i * 37 % 50) for i in range(9000)] + [("many", 55_000)]
    table = spark.createDataFrame([(i, "w " * n, source) for i, (source, n) in enumerate(sizes)],
                                  "doc_id long, text string, source string")
    taken = {"few": 0, "many": 0}
    target = {}
    for r in mixing.mix_sources(table, mixing.rotating_weights(table)).collect():
        taken[sizes[r.doc_id][0]] += r.taken
        target[sizes[r.doc_id][0]] = r.target
    assert all(abs(taken[s] - target[s]) <= 50 for s in taken)


def test_flight_keeps_count_and_size():
    size = np.random.default_rng(2).integers(1, 500, 400).astype(float)
    chance = mixing.flight(size, np.full(400, 0.3))
    assert ((chance > 0) & (chance < 1)).sum() <= 2
    assert abs(chance.sum() - 120) < 1e-4 and abs(chance @ size - 0.3 * size.sum()) < 1e-2


def test_quality_learns_junk(spark):
    rng = random.Random(3)
    vocabulary = ["river", "stone", "walks", "under", "light", "seven", "and", "the"]
    clean = lambda: " ".join(rng.choices(vocabulary, k=rng.randint(5, 60))) + "."
    junk = lambda: " ".join(w + "%%%" for w in rng.choices(vocabulary, k=rng.randint(5, 60)))
    made_up = [(i, clean() if i % 3 else junk(), int(i % 3 > 0)) for i in range(600)] + [(600, None, None), (601, "", 1)]
    table = spark.createDataFrame(made_up, "doc_id long, text string, quality int").withColumnRenamed("quality", "SCORE")
    labels = table.where("doc_id < 400").selectExpr("doc_id", "SCORE as quality")
    got = {r.doc_id: r for r in quality.score_quality(table, labels).collect()}
    assert len(got) == 602 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].predicted == made_up[i][2] for i in range(400, 600)) >= 195
    empty = quality.score_quality(table, labels.limit(0)).select("score").distinct().collect()
    assert [r.score for r in empty] == [0.5]


OPERATORS = [exact_dedup.find_exact_copies, near_dedup.find_near_copies, repeated_passages.drop_repeated_passages,
             lambda d: mixing.mix_sources(d, mixing.rotating_weights(d)),
             lambda d: packing.pack_documents(d, default_tokenizer())]


@pytest.mark.parametrize("operator", OPERATORS, ids=["exact", "near", "passages", "mix", "pack"])
def test_empty_tables_and_odd_ids(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(1, "a b c", None, None, None), (1, "a b c", "s", None, None), (None, "a b c", "s", None, None),
           (None, None, None, None, None)]
    assert operator(spark.createDataFrame(odd, SCHEMA)).count() == 4
