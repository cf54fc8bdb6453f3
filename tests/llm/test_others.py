"""Vectors, personal data, transcripts and the whole pipeline, on small rows made up for the test."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from foodlens.llm import pseudonyms, transcripts, vector_links
from foodlens.llm.components import connected_components
from tests.llm.test_documents import SCHEMA, component_of


@pytest.mark.parametrize("block", [2048, 7])
def test_vector_links(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.25).tolist() for i in range(150)]
    vectors += [vectors[0]] * 20 + [[0.0] * 8, None, [], [1.0, None] * 4, [float("nan")] * 8, [1e300] * 8, [2e300] * 8, [1.0, 2.0]]
    got = {r.vec_id: r for r in vector_links.link_vectors(
        spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()}
    unit = {}
    for i, v in enumerate(vectors):
        if v and None not in v and np.isfinite(v).all() and any(v):
            v = np.array(v) / np.abs(v).max()
            unit[i] = v / np.linalg.norm(v)
    links = [(a, b) for a in unit for b in unit if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95]
    want = component_of(range(len(vectors)), links)
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_links == sum(i in pair for pair in links) and r.kept == (want[i] == i) for i, r in got.items())
    assert len(links) > 300


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_pseudonyms_keep_format_and_links(spark):
    texts = ["mail bob.42@mail.example.com", "call +1 (988) 555-2485 or 389-555-5010", "card 4111 1111 1111 1111 or 4111111111111112",
             "from 42.144.35.254 and 300.1.1.1", "born 1987-02-28, not 1987-02-30", "number 123-45-6789 and 000-12-3456",
             None, "", "plain 2024", "again 4111111111111111, bob.42@mail.example.com"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("N_replaced", F.lit("old"))
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(table, "made-up key").collect()}
    assert [got[i].n_replaced for i in range(10)] == [1, 2, 1, 1, 1, 1, 0, 0, 0, 2]
    assert [got[i].text for i in (6, 7, 8)] == texts[6:9]
    for i in (0, 1, 2, 3, 4, 5, 9):
        assert got[i].text != texts[i]
    assert got[0].text.split()[1] == got[9].text.split()[2]
    assert got[2].text.split(" or ")[0][5:].replace(" ", "") == got[9].text.split()[1].strip(",")
    assert got[4].text.endswith("not 1987-02-30") and got[5].text.endswith("000-12-3456")


def test_days_are_permuted(spark):
    days = spark.range(73049).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("text"))
    got = pseudonyms.pseudonymize(days, "made-up key").agg(F.countDistinct("text"), F.min("text"), F.max("text")).first()
    assert tuple(got) == (73049, "1900-01-01", "2099-12-31")


def test_transcripts_recover_roles(spark):
    # made-up chats
    chats = [(i, f"{a}: how is it, {i}?\nreally?\n{b}: it is fine\nand dry\n{a}: thanks",
              ["user+", "user", "assistant+", "assistant", "user+"])
             for i, (a, b) in enumerate([("User", "Assistant"), ("Q", "A"), ("**Human**", "**AI**"), ("Anna", "Desk")] * 5)]
    model = transcripts.fit_transcript_model(spark.createDataFrame(chats, "conv_id long, text string, states array<string>"))
    new = [(1, "Human: hello?\nBot: hello.\nHuman: bye"), (2, None), (3, "\n \n"), (3, "Mia: who?\nDesk: me"), (None, "no marker")]
    got = transcripts.format_transcripts(spark.createDataFrame(new, "conv_id long, text string"), model).collect()
    assert [(t.role, t.text) for t in got[0].turns] == [("user", "hello?"), ("assistant", "hello."), ("user", "bye")]
    assert got[0].rendered == "<|user|>\nhello?\n<|assistant|>\nhello.\n<|user|>\nbye\n"
    assert [len(r.turns) for r in got[1:3]] == [0, 0] and got[1].rendered == ""
    assert [t.role for t in got[3].turns] == ["user", "assistant"] and len(got[4].turns) == 1


def test_transcripts_keep_text_that_looks_like_a_speaker(spark):
    # made-up chats
    chats = [(i, f"{a}how is it, {i}?\n{b}it is fine\nand dry\n{a}thanks", ["user+", "assistant+", "assistant", "user+"])
             for i, (a, b) in enumerate([("User: ", "Assistant: "), ("Q: ", "A: "), ("\n", "\n")] * 5)]
    model = transcripts.fit_transcript_model(spark.createDataFrame(chats, "conv_id long, text string, states array<string>"))
    answer = "mix these:\nIngredients: flour\n    1 egg\n\thttps://example.org/a\nthen wait"
    text = f"User: how do I bake?\nAssistant: {answer}\nUser: thanks"
    plain = "Ingredients: flour\n\nis that all?\n\nhttps://example.org/a"
    long = "User: " + "word " * 50_000 + "\nAssistant: " + "line\n" * 20_000 + "end"
    rows = spark.createDataFrame([(1, text), (2, plain), (3, long)], "conv_id long, text string")
    got = [[(t.role, t.text) for t in r.turns] for r in transcripts.format_transcripts(rows, model).collect()]
    assert "\n".join(t for _, t in got[0]) == f"how do I bake?\n{answer}\nthanks"
    assert "".join(t for _, t in got[1]).replace("\n", "") == plain.replace("\n", "")
    # The blank lines of a turn stay; here no state opens a turn but the first.
    lines, _ = transcripts.observe("User: a\n\n  \n  b\nc")
    assert [line.whole for line in lines] == ["User: a", "\n  \n  b", "c"] and lines[0].body == "a"
    assert sum(len(t.split()) for _, t in got[2]) == 70_001
    assert transcripts.format_transcripts(rows.limit(0), model).collect() == []


def test_viterbi_finds_the_best_of_all_paths():
    rng = np.random.default_rng(3)
    for _ in range(20):
        first, moves, chances = rng.normal(size=3), rng.normal(size=(3, 3)), rng.normal(size=(5, 3))
        score = lambda path: first[path[0]] + sum(moves[a, b] for a, b in zip(path, path[1:])) + sum(
            line[s] for line, s in zip(chances, path))
        assert transcripts.viterbi(first, moves, chances) == list(max(itertools.product(range(3), repeat=5), key=score))


def test_pseudonyms_read_columns_as_spark_does(spark):
    # made-up card number
    rows = spark.createDataFrame([("4111 1111 1111 1111", 1), (None, 2), ("", 3)], "TEXT string, _found int")
    got = [tuple(r) for r in pseudonyms.pseudonymize(rows, "made-up key").collect()]
    assert got[0][0] != "4111 1111 1111 1111" and got == [(got[0][0], 1, 1), (None, 2, 0), ("", 3, 0)]
    assert pseudonyms.pseudonymize(rows.limit(0), "made-up key").collect() == []
    with pytest.raises(ValueError):
        pseudonyms.pseudonymize(rows, "")


def test_pipeline_stages_keep_columns(spark, scratch_dir):
    import corpus_pipeline

    labels = [(i, int(i % 4 > 0)) for i in range(80)]
    text = lambda i: " ".join(f"w{i * 7 % 31}{k * i % 53}" for k in range(30))
    docs = [(i, text(i) if i % 4 else "%%% " * 20, "ab"[i % 2], "s", i) for i in range(80)]
    docs += [(81, text(1), "a", None, None), (81, text(1), "a", None, None), (None, None, None, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    table = spark.createDataFrame(docs, SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, table.limit(0), scratch_dir)
        assert empty.count() == 0
        before, table = table.count(), stage(spark, table, scratch_dir)
        table.write.parquet(f"{scratch_dir}/{name}")
        table = spark.read.parquet(f"{scratch_dir}/{name}")
        assert 0 < table.count() <= 3 * before
        if name != "pack":
            assert table.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        if name == "near_dedup":
            assert table.select("text").distinct().count() == table.count()
    assert table.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096
