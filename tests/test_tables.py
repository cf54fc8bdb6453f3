import os

import pytest

from foodlens.operators import enrich, tables
from foodlens.operators.extract import attach_pages
from foodlens.sources import documents, index, topic


def test_union_aligned_and_concat(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([("y", 2, True)], "name string, id int, extra boolean")
    u = tables.union_aligned([a, b])
    assert u.columns == ["id", "name"] and sorted(map(tuple, u.collect())) == [(1, "x"), (2, "y")]
    c = tables.concat_results([a, b])
    assert c.columns == ["id", "name", "extra"] and c.count() == 2
    with pytest.raises(Exception):
        tables.union_aligned([b, a]).collect()


def test_merge_latest_later_input_wins(spark):
    # made-up details: a placeholder, then a fetched detail for the same link
    first = spark.createDataFrame([("l1", "no data"), ("l2", "no data")], "link string, comments string")
    second = spark.createDataFrame([("l1", "Ngon")], "link string, comments string")
    got = dict(map(tuple, tables.merge_latest([first, second], "link").collect()))
    assert got == {"l1": "Ngon", "l2": "no data"}


def test_project_and_filters(spark):
    df = spark.createDataFrame([("a", "_._", None), ("b", "7.0", "x"), (None, None, "y")], "name string, rating string, c string")
    assert tables.project_columns(df, {"name": "n"}, drop=["missing", "c"]).columns == ["n", "rating"]
    assert tables.drop_incomplete(df).count() == 1
    assert [r.name for r in tables.keep_rated(df).collect()] == ["b"]
    assert [r.name for r in tables.head_rows(df, 2, ["name"]).collect()] == [None, "a"]


def test_routing_examples(spark):
    # made-up listings: the same link with counts 0 and 3, and links without a scheme
    rows = [(1, "https://x.test/a", 0), (2, "https://x.test/a", 3), (3, "/ha-noi/b", 0), (4, "/ha-noi/c", 3),
            (5, None, 3)]
    df = spark.createDataFrame(rows, "hit_id int, link string, review_count bigint")
    placeholders, to_fetch = enrich.route_by_reviews(df)
    assert sorted(r.link for r in placeholders.collect()) == ["/ha-noi/b", "https://x.test/a"]
    assert sorted(r.link for r in to_fetch.collect()) == ["/ha-noi/c", "https://x.test/a"]
    valid, rejected = enrich.split_invalid_links(to_fetch)
    assert [r.link for r in valid.collect()] == ["https://x.test/a"]
    assert [r.link for r in rejected.collect()] == ["/ha-noi/c"]
    assert [r.is_brand for r in enrich.classify_links(spark.createDataFrame([("a/thuong-hieu/x",)], "link string")).collect()] == [True]


def test_attach_pages_with_stored_pages_and_fetch(spark):
    urls = spark.createDataFrame([("u1",), ("u1",), ("u2",), (None,)], "url string")
    pages = spark.createDataFrame([("u1", 200, "<p>1</p>"), ("u1", 200, "<p>1</p>")], "url string, http_status int, html string")
    got = sorted(map(tuple, attach_pages(urls, pages).collect()), key=str)
    assert got == [("u1", 200, "<p>1</p>"), ("u2", None, None)]
    fetched = sorted(map(tuple, attach_pages(urls, fetch=lambda u: (404, "")).collect()))
    assert fetched == [("u1", 404, ""), ("u2", 404, "")]


def test_upsert_index_replaces_ids(spark, scratch_dir):
    store = index.Store(root=scratch_dir)
    a = spark.createDataFrame([(1, "a"), (2, "b")], "id int, doc string")
    b = spark.createDataFrame([(2, "B"), (3, "c")], "id int, doc string")
    index.upsert_index(spark, a, store, "docs", "id")
    got = index.upsert_index(spark, b, store, "docs", "id")
    assert sorted(map(tuple, got.collect())) == [(1, "a"), (2, "B"), (3, "c")]
    again = index.upsert_index(spark, b, store, "docs", "id")
    assert sorted(map(tuple, again.collect())) == [(1, "a"), (2, "B"), (3, "c")]


def test_publish_with_sender(spark, scratch_dir):
    out = os.path.join(scratch_dir, "sent")
    os.makedirs(out)

    def send(values, folder=out):
        import uuid

        with open(os.path.join(folder, uuid.uuid4().hex), "w") as f:
            f.write("\n".join(values))

    msgs = spark.createDataFrame([(f'{{"n": {i}}}',) for i in range(1200)], "value string").repartition(3)
    topic.publish_with(msgs, send, batch_size=500)
    lines = []
    for name in os.listdir(out):
        lines.extend(open(os.path.join(out, name)).read().split("\n"))
    assert sorted(lines) == sorted(f'{{"n": {i}}}' for i in range(1200))


def test_read_json_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "docs.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"Tên quán": "Phở Bò", "n": 1}\nnot json\n')
    raw = documents.read_json_lines(spark, path)
    assert [r.value for r in raw.collect()] == ['{"Tên quán": "Phở Bò", "n": 1}', "not json"]
    parsed = documents.read_json_lines(spark, path, "`Tên quán` string, n bigint")
    assert [tuple(r) for r in parsed.collect()][0] == ("Phở Bò", 1)
