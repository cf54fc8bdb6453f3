"""Record history, rating weights, the crawl frontier, single reviews and the crawl as one run."""

import os
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from foodlens.operators import extract, history, insights, listings
from foodlens.plans import enrich, pages
from foodlens.schemas import RESTAURANT_COLUMNS, SCORE_COLUMNS
from foodlens.sources.tables import Tables
from foodlens.streaming import jobs
from foodlens.streaming.sinks import BatchTable
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")
ODD = os.path.join(data_root(), "odd")


def index_rows(spark, scores):
    rows = [(f"d{i}", "n", *map(str, [r[0]]), "a", 1, f"l{i}", "c", *map(str, r[1:]), "p") for i, r in enumerate(scores)]
    return spark.createDataFrame(rows, "doc_id string, " + ", ".join(
        f"{c} {'long' if c == 'review_count' else 'string'}" for c in RESTAURANT_COLUMNS))


def test_weights_equal_a_direct_fit(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 101, (60, 5)) / 10
    y = np.round(1.5 + x @ [0.1, 0.3, 0, 0.2, -0.1] + rng.normal(size=60), 2)
    table = index_rows(spark, np.column_stack([y, x]).tolist() + [["_._", 1, 2, 3, 4, 5], [5, "no data", 1, 1, 1, 1]])
    direct = np.linalg.lstsq(np.column_stack([np.ones(60), x]), y, rcond=None)[0]
    got = insights.rating_weights(table)
    assert [t for t, *_ in got] == ["intercept", *(c.removeprefix("score_") for c in SCORE_COLUMNS)]
    assert np.allclose([w for _, w, _ in got], direct) and {n for *_, n in got} == {60}
    assert insights.rating_weights(table.union(table.withColumn("doc_id", F.concat("doc_id", F.lit("x"))))) == got

    x[:, 4] = x[:, 0] + 1  # two scores that always move together
    same = np.array([w for _, w, _ in insights.rating_weights(index_rows(spark, np.column_stack([y, x]).tolist()))])
    design = np.column_stack([np.ones(60), x])
    assert np.allclose(design @ same, design @ np.linalg.lstsq(design, y, rcond=None)[0])
    assert insights.rating_weights(table.limit(0))[0] == ("intercept", None, 0)


def test_frontier_matches_plain_python(spark):
    t = Tables(spark, SMALL)
    got = {tuple(r) for r in pages.pages_to_fetch(spark, SMALL).collect()}
    status = {r.url: r.http_status for r in t.shop_pages.select("url", "http_status").collect()}
    rows = [(r.link, r.review_count) for r in t.search_rows.select("link", "review_count").collect() if r.link is not None]
    branches = Counter(r.branch_link for r in pages.extract_branch_links(spark, SMALL).collect())
    listed = Counter(link for link, _ in rows)
    needed = {link for link, n in rows if n != 0 and "://" in link} | set(branches)
    assert got == {(u, "thuong-hieu" in u, status.get(u), listed[u], branches[u]) for u in needed if status.get(u) != 200}
    everything = spark.createDataFrame([(u, 200) for u in needed], "url string, http_status int")
    edges = spark.createDataFrame([(u,) for u in branches], "branch_link string")
    assert listings.crawl_frontier(t.search_rows, edges, everything).isEmpty()


def test_reviews_keep_what_is_there(spark, scratch_dir):
    # made-up reviews
    review = lambda *parts: f'<div class="x review-item">{"".join(parts)}</div>'
    name, day = '<b class="ru-name"> An &amp; Bo </b>', '<i class="ru-time">\n%s </i>'
    html = "<body>" + "".join([
        review(name, day % "03/04/2021", '<u class="ru-stars" data-v="8.5"></u>', '<div class="rd-des"><span> Ngon! <b>ok</b></span></div>'),
        review(name, day % "30/02/2021"), review(day % "2021-04-03", '<p class="rd-des">no span</p>'), review()]) + "</body>"
    site = "https://www.monngon.test"
    stored = [(f"{site}/hue/a", 404, None, html), (f"{site}/hue/a", 404, None, html), (f"{site}/thuong-hieu/b", 200, None, html),
              (f"{site}/x", 200, None, ""), (f"{site}/y", 200, None, review(name, day % "04/04/2021"))]
    table = spark.createDataFrame(stored, "url string, http_status int, fetched_at timestamp, html string")
    got = [tuple(r) for r in extract.store_reviews(table).where("url LIKE '%/hue/a'").orderBy("pos").collect()]
    assert [r[1:] for r in got] == [
        (0, "An & Bo", date(2021, 4, 3), 8.5, " Ngon! ok"), (1, "An & Bo", None, None, None), (2, None, None, None, None),
        (3, None, None, None, None)]
    table.write.parquet(f"{scratch_dir}/shop_pages.parquet")
    spark.createDataFrame([(0, "hue", "Huế")], "pos int, slug string, name string").write.parquet(f"{scratch_dir}/provinces.parquet")
    months = {tuple(r) for r in pages.review_dates_by_month(spark, scratch_dir).collect()}
    assert months == {("hue", date(2021, 4, 1), 1, 1), ("hue", None, 3, 1), ("unknown", date(2021, 4, 1), 1, 1)}
    for _ in range(2):  # a second run replaces the table
        table = pages.build_review_table(spark, scratch_dir, output=f"{scratch_dir}/reviews")
    assert table.count() == 5
    assert [r.prediction for r in table.where("url LIKE '%/hue/a'").orderBy("pos").collect()] == [1.0, None, None, None]


def test_a_crawl_reads_back_its_own_messages(spark, scratch_dir):
    run = lambda: enrich.crawl_enrich_publish(spark, ODD, f"{scratch_dir}/out", f"{scratch_dir}/topic")
    first = Counter(map(tuple, run().collect()))
    assert Counter(map(tuple, run().collect())) == first and sum(first.values()) > 0
    assert spark.read.parquet(f"{scratch_dir}/topic").count() == 2 * sum(first.values())
    found = Counter(r.link for r in pages.extract_search_listings(spark, ODD).collect())
    published = Counter()
    for row, n in first.items():
        published[row[RESTAURANT_COLUMNS.index("link")]] += n
    assert all(found[link] == n for link, n in published.items())


def topic_of(spark, folder, batches):
    """One file per batch of (offset, minute of arrival, link, rating)."""
    for batch in batches:
        rows = [(o, datetime(2026, 3, 1, m // 60, m % 60), f'{{"Link": "{link}", "Điểm đánh giá": "{rating}"}}') for o, m, link, rating in batch]
        spark.createDataFrame(rows, "msg_offset long, arrived_at timestamp, value string").coalesce(1).write.mode("append").parquet(folder)


def test_late_messages_correct_rating_events(spark, scratch_dir):
    topic, root = f"{scratch_dir}/topic", f"{scratch_dir}/run"
    run = lambda: {tuple(r) for r in jobs.stream_rating_changes(spark, SMALL, topic, root, max_files_per_trigger=1).collect()}
    topic_of(spark, topic, [[(1, 0, "a", "7"), (5, 0, "a", "8"), (6, 0, "b", "1")], [(9, 1, "a", "8")]])
    assert run() == {(5, "a", "7", "8")}
    topic_of(spark, topic, [[(3, 2, "a", "8")], [(7, 3, "a", "6"), (10, 3, "b", "2")]])
    assert run() == {(3, "a", "7", "8"), (7, "a", "8", "6"), (9, "a", "6", "8"), (10, "b", "1", "2")}
    per_batch = BatchTable(spark, f"{root}/events").read().groupBy("batch").count().collect()
    assert {r.batch: r["count"] for r in per_batch} == {0: 1, 2: 2, 3: 3}


def test_windows_settle_and_are_corrected(spark, scratch_dir):
    topic, root = f"{scratch_dir}/topic", f"{scratch_dir}/run"
    topic_of(spark, topic, [[(1, 10, "/ha-noi/a", "7"), (2, 62, "/ha-noi/a", "7")], [(3, 66, "/ha-noi/a", "7")], [(4, 50, "/ha-noi/b", "7")],
                            [(5, 70, "/ha-noi/b", "7")]])
    got = jobs.stream_city_counts_per_hour(spark, SMALL, topic, root, max_files_per_trigger=1)
    assert {(r.window_start.hour, r.city): r["count"] for r in got.collect()} == {(0, "ha-noi"): 2, (1, "ha-noi"): 3}
    reports = [(r.window_start.hour, r["count"], r.report) for r in BatchTable(spark, f"{root}/reports").read().collect()]
    assert sorted(reports) == [(0, 1, "settled"), (0, 2, "corrected")]
