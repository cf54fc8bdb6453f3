"""Continuous enrichment against the batch job, for several ways to cut and order its inputs."""

import os

import pytest
from pyspark.sql import functions as F

from foodlens.operators.enrich import enrich
from foodlens.sources.tables import Tables
from foodlens.streaming.enrichment import Enrichment, enrich_listings_stream
from tests.conftest import data_root
from tests.oracle import rows_of


def rows(df):
    return rows_of(df.toPandas(), df.columns)


def deal(table, folder, parts, seed):
    """Write a table as ``parts`` files with random rows, one after the other."""
    for i in range(parts):
        table.where(F.pmod(F.xxhash64(*table.columns, F.lit(seed)), F.lit(parts)) == i).coalesce(1).write.mode(
            "append").parquet(folder)


@pytest.mark.parametrize("scale,seed", [("odd", 1), ("sf0.001", 2)])
def test_any_split_gives_the_batch_result(spark, scratch_dir, scale, seed):
    source = os.path.join(data_root(), scale)
    tables = Tables(spark, source)
    listings, pages, root = (os.path.join(scratch_dir, name) for name in ("listings", "pages", "run"))
    run = lambda: enrich_listings_stream(spark, source, listings, pages, root, max_files_per_trigger=1)
    early, late = tables.shop_pages.randomSplit([0.5, 0.5], seed)
    deal(tables.search_rows, listings, 2, seed)
    deal(early, pages, 1, seed)
    run()
    deal(late, pages, 2, seed)  # late pages correct records that are published already
    got = run()
    want, rejects = enrich(tables.search_rows, tables.shop_pages)
    assert rows(got) == rows(want.select(got.columns))
    bad = Enrichment(spark, root).rejects()
    assert rows(bad) == rows(rejects.select(bad.columns))
    assert rows(run()) == rows(got)  # a restart with nothing new


def test_a_batch_run_again_changes_nothing_and_reads_touched_links_only(spark, scratch_dir):
    # made-up pages and listings
    page = lambda score: ('<div class="microsite-top-points"><span>%s</span></div>' % score) * 5 + \
        '<span itemprop="priceRange"><span>1đ</span><span>x</span></span>'
    brand = '<div class="ldc-item-h-name"><a target="_blank" href="/hue/a">A</a></div>'
    site = "https://www.monngon.test"
    columns = ("hit_id long, name string, rating string, address string, review_count long, link string, "
               "url string, http_status int, html string")
    listing = lambda i, link, count: (i, "n", "_._", "a", count, link, None, None, None)
    stored = lambda url, html: (None, None, None, None, None, None, url, 200, html)
    batches = [
        [listing(1, f"{site}/hue/a", 0), listing(2, f"{site}/thuong-hieu/b", 3), listing(3, "/hue/c", None), listing(4, None, 1)],
        [stored(f"{site}/thuong-hieu/b", brand)],
        [listing(5, f"{site}/other", 1), stored(f"{site}/hue/a", page("8.1"))],
        [listing(6, f"{site}/hue/a", 2)],
    ]
    job = Enrichment(spark, scratch_dir)
    scores = lambda: {r.hit_id: r.score_location for r in job.restaurants().collect()}
    seen = []
    for i, batch in enumerate(batches):
        job.handle(spark.createDataFrame(batch, columns), i)
        seen.append(scores())
        job.handle(spark.createDataFrame(batch, columns), i)
        assert scores() == seen[-1]
    none = "no data"
    assert seen == [{1: none, 2: none}, {1: none, 2: none}, {1: none, 2: "8.1", 5: none}, {1: "8.1", 2: "8.1", 5: none, 6: "8.1"}]
    assert {(r.hit_id, r.reason) for r in job.rejects().collect()} == {(3, "rejected_link"), (4, "no_link")}
    published = job.tables["restaurants"].read().groupBy("batch").agg(F.sort_array(F.collect_list("hit_id")).alias("ids"))
    assert {r.batch: r.ids for r in published.collect()} == {0: [1, 2], 2: [2, 5], 3: [1, 6]}
