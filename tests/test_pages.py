import os
import re

import pyarrow as pa
import pytest

from foodlens.operators import brands, extract
from foodlens.plans import enrich as enrich_jobs
from foodlens.plans import pages as jobs
from tests.conftest import data_root
from tests.oracle import duck

# Pages below are made up for the tests, following the site's markup.
STORE = """<html><body>
<div class="microsite-top-points"><span>7.0</span></div>
<div class="microsite-top-points"><span>8.0</span></div>
<div class="microsite-top-points"><span>6.5</span></div>
<div class="microsite-top-points"><span>7.5</span></div>
<div class="microsite-top-points"><span>9.0</span></div>
<span itemprop="priceRange"><span>20.000đ - <span>50.000đ</span></span></span>
<div class="rd-des wide"><span>Ngon &amp; rẻ</span><span>ignored</span></div>
<div class="rd-des"><span>Hơi <b>chậm</b></span></div>
<div class="rd-des"><span>tail 1</span></div>
<div class="rd-des"><span>tail 2</span></div>
</body></html>"""

BRAND = """<div class="ldc-item-h-name"><a target="_blank" href="/ha-noi/b0">B0</a></div>
<div class="ldc-item-h-name"><a href="/ha-noi/b1">No target</a></div>
<div class="ldc-item-h-name"><a target="_blank" href="{{Model.Url}}">Template</a></div>
<div class="ldc-item-h-name"><a target="_blank" href="/ha-noi/b3">B3</a>"""

SEARCH = """<div class="result-status-count"><div>1.234 kết quả</div><div>Phở</div></div>
<div class="row-view-right">
  <div class="status">7.5</div><h2><a href="/ha-noi/quan-1">Phở  Bò</a></h2>
  <div class="result-address">1 Đường A</div><div class="stats">12 34<br>bình luận</div>
</div>
<div class="row-view-right sponsored"><h2><a href="/x">Ad</a></h2></div>
<div class="row-view-right"><h2>No link</h2><div class="stats">abc</div>"""


def _shop(spark, rows):
    return spark.createDataFrame(rows, "url string, http_status int, html string")


def test_store_page_example(spark):
    pages = _shop(spark, [("u1", 200, STORE), ("u2", 200, ""),
                          ("u3", 200, STORE.replace('<div class="microsite-top-points"><span>9.0</span></div>', "")),
                          ("u4", 200, STORE + '<div class="microsite-top-points">none</div>')])
    got = {r.url: tuple(r)[1:] for r in extract.store_details(extract.parse_shop_pages(pages)).collect()}
    assert got["u1"] == ("Ngon & rẻ<sep>Hơi chậm", "7.0", "8.0", "6.5", "7.5", "9.0", "20.000đ - 50.000đ")
    assert got["u2"] == ("", *["no data"] * 6)
    assert got["u3"][1:6] == ("no data",) * 5
    assert got["u4"][1:6] == ("no data",) * 5


def test_brand_page_example(spark):
    pages = _shop(spark, [("https://s.test/thuong-hieu/x?c=ha-noi", 200, BRAND)])
    got = [tuple(r) for r in extract.branch_links(extract.parse_shop_pages(pages)).collect()]
    assert got == [("https://s.test/thuong-hieu/x?c=ha-noi", 0, "https://www.monngon.test/ha-noi/b0"),
                   ("https://s.test/thuong-hieu/x?c=ha-noi", 1, "https://www.monngon.test/ha-noi/b3")]


def test_search_page_example(spark):
    pages = spark.createDataFrame([(1, "https://www.monngon.test/ha-noi/tim-kiem?q=pho", SEARCH),
                                   (2, "https://www.monngon.test/ha-noi/tim-kiem", '<div class="result-status-count">5 kết quả</div>'),
                                   (3, "https://www.monngon.test/x", "<p>none</p>")],
                                  "page_id bigint, url string, html string")
    parsed = extract.parse_search_pages(pages)
    rows = [tuple(r) for r in extract.search_listings(parsed).orderBy("page_id", "pos").collect()]
    assert rows == [(1, 0, "Phở Bò", "7.5", "1 Đường A", 12, "https://www.monngon.test/ha-noi/quan-1"),
                    (1, 1, "No link", None, None, None, None)]
    counts = {r.page_id: (r.total, r.extra_pages) for r in extract.result_counts(parsed).collect()}
    assert counts == {1: (1234, 100), 2: (5, -2), 3: (None, None)}


def test_rollup_example(spark):
    # made-up branches and details
    edges = spark.createDataFrame([("b", 0, "s0"), ("b", 1, "s1"), ("b", 2, "s2"), ("c", 0, "s2")],
                                  "link string, branch_pos int, branch_link string")
    details = spark.createDataFrame(
        [("s0", "a<sep>b", *["7.0"] * 5, "p0"), ("s1", "", *["8.0"] * 5, "p1"), ("s2", "c", *["1.0"] * 5, "no data")],
        "url string, comments string, score_location string, score_quality string, score_space string, "
        "score_service string, score_price string, price_range string")
    links = spark.createDataFrame([("b",), ("c",), ("d",)], "link string")
    got = {r.link: tuple(r)[1:] for r in brands.rollup(brands.join_branches(edges, details), links).collect()}
    assert got["b"] == (3, 2, "a<sep>b<sep>", 7.5, 7.5, 7.5, 7.5, 7.5, "p1")
    assert got["c"] == (1, 0, "no data", None, None, None, None, None, "no data")
    assert got["d"] == (0, 0, "no data", None, None, None, None, None, "no data")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_blocks_match_markup(spark, scale):
    folder = os.path.join(data_root(), scale)
    pages = duck(folder).execute("SELECT page_id, html FROM search_pages").fetchall()
    want = {pid: len(re.findall(r'<div class="row-view-right">', html)) for pid, html in pages}
    got = {r.page_id: r.n for r in jobs.extract_search_listings(spark, folder).groupBy("page_id").count()
           .withColumnRenamed("count", "n").collect()}
    assert {k: v for k, v in want.items() if v} == got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_store_details_one_per_url(spark, scale):
    folder = os.path.join(data_root(), scale)
    df = jobs.extract_store_details(spark, folder)
    n = duck(folder).execute("SELECT count(DISTINCT url) FROM shop_pages").fetchone()[0]
    assert df.count() == n == df.select("url").distinct().count()


_SCORES = ["score_location", "score_quality", "score_space", "score_service", "score_price"]
_NUM = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"

# Enrichment restated in SQL over the extracted page details and branch edges (the HTML
# parsing is checked separately); planning, placeholders, roll-up and the join are independent.
ENRICH_SQL = f"""
WITH plan AS (
  SELECT link, count(*) FILTER (WHERE review_count = 0) AS zero_rows,
         count(*) FILTER (WHERE review_count IS DISTINCT FROM 0) AS other_rows
  FROM search_rows WHERE link IS NOT NULL GROUP BY link),
fetched_links AS (SELECT link FROM plan WHERE other_rows > 0 AND regexp_matches(link, '^[A-Za-z][A-Za-z0-9+.-]*://')),
stores AS (
  SELECT f.link, coalesce(d.comments, '') AS comments,
         {", ".join(f"coalesce(d.{c}, 'no data') AS {c}" for c in _SCORES)},
         coalesce(d.price_range, 'no data') AS price_range
  FROM fetched_links f LEFT JOIN details d ON d.url = f.link WHERE NOT contains(f.link, 'thuong-hieu')),
br AS (
  SELECT e.link, e.branch_pos, coalesce(d.comments, '') AS comments,
         {", ".join(f"coalesce(d.{c}, 'no data') AS {c}" for c in _SCORES)},
         coalesce(d.price_range, 'no data') AS price_range
  FROM edges e LEFT JOIN details d ON d.url = e.branch_link),
used AS (
  SELECT * FROM br WHERE comments <> 'no data' AND price_range <> 'no data'
    AND {" AND ".join(f"{c} <> 'no data' AND regexp_full_match({c}, {_NUM})" for c in _SCORES)}),
roll AS (
  SELECT link, string_agg(comments, '<sep>' ORDER BY branch_pos) AS comments,
         {", ".join(f"avg(CAST({c} AS DOUBLE)) AS {c}" for c in _SCORES)},
         arg_max(price_range, branch_pos) AS price_range
  FROM used GROUP BY link),
brands AS (
  SELECT f.link, coalesce(r.comments, 'no data') AS comments,
         {", ".join(f"r.{c} AS {c}" for c in _SCORES)},
         coalesce(r.price_range, 'no data') AS price_range
  FROM fetched_links f LEFT JOIN roll r USING (link) WHERE contains(f.link, 'thuong-hieu')),
placeholders AS (
  SELECT link, 'no data' AS comments, {", ".join(f"'no data' AS {c}" for c in _SCORES)}, 'no data' AS price_range
  FROM plan WHERE zero_rows > 0 AND link NOT IN (SELECT link FROM stores UNION ALL SELECT link FROM brands))
SELECT s.hit_id, s.name, s.rating, s.address, s.review_count, s.link, d.comments,
       {", ".join(f"d.{c}" for c in _SCORES)}, d.price_range
FROM search_rows s JOIN (
  SELECT link, comments, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _SCORES)}, price_range FROM stores
  UNION ALL SELECT link, comments, {", ".join(f"coalesce(CAST({c} AS VARCHAR), 'no data') AS {c}" for c in _SCORES)},
                   price_range FROM brands
  UNION ALL SELECT * FROM placeholders) d USING (link)
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_enrich_matches_sql_over_details(spark, scale):
    folder = os.path.join(data_root(), scale)
    con = duck(folder)
    con.register("details", jobs.extract_store_details(spark, folder).toPandas())
    con.register("edges", jobs.extract_branch_links(spark, folder).toPandas())
    want = con.execute(ENRICH_SQL).df()
    got = enrich_jobs.enrich_listings(spark, folder).toPandas()
    cols = list(got.columns)
    assert cols == list(want.columns)
    from tests.oracle import rows_of

    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w)
    assert g == w


def test_export_round_trip(spark):
    folder = os.path.join(data_root(), "odd")
    back = enrich_jobs.export_listings_csv(spark, folder)
    want = duck(folder).execute(
        "SELECT source_file, name, rating, address, review_count, link FROM search_rows").fetchall()
    got = [tuple(r) for r in back.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_two_exports_leave_one_file_per_search(spark, scratch_dir):
    from foodlens.sources import listing_csv

    # made-up listing rows: one file far larger than the others
    rows = [("big file", i, f"name {i}", "7.0", "a, b", i, f"https://x.test/{i}") for i in range(1, 3001)]
    rows += [("small", 1, None, "", " x ", None, None)]
    df = spark.createDataFrame(rows, "source_file string, line_no int, name string, rating string, address string, "
                                     "review_count bigint, link string").repartition(4)
    target = os.path.join(scratch_dir, "csv")
    for _ in range(2):
        path = listing_csv.export_per_file(df, target)
    assert path == target and sorted(f for f in os.listdir(path) if f.endswith(".csv")) == ["big file.csv", "small.csv"]
    with open(os.path.join(path, "big file.csv"), encoding="utf-8") as f:
        lines = f.read().splitlines()[1:]
    assert [int(line.split(",")[0].split()[1]) for line in lines] == list(range(1, 3001))
    back = sorted(map(tuple, listing_csv.read_exported(spark, path).collect()), key=str)
    assert back == sorted(((r[0], *r[2:]) for r in rows), key=str)


def test_two_crawls_leave_one_listing_folder(spark, scratch_dir):
    from foodlens.plans import pages
    from foodlens.sources import listing_csv

    for _ in range(2):
        rows = pages.crawl_search_pages(spark, os.path.join(data_root(), "sf0.001"), output=scratch_dir)
    assert listing_csv.read_listings(spark, os.path.join(scratch_dir, "listings")).count() == rows.count()


def test_unknown_marked_sections_do_not_end_a_page():
    """The page is made up for the test: an odd declaration stands before the page's text."""
    from foodlens.operators.extract import _dom_builder

    for odd in ("<![x[ y ]>", "<![>", "<![ a>"):
        assert _dom_builder()(f"<p>a</p>{odd}<p>b</p>").text() == "ab"


def test_pages_are_parsed_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(extract, "PART", 3)
    seen = {"n": ("int", pa.int32())}
    pages = _shop(spark, [(f"u{i}", 200, STORE) for i in range(10)]).coalesce(1)
    sizes = extract._parse_pages(pages, lambda part: {"n": [len(part["url"])]}, seen).collect()
    assert sorted(r.n for r in sizes) == [1, 3, 3, 3]
    assert len(extract.store_details(extract.parse_shop_pages(pages)).where("score_location = '7.0'").collect()) == 10


def test_reviews_of_many_pages_are_read_in_parts(spark, monkeypatch):
    monkeypatch.setattr(extract, "PART", 2)
    review = '<div class="review-item"><div class="rd-des"><span>{}</span></div></div>'
    pages = _shop(spark, [(f"u{i}", 200, review.format(i)) for i in range(7)]).coalesce(1)
    assert {(r.url, r.comment) for r in extract.store_reviews(pages).collect()} == {(f"u{i}", str(i)) for i in range(7)}
