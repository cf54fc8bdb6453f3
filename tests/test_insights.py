import os

import pytest

from foodlens.plans import insights as jobs
from tests.conftest import data_root
from tests.oracle import assert_same, duck

SCALES = ["sf0.01", "odd"]

CASES = [
    (jobs.city_insights, jobs.CITY_INSIGHTS_SQL),
    (jobs.rated_count_by_city, jobs.RATED_COUNT_BY_CITY_SQL),
    (jobs.city_insights_distinct, jobs.CITY_INSIGHTS_DISTINCT_SQL),
    (jobs.mean_aspect_scores_by_city, jobs.MEAN_ASPECT_SCORES_BY_CITY_SQL),
    (jobs.top_rated_per_city, jobs.TOP_RATED_PER_CITY_SQL),
    (jobs.listing_summary_by_city, jobs.LISTING_SUMMARY_BY_CITY_SQL),
    (jobs.price_range_by_city, jobs.PRICE_RANGE_BY_CITY_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = os.path.join(data_root(), scale)
    assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", SCALES)
def test_normalized_dominates_plain(spark, scale):
    folder = os.path.join(data_root(), scale)
    plain = {r.city: r for r in jobs.city_insights(spark, folder).collect()}
    norm = {r.city: r for r in jobs.city_insights_normalized(spark, folder).collect()}
    assert plain.keys() == norm.keys()
    for city, r in norm.items():
        for c in ["sum_cafe", "sum_lau_nuong", "sum_pho", "sum_banh_mi"]:
            assert r[c] >= plain[city][c]


def test_normalized_matches_python_nfc(spark):
    import unicodedata

    folder = os.path.join(data_root(), "odd")
    con = duck(folder)
    con.create_function("nfc", lambda s: unicodedata.normalize("NFC", s), ["VARCHAR"], "VARCHAR")
    sql = jobs.CITY_INSIGHTS_SQL.replace("lower(r.name)", "lower(nfc(r.name))")
    want = sorted(tuple(r) for r in con.execute(sql).fetchall())
    got = sorted(tuple(r) for r in jobs.city_insights_normalized(spark, folder).collect())
    assert got == want


def test_approx_distinct_within_bound(spark):
    folder = os.path.join(data_root(), "sf0.01")
    exact = dict(duck(folder).execute(
        """SELECT coalesce((SELECT arg_min(p.slug, p.pos) FROM provinces p WHERE contains(r.link, p.slug)), 'unknown') c,
                  count(DISTINCT link) FROM restaurant_index r WHERE link IS NOT NULL GROUP BY c""").fetchall())
    got = {r.city: r.distinct_links for r in jobs.approx_distinct_links_by_city(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def test_quantiles_within_rank_bound(spark):
    import math

    folder = os.path.join(data_root(), "sf0.01")
    vals = duck(folder).execute(
        """SELECT coalesce((SELECT arg_min(p.slug, p.pos) FROM provinces p WHERE contains(r.link, p.slug)), 'unknown') c,
                  list(review_count ORDER BY review_count) FROM search_rows r
           WHERE link IS NOT NULL AND review_count > 0 GROUP BY c""").fetchall()
    exact = dict(vals)
    got = {r.city: r for r in jobs.approx_review_count_quantiles(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for c, v in exact.items():
        n = len(v)
        assert got[c].n == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got[c][col]]
            assert any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_normalized_flags_edge_cases(spark):
    from foodlens.operators.insights import city_insights, city_insights_normalized

    # made-up index rows: decomposed accents, a stacked extra mark, and look-alikes that must not match
    names = [
        "Ba\u0301nh Mi\u0300",          # decomposed bánh mì
        "Pho\u031b\u0309 Bo\u0300",     # decomposed phở bò
        "C\u00e0 Ph\u00ea",             # cà phê: no category
        "T\u00e9a",                      # téa: not 'tea'
        "B\u00e1nh m\u00ec\u0301",      # precomposed bánh mì with an extra stacked mark
        "L\u1ea8U",                      # precomposed LẨU
        "Beefsteak",                     # contains 'tea'
    ]
    cols = "doc_id string, name string, rating string, address string, review_count bigint, link string, " \
           "comments string, score_location string, score_quality string, score_space string, score_service string, " \
           "score_price string, price_range string"
    rows = [(str(i), n, "7.0", "a", 1, "https://x.test/hue/q", "c", "1", "1", "1", "1", "1", "p")
            for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, cols)
    norm = city_insights_normalized(df, ["hue"]).collect()[0]
    plain = city_insights(df, ["hue"]).collect()[0]
    assert (norm.sum_cafe, norm.sum_lau_nuong, norm.sum_pho, norm.sum_banh_mi) == (1, 1, 1, 2)
    assert (plain.sum_cafe, plain.sum_lau_nuong, plain.sum_pho, plain.sum_banh_mi) == (1, 1, 0, 1)


def test_price_bounds(spark):
    from foodlens.operators.insights import price_bounds

    # made-up price texts
    df = spark.createDataFrame([("35.000đ - 90.000đ",), ("35.000đ - 90.000đ 90.000đ",), ("no data",), ("",), (None,)], "p string")
    low, high = price_bounds(df["p"])
    assert [tuple(r) for r in df.select(low, high).collect()] == [
        (35000, 90000), (35000, 90000), (None, None), (None, None), (None, None)]
