import os
import random
import tracemalloc

import pyarrow as pa
import pytest

from foodlens.operators import search, similar
from foodlens.plans import search as jobs
from foodlens.schemas import SCORE_COLUMNS
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [(jobs.search_restaurants, jobs.SEARCH_RESTAURANTS_SQL), (jobs.similar_restaurants, jobs.SIMILAR_RESTAURANTS_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = os.path.join(data_root(), scale)
    assert_same(job(spark, folder), sql, folder)


def test_searches_come_from_urls(spark):
    urls = ["https://a.test/hue/tim?q=pho-bo&page=1", "https://a.test/hue/tim?page=2&q=pho-bo#q=x", "https://a.test/x/tim?q=pho",
            "https://a.test/hue/tim?eq=pho", "hue?q=pho", None]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {tuple(r) for r in search.requested_searches(pages, ["hue"]).collect()} == {("hue", "pho-bo"), ("hue", "")}


def test_rare_terms_and_short_texts_rank_first(spark):
    rows = [("a", "hue", "Phở bò", "no data"), ("b", "hue", "Phở", "ngon<sep>rất ngon"), ("c", "hue", "Cơm", None),
            ("d", "hue", None, "bò<sep>phở"), ("e", "da-lat", "Phở bò", None)]
    restaurants = spark.createDataFrame(rows, "link string, city string, name string, comments string")
    searches = spark.createDataFrame([("hue", "pho-bo"), ("hue", ""), ("hue", "chao")], "city string, query string")
    got = search.rank_restaurants(restaurants, searches).collect()
    assert [(r.query, r.rank, r.link) for r in sorted(got, key=lambda r: r.rank)] == [
        ("pho-bo", 1, "a"), ("pho-bo", 2, "d"), ("pho-bo", 3, "b")]


@pytest.mark.parametrize("bits", [2, 9])
def test_nearest_equals_comparing_all(spark, monkeypatch, bits):
    monkeypatch.setattr(similar, "BLOCK_BITS", bits)
    rng = random.Random(bits)
    rows = [(f"l{i}", rng.choice(["a", "a", "b"]), *(str(rng.choice([0, 2.5, 7, 7.1, 10])) for _ in SCORE_COLUMNS)) for i in range(150)]
    rows += [(f"same{i}", "a", *["8.0"] * 5) for i in range(40)] + [("far", "a", *["900"] * 5), ("alone", "c", *["1"] * 5)]
    bad = [("none", "a", None, *["1"] * 4), ("text", "a", "no data", *["1"] * 4), ("nowhere", None, *["1"] * 5)]
    table = spark.createDataFrame(rows + bad, ", ".join(f"{c} string" for c in ["link", "city", *SCORE_COLUMNS]))
    want = set()
    for link, city, *own in rows:
        others = sorted((round(sum((float(x) - float(y)) ** 2 for x, y in zip(own, scores)), 6), other)
                        for other, place, *scores in rows if place == city and other != link)
        want |= {(link, rank, other, city, distance) for rank, (distance, other) in enumerate(others[:5], 1)}
    assert {tuple(r) for r in similar.nearest_by_scores(table).collect()} == want
    assert similar.nearest_by_scores(table.limit(0)).count() == 0


def test_memory_does_not_grow_with_the_blocks_of_a_batch():
    scores, links = [[float(i % 10), 1.0, 2.0, 3.0, 4.0] for i in range(64)], [[f"link{i}"] for i in range(64)]

    def peak(pairs):
        batch = pa.RecordBatch.from_pydict({"city": ["a"] * pairs, "scores": [scores] * pairs,
                                            "other_scores": [scores] * pairs, "links": [links] * pairs})
        tracemalloc.start()
        found = sum(part.num_rows for part in similar._nearest(5)(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found == 64 * 6 * pairs
        return most

    peak(1)
    assert peak(40) < 2 * peak(2)
