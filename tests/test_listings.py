import os

import pytest

from foodlens.plans import listings as jobs
from tests.conftest import data_root
from tests.oracle import assert_same, duck

SCALES = ["sf0.01", "odd"]

CASES = [
    (jobs.listing_file_profile, jobs.LISTING_FILE_PROFILE_SQL),
    (jobs.unreviewed_links_per_file, jobs.UNREVIEWED_LINKS_PER_FILE_SQL),
    (jobs.link_rating_conflicts, jobs.LINK_RATING_CONFLICTS_SQL),
    (jobs.most_listed_links, jobs.MOST_LISTED_LINKS_SQL),
    (jobs.validate_listing_rows, jobs.VALIDATE_LISTING_ROWS_SQL),
    (jobs.plan_page_fetches, jobs.PLAN_PAGE_FETCHES_SQL),
    (jobs.union_listing_sources, jobs.UNION_LISTING_SOURCES_SQL),
    (jobs.address_link_province_mismatch, jobs.ADDRESS_LINK_PROVINCE_MISMATCH_SQL),
    (jobs.fold_accent_names, jobs.FOLD_ACCENT_NAMES_SQL),
    (jobs.find_restaurants_by_name, jobs.FIND_RESTAURANTS_BY_NAME_SQL),
    (jobs.build_gazetteer, jobs.BUILD_GAZETTEER_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = os.path.join(data_root(), scale)
    assert_same(job(spark, folder), sql, folder)


def test_gazetteer_rebuilds_slugs(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = jobs.build_gazetteer(spark, folder).collect()
    slugs = dict(duck(folder).execute("SELECT pos, slug FROM provinces").fetchall())
    assert len(rows) == 63
    assert all(slugs[r.pos] == r.slug_built for r in rows)


def test_fold_examples(spark):
    # made-up names
    from pyspark.sql import functions as F

    from foodlens.functions import text

    df = spark.createDataFrame([("Đắk Lắk",), ("École Über Niño",), ("Ba\u0301nh",), (None,), ("    Hồ Chí Minh",), ("Hà  Nội",)], "s string")
    got = [tuple(r) for r in df.select(text.fold_accents("s"), text.slugify("s")).collect()]
    assert got == [("dak lak", "dak-lak"), ("ecole über niño", "ecole-über-niño"), ("ba\u0301nh", "ba\u0301nh"),
                   (None, None), ("    ho chi minh", "ho-chi-minh"), ("ha  noi", "ha--noi")]
    again = df.select(text.fold_accents(text.fold_accents("s")).alias("a"), text.fold_accents("s").alias("b"),
                      F.col("s"))
    for r in again.collect():
        assert r.a == r.b
        assert r.s is None or len(r.b) == len(r.s)


def test_exact_province(spark):
    # made-up links
    from foodlens.operators.listings import detect_province_exact

    slugs = ["hue", "da-nang", "ha-noi", "ho-chi-minh"]
    rows = [(1, "https://x.test/ho-chi-minh/bun-bo-hue"), (2, "https://x.test/thuong-hieu/a?c=da-nang"),
            (3, "/ha-noi/quan-1"), (4, None), (5, "https://x.test/HA-NOI/x"), (6, "https://x.test/khac/hue-1")]
    df = spark.createDataFrame(rows, "hit_id bigint, link string")
    got = {r.hit_id: (r.city, r.loose_city, r.differs) for r in detect_province_exact(df, slugs).collect()}
    assert got == {1: ("ho-chi-minh", "hue", True), 2: ("da-nang", "da-nang", False), 3: ("ha-noi", "ha-noi", False),
                   4: ("no data", "no data", False), 5: (None, None, False), 6: (None, "hue", False)}


def _components(rows):
    """Brute-force union-find over all pairs, for checking the Spark grouping."""
    import re

    from foodlens.functions.text import FOLD_FROM, FOLD_TO

    table = str.maketrans(FOLD_FROM, FOLD_TO)

    def norm(s):
        return re.sub(r"\s+", " ", s.lower().translate(table).strip())

    parent = {h: h for h, *_ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for h, name, address, link in rows:
        keys = []
        if link is not None:
            keys.append(("L", link))
        if name is not None and address is not None:
            keys.append(("N", norm(name), norm(address)))
        for k in keys:
            if k in first:
                a, b = find(h), find(first[k])
                parent[max(a, b)] = min(a, b)
            else:
                first[k] = h
    groups = {}
    for h in parent:
        groups.setdefault(find(h), []).append(h)
    out = {}
    for members in groups.values():
        for h in members:
            out[h] = (min(members), len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_group_duplicates_brute_force(spark, scale):
    folder = os.path.join(data_root(), scale)
    rows = duck(folder).execute("SELECT hit_id, name, address, link FROM search_rows").fetchall()
    want = _components(rows)
    got = {r.hit_id: (r.group_id, r.group_size) for r in jobs.group_duplicate_listings(spark, folder).collect()}
    assert got == want


def test_group_duplicates_chain(spark):
    # made-up rows: 1-2 share a link, 2-3 share name and address, 4 is alone, 5 has no keys
    rows = [(3, "Phở  Bò ", "1 Đường A", "https://x.test/b"), (2, "pho bo", "1 duong a", "https://x.test/a"),
            (1, "Khác", "2 Đường B", "https://x.test/a"), (4, "Khác", None, "https://x.test/c"), (5, None, None, None)]
    from foodlens.operators.listings import group_duplicates

    df = spark.createDataFrame(rows, "hit_id bigint, name string, address string, link string")
    got = {r.hit_id: (r.group_id, r.group_size) for r in group_duplicates(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_group_duplicates_long_chain(spark):
    from foodlens.operators.listings import group_duplicates

    # made-up chain: row i shares a link with row i+1 on even i, and a name+address on odd i
    n = 200
    rows = []
    for i in range(n):
        rows.append((n - i, f"N{(i + 1) // 2}", "A", f"https://x.test/{i // 2}"))
    df = spark.createDataFrame(rows, "hit_id bigint, name string, address string, link string")
    got = {r.hit_id: (r.group_id, r.group_size) for r in group_duplicates(df).collect()}
    assert set(got.values()) == {(1, n)}
