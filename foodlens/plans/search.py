"""Jobs that find restaurants: by search words, and by likeness to another restaurant.

The SQL constants state each result over tables registered under their own names; the test
suite runs them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens.functions.province import first_contained, gazetteer_slugs
from foodlens.operators import search, similar
from foodlens.plans.feed import UPSERT_RESTAURANTS_BY_LINK_SQL, upsert_restaurants_by_link
from foodlens.plans.insights import _PUNCT, _SPACES
from foodlens.plans.listings import _FOLD
from foodlens.schemas import SCORE_COLUMNS
from foodlens.sources.tables import open_tables
from foodlens.workspace import materialize

# --- reference SQL -----------------------------------------------------------------------

_RESTAURANTS = f"""
r AS MATERIALIZED ({UPSERT_RESTAURANTS_BY_LINK_SQL}),
c AS (SELECT r.link, arg_min(p.slug, p.pos) AS city FROM r JOIN provinces p ON contains(r.link, p.slug) GROUP BY r.link)"""


def _terms(text: str) -> str:
    folded = _FOLD.format(col=f"nfc_normalize({text})")
    return f"list_filter(string_split_regex(translate({folded}, {_PUNCT}, {_SPACES}), '[ \\t\\n\\x0B\\f\\r]+'), lambda x: x <> '')"


SEARCH_RESTAURANTS_SQL = f"""
WITH {_RESTAURANTS},
t AS MATERIALIZED (SELECT link, {_terms("concat_ws(' ', name, CASE WHEN comments <> 'no data' THEN replace(comments, '<sep>', ' ') END)")} AS terms FROM r),
f AS (SELECT link, len(terms) AS size, unnest(terms) AS term FROM t),
g AS MATERIALIZED (SELECT link, size, term, count(*) AS times FROM f GROUP BY ALL),
n AS (SELECT term, count(*) AS having_it FROM g GROUP BY term),
s AS (SELECT DISTINCT split_part(split_part(url, '://', 2), '/', 2) AS city, regexp_extract(url, '[?&]q=([^&#]*)', 1) AS query FROM search_pages),
w AS (SELECT city, query, unnest(list_distinct({_terms("query")})) AS term FROM s WHERE city IN (SELECT slug FROM provinces)),
scored AS (
  SELECT city, query, link, round(sum(ln(1 + (total - having_it + 0.5) / (having_it + 0.5)) * 2.2 * times
                                      / (times + 0.3 + 0.9 * size / mean_size)), 6) AS score
  FROM w JOIN g USING (term) JOIN n USING (term) JOIN c USING (city, link),
       (SELECT count(*) AS total, avg(len(terms)) AS mean_size FROM t)
  GROUP BY city, query, link)
SELECT city, query, CAST(row_number() OVER (PARTITION BY city, query ORDER BY score DESC, link) AS INTEGER) AS rank, link, score
FROM scored QUALIFY rank <= 10
"""

SIMILAR_RESTAURANTS_SQL = f"""
WITH {_RESTAURANTS},
v AS MATERIALIZED (
  SELECT link, city, {", ".join(f"TRY_CAST({c} AS DOUBLE) AS {c}" for c in SCORE_COLUMNS)} FROM r JOIN c USING (link)
  WHERE {" AND ".join(f"regexp_full_match({c}, '[0-9]+([.][0-9]+)?')" for c in SCORE_COLUMNS)}),
d AS (SELECT a.link, b.link AS similar_link, a.city, round({" + ".join(f"(a.{c} - b.{c}) ** 2" for c in SCORE_COLUMNS)}, 6) AS distance
      FROM v a JOIN v b ON a.city = b.city AND a.link <> b.link)
SELECT link, CAST(row_number() OVER (PARTITION BY link ORDER BY distance, similar_link) AS INTEGER) AS rank, similar_link, city, distance
FROM d QUALIFY rank <= 5
"""


# --- jobs ---------------------------------------------------------------------------------

def _restaurants(spark: SparkSession, tables_dir: str, slugs: list[str]) -> DataFrame:
    current = upsert_restaurants_by_link(spark, tables_dir)
    return current.withColumn("city", first_contained(F.col("link"), slugs))


def search_restaurants(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Answer every search of the saved search pages from the restaurant table itself."""
    t = open_tables(spark, tables_dir)
    slugs = gazetteer_slugs(t.provinces)
    searches = materialize(search.requested_searches(t.search_pages, slugs), "search_restaurants", "searches")
    return search.rank_restaurants(_restaurants(spark, tables_dir, slugs), searches, k)


def similar_restaurants(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every restaurant, those of its province with the most similar aspect scores."""
    slugs = gazetteer_slugs(open_tables(spark, tables_dir).provinces)
    return similar.nearest_by_scores(_restaurants(spark, tables_dir, slugs), k)
