"""Province insight jobs over the restaurant index and the listing rows.

The SQL constants state each result over tables registered under their own names; the test
suite runs them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foodlens import workspace
from foodlens.functions.province import gazetteer_slugs
from foodlens.operators import insights as ops
from foodlens.sources.index import Store, append_index
from foodlens.sources.tables import open_tables

# --- reference SQL -----------------------------------------------------------------------

# First gazetteer slug (by pos) contained in the link, per index document.
_INDEX_CITY = """
  SELECT r.doc_id, arg_min(p.slug, p.pos) AS city
  FROM restaurant_index r JOIN provinces p ON contains(r.link, p.slug)
  GROUP BY r.doc_id"""

_PUNCT = r"""'!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~'"""
_SPACES = "'" + " " * 32 + "'"

_RATED = f"""
  SELECT m.city, translate(lower(r.name), {_PUNCT}, {_SPACES}) AS nm, r.link
  FROM restaurant_index r JOIN ({_INDEX_CITY}) m USING (doc_id)
  WHERE r.doc_id IS NOT NULL AND r.name IS NOT NULL AND r.rating IS NOT NULL AND r.address IS NOT NULL
    AND r.review_count IS NOT NULL AND r.link IS NOT NULL AND r.comments IS NOT NULL
    AND r.score_location IS NOT NULL AND r.score_quality IS NOT NULL AND r.score_space IS NOT NULL
    AND r.score_service IS NOT NULL AND r.score_price IS NOT NULL AND r.price_range IS NOT NULL
    AND r.rating <> '_._'"""

_FLAGS = """
  (contains(nm, 'cafe') OR contains(nm, 'coffee') OR contains(nm, 'tea')) AS f_cafe,
  (contains(nm, 'lẩu') OR contains(nm, 'nướng')) AS f_lau_nuong,
  contains(nm, 'phở') AS f_pho,
  contains(nm, 'bánh mì') AS f_banh_mi"""

CITY_INSIGHTS_SQL = f"""
WITH s AS (SELECT city, link, {_FLAGS} FROM ({_RATED}))
SELECT city,
  CAST(count(*) FILTER (WHERE f_cafe) AS BIGINT) AS sum_cafe,
  CAST(count(*) FILTER (WHERE f_lau_nuong) AS BIGINT) AS sum_lau_nuong,
  CAST(count(*) FILTER (WHERE f_pho) AS BIGINT) AS sum_pho,
  CAST(count(*) FILTER (WHERE f_banh_mi) AS BIGINT) AS sum_banh_mi
FROM s GROUP BY city
"""

RATED_COUNT_BY_CITY_SQL = f"""
SELECT city, CAST(count(*) AS BIGINT) AS count FROM ({_RATED}) GROUP BY city
"""

CITY_INSIGHTS_DISTINCT_SQL = f"""
WITH s AS (SELECT city, link, {_FLAGS} FROM ({_RATED})),
l AS (SELECT city, link, bool_or(f_cafe) AS c, bool_or(f_lau_nuong) AS l, bool_or(f_pho) AS p,
             bool_or(f_banh_mi) AS b FROM s GROUP BY city, link)
SELECT city, CAST(count(*) AS BIGINT) AS restaurants,
  CAST(count(*) FILTER (WHERE c) AS BIGINT) AS sum_cafe,
  CAST(count(*) FILTER (WHERE l) AS BIGINT) AS sum_lau_nuong,
  CAST(count(*) FILTER (WHERE p) AS BIGINT) AS sum_pho,
  CAST(count(*) FILTER (WHERE b) AS BIGINT) AS sum_banh_mi
FROM l GROUP BY city
"""

_DEC = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"

MEAN_ASPECT_SCORES_BY_CITY_SQL = f"""
WITH d AS (
  SELECT DISTINCT name, rating, address, review_count, link, comments, score_location, score_quality,
         score_space, score_service, score_price, price_range FROM restaurant_index),
c AS (
  SELECT d.*, (SELECT arg_min(p.slug, p.pos) FROM provinces p WHERE contains(d.link, p.slug)) AS city FROM d)
SELECT city, CAST(count(*) AS BIGINT) AS records,
  avg(CASE WHEN regexp_full_match(score_location, {_DEC}) THEN CAST(score_location AS DOUBLE) END) AS mean_location,
  avg(CASE WHEN regexp_full_match(score_quality, {_DEC}) THEN CAST(score_quality AS DOUBLE) END) AS mean_quality,
  avg(CASE WHEN regexp_full_match(score_space, {_DEC}) THEN CAST(score_space AS DOUBLE) END) AS mean_space,
  avg(CASE WHEN regexp_full_match(score_service, {_DEC}) THEN CAST(score_service AS DOUBLE) END) AS mean_service,
  avg(CASE WHEN regexp_full_match(score_price, {_DEC}) THEN CAST(score_price AS DOUBLE) END) AS mean_price
FROM c WHERE city IS NOT NULL GROUP BY city
"""

TOP_RATED_PER_CITY_SQL = f"""
WITH r AS (
  SELECT link, CAST(rating AS DOUBLE) AS rating, review_count,
         (SELECT arg_min(p.slug, p.pos) FROM provinces p WHERE contains(i.link, p.slug)) AS city
  FROM restaurant_index i WHERE link IS NOT NULL AND regexp_full_match(rating, {_DEC})),
l AS (SELECT city, link, max(rating) AS rating, CAST(coalesce(max(review_count), 0) AS BIGINT) AS reviews
      FROM r WHERE city IS NOT NULL GROUP BY city, link),
k AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY rating DESC, reviews DESC, link ASC) AS rank FROM l)
SELECT city, CAST(rank AS INTEGER) AS rank, link, rating, reviews FROM k WHERE rank <= 5
"""

LISTING_SUMMARY_BY_CITY_SQL = """
WITH r AS (
  SELECT s.*, coalesce((SELECT arg_min(p.slug, p.pos) FROM provinces p WHERE contains(s.link, p.slug)), 'unknown') AS city
  FROM search_rows s WHERE link IS NOT NULL),
l AS (SELECT city, link, count(*) AS rows, count(*) FILTER (WHERE rating = '_._') AS unrated,
             coalesce(max(review_count), 0) AS reviews FROM r GROUP BY city, link)
SELECT city, CAST(sum(rows) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS links,
       CAST(sum(unrated) AS BIGINT) AS unrated, CAST(sum(reviews) AS BIGINT) AS reviews
FROM l GROUP BY city
"""


# --- jobs ---------------------------------------------------------------------------------

def _index_and_slugs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    t = open_tables(spark, tables_dir)
    return t.restaurant_index, gazetteer_slugs(t.provinces)


def city_insights(spark: SparkSession, tables_dir: str, insights: Store | None = None,
                  insights_name: str = "insights") -> DataFrame:
    """Flagship job: category totals per province, appended to the insights table.

    The totals (at most one row per province) are written once to a run folder and appended
    from there, so the index is scanned once; a re-run appends the rows again.
    """
    index, slugs = _index_and_slugs(spark, tables_dir)
    result = ops.city_insights(index, slugs)
    run = workspace.location(spark, "city_insights", "result")
    result.coalesce(1).write.parquet(run)
    written = spark.read.parquet(run)
    store = insights or Store(root=workspace.location(spark, "city_insights", "tables", run_id="shared"))
    append_index(written, store, insights_name)
    return written


def rated_count_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    index, slugs = _index_and_slugs(spark, tables_dir)
    return ops.count_by_city(index, slugs)


def city_insights_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    index, slugs = _index_and_slugs(spark, tables_dir)
    return ops.city_insights_distinct(index, slugs)


def city_insights_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    index, slugs = _index_and_slugs(spark, tables_dir)
    return ops.city_insights_normalized(index, slugs)


def aspect_rating_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each aspect score adds to a restaurant's overall rating."""
    weights = ops.rating_weights(open_tables(spark, tables_dir).restaurant_index)
    return spark.createDataFrame(weights, "term string, weight double, records bigint")


def mean_aspect_scores_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    index, slugs = _index_and_slugs(spark, tables_dir)
    return ops.mean_aspect_scores_by_city(index, slugs)


def top_rated_per_city(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    index, slugs = _index_and_slugs(spark, tables_dir)
    return ops.top_rated_per_city(index, slugs, k)


def listing_summary_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return ops.listing_summary_by_city(t.search_rows, gazetteer_slugs(t.provinces))


def approx_distinct_links_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    index, slugs = _index_and_slugs(spark, tables_dir)
    return ops.approx_distinct_links_by_city(index, slugs)


def approx_review_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return ops.approx_review_count_quantiles(t.search_rows, gazetteer_slugs(t.provinces))


PRICE_RANGE_BY_CITY_SQL = """
WITH p AS (
  SELECT link,
    CAST(replace(regexp_extract(price_range, '^\\s*([0-9][0-9.]*)\\s*đ\\s*-\\s*([0-9][0-9.]*)\\s*đ', 1), '.', '') AS BIGINT) AS low,
    CAST(replace(regexp_extract(price_range, '^\\s*([0-9][0-9.]*)\\s*đ\\s*-\\s*([0-9][0-9.]*)\\s*đ', 2), '.', '') AS BIGINT) AS high,
    (SELECT arg_min(pr.slug, pr.pos) FROM provinces pr WHERE contains(r.link, pr.slug)) AS city
  FROM restaurant_index r
  WHERE link IS NOT NULL AND regexp_matches(price_range, '^\\s*([0-9][0-9.]*)\\s*đ\\s*-\\s*([0-9][0-9.]*)\\s*đ')),
l AS (SELECT city, link, min(low) AS low, max(high) AS high FROM p WHERE city IS NOT NULL GROUP BY city, link)
SELECT city, CAST(count(*) AS BIGINT) AS restaurants, min(low) AS min_low, avg(low) AS avg_low,
       avg(high) AS avg_high, max(high) AS max_high
FROM l GROUP BY city
"""


def price_range_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low and high prices per province over distinct indexed restaurants with a price range."""
    index, slugs = _index_and_slugs(spark, tables_dir)
    return ops.price_range_by_city(index, slugs)
