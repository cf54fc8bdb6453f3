"""Jobs over the crawled listing rows (one row per search result, from the listing CSV files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens import workspace
from foodlens.functions.province import gazetteer_names, gazetteer_slugs
from foodlens.functions.text import FOLD_FROM, FOLD_TO
from foodlens.operators import listings as ops
from foodlens.sources.tables import open_tables

# --- reference SQL -----------------------------------------------------------------------

LISTING_FILE_PROFILE_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT link) AS BIGINT) AS links,
  CAST(count(*) FILTER (WHERE rating = '_._') AS BIGINT) AS unrated,
  CAST(count(*) FILTER (WHERE contains(link, 'thuong-hieu')) AS BIGINT) AS brand_rows,
  CAST(count(*) FILTER (WHERE link IS NULL) AS BIGINT) AS null_links
FROM search_rows GROUP BY source_file
"""

UNREVIEWED_LINKS_PER_FILE_SQL = """
SELECT source_file, CAST(count(DISTINCT CASE WHEN review_count = 0 THEN link END) AS BIGINT) AS n_links
FROM search_rows GROUP BY source_file
"""

LINK_RATING_CONFLICTS_SQL = """
SELECT link, CAST(count(*) AS BIGINT) AS n_rows, list_sort(list(DISTINCT rating)) AS ratings
FROM search_rows WHERE link IS NOT NULL AND rating IS NOT NULL
GROUP BY link HAVING count(DISTINCT rating) >= 2
"""

MOST_LISTED_LINKS_SQL = """
WITH l AS (SELECT link, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT source_file) AS BIGINT) AS n_files
           FROM search_rows WHERE link IS NOT NULL GROUP BY link)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, link ASC) AS INTEGER) AS rank, link, n_rows, n_files
FROM l ORDER BY n_rows DESC, link ASC LIMIT 20
"""

VALIDATE_LISTING_ROWS_SQL = """
SELECT hit_id, CASE
  WHEN link IS NULL THEN 'no_link'
  WHEN NOT regexp_matches(link, '^[A-Za-z][A-Za-z0-9+.-]*://') AND review_count IS DISTINCT FROM 0 THEN 'bad_link'
  WHEN name IS NULL THEN 'no_name'
  WHEN (rating = '_._' AND review_count IS NOT NULL AND review_count <> 0)
    OR (review_count = 0 AND rating IS NOT NULL AND rating <> '_._') THEN 'rating_mismatch'
  ELSE 'ok' END AS reason
FROM search_rows
"""

PLAN_PAGE_FETCHES_SQL = """
WITH l AS (
  SELECT link, CAST(count(*) FILTER (WHERE review_count = 0) AS BIGINT) AS zero_rows,
         CAST(count(*) FILTER (WHERE review_count IS DISTINCT FROM 0) AS BIGINT) AS other_rows
  FROM search_rows WHERE link IS NOT NULL GROUP BY link)
SELECT link, zero_rows, other_rows, contains(link, 'thuong-hieu') AS is_brand,
  regexp_matches(link, '^[A-Za-z][A-Za-z0-9+.-]*://') AS has_scheme,
  CASE WHEN other_rows > 0 AND NOT regexp_matches(link, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN 'reject'
       WHEN other_rows > 0 AND contains(link, 'thuong-hieu') THEN 'brand'
       WHEN other_rows > 0 THEN 'store' ELSE 'placeholder' END AS action
FROM l
"""

UNION_LISTING_SOURCES_SQL = """
SELECT 'csv' AS source, name, rating, address, review_count, link FROM search_rows
UNION ALL
SELECT 'index' AS source, name, rating, address, review_count, link FROM restaurant_index
"""

ADDRESS_LINK_PROVINCE_MISMATCH_SQL = """
WITH a AS (
  SELECT s.hit_id,
    (SELECT arg_min(p.slug, p.pos) FROM provinces p
      WHERE p.name = trim(regexp_extract(s.address, '[^,]*$'))) AS address_city,
    (SELECT arg_min(p.slug, p.pos) FROM provinces p WHERE contains(s.link, p.slug)) AS link_city
  FROM search_rows s)
SELECT hit_id, address_city, link_city FROM a
WHERE address_city IS NOT NULL AND link_city IS NOT NULL AND address_city <> link_city
"""

_FOLD = f"translate(lower({{col}}), '{FOLD_FROM}', '{FOLD_TO}')"

FOLD_ACCENT_NAMES_SQL = f"SELECT hit_id, {_FOLD.format(col='name')} AS folded FROM search_rows"

FIND_RESTAURANTS_BY_NAME_SQL = f"""
SELECT link, CAST(count(*) AS BIGINT) AS hits, min(name) AS name FROM search_rows
WHERE link IS NOT NULL AND contains({_FOLD.format(col='name')}, {_FOLD.format(col="'banh mi'")})
GROUP BY link
"""

BUILD_GAZETTEER_SQL = f"""
SELECT pos, replace(trim({_FOLD.format(col='name')}), ' ', '-') AS slug_built FROM provinces
"""


# --- jobs ---------------------------------------------------------------------------------

def fold_accent_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fold_names(open_tables(spark, tables_dir).search_rows)


def build_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.build_gazetteer(open_tables(spark, tables_dir).provinces)


def detect_link_province_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return ops.detect_province_exact(t.search_rows, gazetteer_slugs(t.provinces))


def find_restaurants_by_name(spark: SparkSession, tables_dir: str, q: str = "banh mi") -> DataFrame:
    return ops.find_by_name(open_tables(spark, tables_dir).search_rows, q)


def address_link_province_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return ops.address_link_mismatch(t.search_rows, gazetteer_slugs(t.provinces), gazetteer_names(t.provinces))


def listing_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.file_profile(open_tables(spark, tables_dir).search_rows)


def unreviewed_links_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unreviewed_links_per_file(open_tables(spark, tables_dir).search_rows)


def link_rating_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rating_conflicts(open_tables(spark, tables_dir).search_rows)


def most_listed_links(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return ops.most_listed_links(open_tables(spark, tables_dir).search_rows, k)


def validate_listing_rows(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Reason per listing row; rows that are not 'ok' go to ``<output>/quarantine`` with their values."""
    checked = ops.validate_listings(open_tables(spark, tables_dir).search_rows)
    out = output or workspace.location(spark, "validate_listing_rows", "output")
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    written = spark.read.parquet(f"{out}/checked")
    written.filter(F.col("reason") != "ok").write.mode("overwrite").parquet(f"{out}/quarantine")
    return written.select("hit_id", "reason")


def plan_page_fetches(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Fetch plan per distinct link; rejected links are written to ``<output>/rejects``."""
    plan = ops.plan_fetches(open_tables(spark, tables_dir).search_rows)
    out = output or workspace.location(spark, "plan_page_fetches", "output")
    plan.write.mode("overwrite").parquet(f"{out}/plan")
    written = spark.read.parquet(f"{out}/plan")
    written.filter(F.col("action") == "reject").write.mode("overwrite").parquet(f"{out}/rejects")
    return written


def union_listing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return ops.union_listing_sources(t.search_rows, t.restaurant_index)


def group_duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.group_duplicates(open_tables(spark, tables_dir).search_rows)
