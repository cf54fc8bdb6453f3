"""Jobs over stored pages: search result pages, store pages and brand pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens import workspace
from foodlens.functions import province
from foodlens.functions.text import replace_punctuation
from foodlens.operators import brands, extract, listings, scoring
from foodlens.schemas import BRAND_MARKER
from foodlens.plans.comments import scoring_model
from foodlens.sources import listing_csv, versioned
from foodlens.sources.tables import open_tables


def parsed_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.parse_search_pages(open_tables(spark, tables_dir).search_pages)


def store_details_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details of every stored page, one row per distinct url, with its http_status."""
    parsed = extract.parse_shop_pages(open_tables(spark, tables_dir).shop_pages)
    return extract.store_details(parsed, keep=["http_status"]).dropDuplicates(["url"])


def extract_search_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.search_listings(parsed_search_pages(spark, tables_dir))


def extract_result_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.result_counts(parsed_search_pages(spark, tables_dir))


def extract_store_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_details_by_url(spark, tables_dir).drop("http_status")


def extract_branch_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brands.branch_edges(open_tables(spark, tables_dir).shop_pages)


def join_branch_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = brands.parsed_once(open_tables(spark, tables_dir).shop_pages, "join_branch_details")
    return brands.join_branches(brands.edges_of(parsed), brands.details_of(parsed))


def rollup_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brands.rollup_from_pages(open_tables(spark, tables_dir).shop_pages)


def brand_branch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    rolled = brands.rollup_from_pages(t.shop_pages)
    return brands.branch_counts(rolled, province.gazetteer_slugs(t.provinces))


def store_page_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    stores = store_details_by_url(spark, tables_dir).filter(~F.col("url").contains(BRAND_MARKER))
    return stores.groupBy("http_status").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("comments") != "").alias("with_comments"),
        F.count_if(F.col("score_location") != "no data").alias("with_scores"),
        F.count_if(F.col("price_range") != "no data").alias("with_price"),
    )


def attach_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct listing link with its stored page (NULL when none), each page once."""
    t = open_tables(spark, tables_dir)
    links = t.search_rows.select(F.col("link").alias("url")).filter(F.col("url").isNotNull()).distinct()
    pages = t.shop_pages.select("url", "http_status", "html").dropDuplicates(["url"])
    return links.join(pages, "url", "left")


def search_demand_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province of the search: saved pages, extracted result blocks and the largest total."""
    t = open_tables(spark, tables_dir)
    slugs = province.gazetteer_slugs(t.provinces)
    parsed = extract.parse_search_pages(t.search_pages)
    segment = F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^/?#]*)", 1)
    city = F.when(segment.isin(*slugs), segment).otherwise(F.lit("unknown"))
    pages = parsed.select(city.alias("city"), F.size("blocks").alias("results"),
                          extract.result_total(F.col("first_line")).alias("total"))
    return pages.groupBy("city").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("results").cast("bigint").alias("results"),
        F.max("total").alias("max_total"),
    )


def crawl_search_pages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Extract listings from every saved search page into a headed CSV listing folder.

    The folder replaces the one of an earlier run once it is complete; the result count of each
    page is written beside it.
    """
    parsed = workspace.materialize(parsed_search_pages(spark, tables_dir), "crawl_search_pages", "parsed")
    rows = extract.search_listings(parsed)
    out = output or workspace.location(spark, "crawl_search_pages", "output")
    listing_csv.write_listings(rows, f"{out}/listings")
    versioned.write_version(extract.result_counts(parsed), f"{out}/result_counts")
    return rows


def concat_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted listings and saved listing rows stacked over the union of their columns."""
    extracted = extract_search_listings(spark, tables_dir)
    saved = open_tables(spark, tables_dir).search_rows
    return extracted.unionByName(saved, allowMissingColumns=True).select(
        "page_id", "pos", "hit_id", "source_file", "line_no", "name", "rating", "address", "review_count", "link"
    )


def pages_to_fetch(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The pages that the next crawl still has to fetch, written as a new version of the crawler's list."""
    t = open_tables(spark, tables_dir)
    frontier = listings.crawl_frontier(t.search_rows, brands.branch_edges(t.shop_pages), t.shop_pages)
    return versioned.replace(frontier, output or workspace.location(spark, "pages_to_fetch", "urls"))


def build_review_table(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                       output: str | None = None) -> DataFrame:
    """Single reviews with reviewer, date, score, text and class, in place of the table's last version."""
    model = scoring_model(spark, model_path)
    reviews = extract.store_reviews(open_tables(spark, tables_dir).shop_pages)
    cleaned = reviews.withColumn("cleaned", F.coalesce(replace_punctuation("comment"), F.lit("")))
    scored = scoring.classify(cleaned, model, keep=reviews.columns, comment="cleaned")
    table = scored.withColumn("prediction", F.when(F.col("comment").isNotNull(), F.col("prediction")))
    return versioned.replace(table, output or workspace.location(spark, "build_review_table", "reviews"))


def review_dates_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and distinct reviewers per province and month; NULL where a review has no valid date."""
    t = open_tables(spark, tables_dir)
    reviews = extract.store_reviews(t.shop_pages).select(
        province.city_or_unknown("url", province.gazetteer_slugs(t.provinces)).alias("city"),
        F.trunc("review_date", "month").alias("month"), F.when(F.col("reviewer") != "", F.col("reviewer")).alias("reviewer"))
    return reviews.groupBy("city", "month").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("reviewer").alias("reviewers"))
