"""Enrichment: listing rows plus stored pages become full restaurant records.

One detail per distinct link:

* a link with a zero-review row gets placeholder details and needs no page;
* a link with any other row needs a page: brands are rolled up from their branches, stores
  read their own page (a missing page counts as empty HTML), links without a URL scheme are
  rejected;
* a fetched detail replaces the placeholder.

Every listing row then joins its link's detail.  The pages are parsed once, map-side, and only
the extracted details are shuffled; the join of listing rows to details is an equi-join on a
unique right side, so a chain store link that fills a large share of the rows only makes one
task's input larger (adaptive execution splits such a skewed partition), never a blow-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from foodlens.operators import brands
from foodlens.operators.listings import has_scheme, is_brand, plan_fetches
from foodlens.schemas import DETAIL_COLUMNS, LISTING_COLUMNS, NO_DATA, SCORE_COLUMNS
from foodlens.workspace import materialize


def placeholder() -> list:
    return [F.lit(NO_DATA).alias(c) for c in DETAIL_COLUMNS]


def link_details(placeholders: DataFrame, fetch: DataFrame, pages: DataFrame) -> DataFrame:
    """The details of the links to ``fetch``, and placeholders for links that have nothing better.

    Pages are parsed once and the parsed texts written to the shared folder, because both the
    store details and the brand edges read them.
    """
    parsed = brands.parsed_once(pages, "enrich_listings")
    return choose_details(placeholders, fetch, brands.details_of(parsed), brands.edges_of(parsed))


def choose_details(placeholders: DataFrame, fetch: DataFrame, details: DataFrame, edges: DataFrame) -> DataFrame:
    """One detail per link, from the ``details`` of stored pages and the ``edges`` of brand pages."""
    fetch = classify_links(fetch)
    stores = fetch.filter(~F.col("is_brand")).select("link")
    store_details = stores.join(details.withColumnRenamed("url", "link"), "link", "left").select(
        "link",
        F.coalesce("comments", F.lit("")).alias("comments"),
        *[F.coalesce(c, F.lit(NO_DATA)).alias(c) for c in SCORE_COLUMNS],
        F.coalesce("price_range", F.lit(NO_DATA)).alias("price_range"),
    )

    brand_links = fetch.filter(F.col("is_brand")).select("link")
    rolled = brands.rollup(brands.join_branches(edges, details), brand_links)
    used = F.col("n_used") > 0
    brand_details = rolled.select(
        "link",
        *[F.when(used, F.col(c).cast("string") if c in SCORE_COLUMNS else F.col(c)).otherwise(F.lit(NO_DATA)).alias(c)
          for c in DETAIL_COLUMNS],
    )

    fetched = store_details.unionByName(brand_details)
    return fetched.unionByName(placeholders.join(fetched.select("link"), "link", "left_anti"))


def enrich(rows: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(restaurants, rejects): every listing row whose link has a detail, and every refused row.

    Rejects are listing rows with a NULL link, and rows of a link that needs a page but has no URL
    scheme; ``reason`` says which.  Such a link keeps its placeholder if it has one, and its rows
    are then in both tables.  The details are stored once and joined from the files, so adaptive
    execution can split the rows of a link that fills a large share of the listings.
    """
    placeholders, to_fetch = route_by_reviews(rows)
    fetch, refused = split_invalid_links(to_fetch)
    details = materialize(link_details(placeholders, fetch, pages), "enrich_listings", "details")
    with_link = rows.filter(F.col("link").isNotNull())
    restaurants = join_details(with_link.select("hit_id", *LISTING_COLUMNS), details)
    missing = with_link.join(refused, "link", "left_semi").withColumn("reason", F.lit("rejected_link"))
    null_links = rows.filter(F.col("link").isNull()).withColumn("reason", F.lit("no_link"))
    rejects = missing.unionByName(null_links)
    return restaurants, rejects


def classify_links(df: DataFrame, link: str = "link") -> DataFrame:
    """Adds ``is_brand``: the link contains the brand marker anywhere."""
    return df.withColumn("is_brand", is_brand(F.col(link)))


def split_invalid_links(df: DataFrame, link: str = "link") -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): links with a URL scheme, and the rest (NULL links included)."""
    ok = F.coalesce(has_scheme(F.col(link)), F.lit(False))
    return df.filter(ok), df.filter(~ok)


def route_by_reviews(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(placeholders, to_fetch) per distinct link.

    A link with a zero-review row gets seven 'no data' details; a link with any other row,
    a NULL count included, is to be fetched.
    """
    plan = plan_fetches(listings)
    placeholders = plan.filter(F.col("zero_rows") > 0).select("link", *placeholder())
    return placeholders, plan.filter(F.col("other_rows") > 0).select("link")


def join_details(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Every listing row with its link's detail (inner join); duplicate listing rows stay."""
    return listings.join(details, "link", "inner").select(*listings.columns, *DETAIL_COLUMNS)
