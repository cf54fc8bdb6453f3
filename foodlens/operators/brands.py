"""Brand (chain) pages: branch links, branch details and the per-brand roll-up.

A brand page lists its branches; each branch is a store page of its own.  The roll-up is two
joins and one aggregation, with no per-brand loop: edges (brand, position, branch link) join the extracted store details on the
branch link, then group by brand.  Order inside a brand always comes from ``branch_pos``,
never from the order of rows in a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from foodlens import workspace
from foodlens.functions.province import first_contained
from foodlens.operators import extract
from foodlens.operators.insights import decimal_value
from foodlens.schemas import BRAND_MARKER, COMMENT_SEP, DETAIL_COLUMNS, NO_DATA, SCORE_COLUMNS


def brand_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("url").contains(BRAND_MARKER))


def branch_edges(pages: DataFrame) -> DataFrame:
    """(link, branch_pos, branch_link) of every distinct brand page."""
    parsed = extract.parse_shop_pages(brand_pages(pages))
    return extract.branch_links(parsed).dropDuplicates(["link", "branch_pos"])


def join_branches(edges: DataFrame, details: DataFrame) -> DataFrame:
    """Each branch with its own store details; a branch without a stored page reads as empty."""
    d = details.withColumnRenamed("url", "branch_link")
    joined = edges.join(d, "branch_link", "left")
    fill = [
        F.coalesce(F.col("comments"), F.lit("")).alias("comments"),
        *[F.coalesce(F.col(c), F.lit(NO_DATA)).alias(c) for c in SCORE_COLUMNS],
        F.coalesce(F.col("price_range"), F.lit(NO_DATA)).alias("price_range"),
    ]
    return joined.select("link", "branch_pos", "branch_link", *fill)


def usable_branch() -> Column:
    """No detail equals 'no data' and every score reads as a number; empty comments are fine."""
    ok = F.lit(True)
    for c in DETAIL_COLUMNS:
        ok = ok & F.coalesce(F.col(c) != NO_DATA, F.lit(False))
    for c in SCORE_COLUMNS:
        ok = ok & decimal_value(c).isNotNull()
    return ok


def exact_mean(score: Column) -> Column:
    """The mean of decimal texts as a double: summed as decimals, so that no order changes its last digit."""
    value = score.try_cast("decimal(20,8)")
    return (F.sum(value) / F.count(value).cast("decimal(10,0)")).cast("double")


def rollup(branches: DataFrame, brand_links: DataFrame) -> DataFrame:
    """Per brand: branch counts, comments in branch order, mean scores and the last price."""
    b = branches.withColumn("usable", usable_branch())
    ordered = F.array_sort(F.collect_list(F.when(F.col("usable"), F.struct("branch_pos", "comments"))))
    per_brand = b.groupBy("link").agg(
        F.count(F.lit(1)).cast("int").alias("n_branches"),
        F.count_if("usable").cast("int").alias("n_used"),
        F.array_join(F.transform(ordered, lambda s: s["comments"]), COMMENT_SEP).alias("_comments"),
        *[exact_mean(F.when(F.col("usable"), F.col(c))).alias(c) for c in SCORE_COLUMNS],
        F.max_by("price_range", F.when(F.col("usable"), F.col("branch_pos"))).alias("_price"),
    )
    out = brand_links.join(per_brand, "link", "left")
    used = F.coalesce(F.col("n_used"), F.lit(0))
    return out.select(
        "link",
        F.coalesce("n_branches", F.lit(0)).cast("int").alias("n_branches"),
        used.cast("int").alias("n_used"),
        F.when(used > 0, F.col("_comments")).otherwise(F.lit(NO_DATA)).alias("comments"),
        *[F.when(used > 0, F.col(c)).alias(c) for c in SCORE_COLUMNS],
        F.when(used > 0, F.col("_price")).otherwise(F.lit(NO_DATA)).alias("price_range"),
    )


def parsed_once(pages: DataFrame, job: str) -> DataFrame:
    """Parse pages once and keep the parsed texts in the shared folder, for jobs that read them twice."""
    return workspace.materialize(extract.parse_shop_pages(pages), job, "parsed_pages")


def edges_of(parsed: DataFrame) -> DataFrame:
    return extract.branch_links(parsed.filter(F.col("url").contains(BRAND_MARKER))).dropDuplicates(
        ["link", "branch_pos"]
    )


def details_of(parsed: DataFrame) -> DataFrame:
    return extract.store_details(parsed).dropDuplicates(["url"])


def rollup_from_pages(pages: DataFrame) -> DataFrame:
    """Roll every distinct brand page of ``pages`` up from its branches' stored pages."""
    parsed = parsed_once(pages, "rollup_brands")
    links = parsed.filter(F.col("url").contains(BRAND_MARKER)).select(F.col("url").alias("link")).distinct()
    return rollup(join_branches(edges_of(parsed), details_of(parsed)), links)


def branch_counts(rolled: DataFrame, slugs: list[str]) -> DataFrame:
    """Per province of the brand link (NULL when none): brands, branches, used and empty brands."""
    with_city = rolled.withColumn("city", first_contained(F.col("link"), slugs))
    return with_city.groupBy("city").agg(
        F.count(F.lit(1)).alias("brands"),
        F.sum("n_branches").cast("bigint").alias("branches"),
        F.sum("n_used").cast("bigint").alias("used"),
        F.count_if(F.col("n_used") == 0).alias("empty_brands"),
    )
