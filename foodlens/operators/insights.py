"""Province insights over the restaurant index and the listing rows.

All of these are one projection followed by one or two aggregations.  With at most 63
provinces (plus 'unknown'), partial aggregation on the map side absorbs any skew: a province,
or a chain store link, holding a third of the rows costs one map-side hash entry, not a hot
reducer.  Per-link aggregates are grouped by link first so that partial aggregation collapses
repeated copies before the shuffle.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from foodlens.functions import province, text
from foodlens.schemas import RESTAURANT_COLUMNS, SCORE_COLUMNS, UNRATED

# Category keywords tested as substrings of the cleaned, lower-cased name (accent-sensitive).
CATEGORY_KEYWORDS = {
    "cafe": ["cafe", "coffee", "tea"],
    "lau_nuong": ["lẩu", "nướng"],
    "pho": ["phở"],
    "banh_mi": ["bánh mì"],
}

# A text that reads as a decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def decimal_value(col: Column | str) -> Column:
    """The value of a text that reads as a decimal number, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def rating_weights(index: DataFrame) -> list[tuple[str, float | None, int]]:
    """(term, weight, records): least squares of the rating on the five aspect scores.

    Copies of a record count once, and only records with six decimal numbers do.  Tasks add up exact
    products of decimals; the driver gets one row of sums and solves six equations.  Of equally good
    fits it takes the one with the smallest weights.
    """
    columns = ["rating", *SCORE_COLUMNS]
    numbers = [F.when(F.col(c).rlike(DECIMAL_TEXT), F.col(c).try_cast("decimal(15,6)")).alias(c) for c in columns]
    records = index.select(*RESTAURANT_COLUMNS).distinct().select(*numbers).na.drop("any")
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = records.agg(F.count(F.lit(1)), *(F.sum(c) for c in columns), *(F.sum(F.col(a) * F.col(b)) for a, b in pairs)).first()
    terms, n = ["intercept", *(c.removeprefix("score_") for c in SCORE_COLUMNS)], sums[0]
    if not n:
        return [(term, None, 0) for term in terms]
    total = dict(zip(columns, map(Fraction, sums[1:])))
    spread = {}
    for (a, b), products in zip(pairs, sums[1 + len(columns):]):
        spread[a, b] = spread[b, a] = float(Fraction(products) - total[a] * total[b] / n)
    left = np.array([[spread[a, b] for b in SCORE_COLUMNS] for a in SCORE_COLUMNS])
    weights = np.linalg.lstsq(left, np.array([spread["rating", a] for a in SCORE_COLUMNS]), rcond=1e-12)[0]
    mean = {c: float(total[c] / n) for c in columns}
    intercept = mean["rating"] - sum(w * mean[c] for w, c in zip(weights, SCORE_COLUMNS))
    return [(term, float(weight), n) for term, weight in zip(terms, [intercept, *weights])]


def flag(name: Column, words: list[str]) -> Column:
    """1 when the cleaned, lower-cased name contains one of ``words``, else 0 (also for NULL)."""
    return text.contains_any(text.name_for_matching(name), words).cast("int")


def category_flags(name: Column, keywords: dict[str, list[str]] = CATEGORY_KEYWORDS) -> dict[str, Column]:
    cleaned = text.name_for_matching(name)
    return {cat: text.contains_any(cleaned, words) for cat, words in keywords.items()}


def rated_restaurants(index: DataFrame, slugs: list[str]) -> DataFrame:
    """Index rows with no NULL anywhere and a rating other than '_._', with their province.

    The NULL test covers every stored column, not only those used later, and runs before any
    projection so that rows with a NULL in an unused column still drop out (the tests reach
    the Parquet scan as pushed filters).  ``city`` is NULL when no province matches; callers
    drop that group after aggregating, so the 63-way match is evaluated once per row.
    """
    rated = index.na.drop("any").filter(F.col("rating") != UNRATED)
    return rated.withColumn("city", province.first_contained(F.col("link"), slugs))


def matched(per_city: DataFrame) -> DataFrame:
    """Drop the group of rows whose link matched no province."""
    return per_city.filter(F.col("city").isNotNull())


def sum_categories_by_city(rows: DataFrame, keywords: dict[str, list[str]] = CATEGORY_KEYWORDS) -> DataFrame:
    """Rows per province whose cleaned name holds each category's keywords.

    The cleaned name is projected once, so the keyword tests share it and only (city, name)
    reaches the aggregate.
    """
    cleaned = rows.select("city", text.name_for_matching(F.col("name")).alias("_nm"))
    sums = [F.count_if(text.contains_any(F.col("_nm"), words)).alias(f"sum_{k}") for k, words in keywords.items()]
    return matched(cleaned.groupBy("city").agg(*sums))


def city_insights(index: DataFrame, slugs: list[str],
                  keywords: dict[str, list[str]] = CATEGORY_KEYWORDS) -> DataFrame:
    """Per province, rated rows whose names signal each food category (copies counted)."""
    return sum_categories_by_city(rated_restaurants(index, slugs), keywords=keywords)


def city_insights_normalized(index: DataFrame, slugs: list[str],
                             keywords: dict[str, list[str]] = CATEGORY_KEYWORDS) -> DataFrame:
    """As city_insights, with names brought to NFC first so decomposed accents still match.

    NFC runs in Python (Arrow batches), so rows are first counted per (province, name) with
    partial aggregation: Python sees each distinct name of a province once, however many
    copies the index holds.
    """
    per_name = rated_restaurants(index, slugs).groupBy("city", "name").agg(F.count(F.lit(1)).alias("n"))
    per_name = matched(per_name)
    flags = category_flags(text.nfc(F.col("name")), keywords)
    return per_name.groupBy("city").agg(
        *[F.sum(F.when(f, F.col("n")).otherwise(0)).cast("bigint").alias(f"sum_{k}") for k, f in flags.items()]
    )


def count_by_city(index: DataFrame, slugs: list[str]) -> DataFrame:
    """Rated rows per province, as reported before the category sums."""
    return matched(rated_restaurants(index, slugs).groupBy("city").agg(F.count(F.lit(1)).alias("count")))


def city_insights_distinct(index: DataFrame, slugs: list[str],
                           keywords: dict[str, list[str]] = CATEGORY_KEYWORDS) -> DataFrame:
    """Category totals counting each link once: per link first, then per province."""
    rows = rated_restaurants(index, slugs)
    flags = category_flags(F.col("name"), keywords)
    per_link = rows.groupBy("city", "link").agg(*[F.bool_or(f).alias(k) for k, f in flags.items()])
    return matched(per_link).groupBy("city").agg(
        F.count(F.lit(1)).alias("restaurants"),
        *[F.count_if(F.col(k)).alias(f"sum_{k}") for k in flags],
    )


def mean_aspect_scores_by_city(index: DataFrame, slugs: list[str]) -> DataFrame:
    """Mean of each aspect score per province over distinct records, ignoring placeholders."""
    others = [c for c in RESTAURANT_COLUMNS if c != "comments"]
    records = index.select(*others, F.sha2("comments", 256).alias("comments")).distinct()
    records = records.withColumn("city", province.first_contained(F.col("link"), slugs))
    means = [F.avg(decimal_value(c)).alias("mean_" + c.removeprefix("score_")) for c in SCORE_COLUMNS]
    return matched(records.groupBy("city").agg(F.count(F.lit(1)).alias("records"), *means))


def top_rated_per_city(index: DataFrame, slugs: list[str], k: int = 5) -> DataFrame:
    """The ``k`` best-rated links per province: rating, then reviews, then link.

    The rank filter lets Spark insert a partial window group limit before the shuffle, so each
    map task forwards at most ``k`` links per province and a large province never lands whole
    in one task.
    """
    rows = index.select("link", "rating", "review_count").filter(F.col("link").isNotNull())
    rows = rows.withColumn("rating_value", decimal_value("rating")).filter(F.col("rating_value").isNotNull())
    rows = rows.withColumn("city", province.first_contained(F.col("link"), slugs))
    per_link = matched(rows.groupBy("city", "link").agg(
        F.max("rating_value").alias("rating"),
        F.coalesce(F.max("review_count"), F.lit(0)).cast("bigint").alias("reviews"),
    ))
    w = Window.partitionBy("city").orderBy(F.desc("rating"), F.desc("reviews"), F.asc("link"))
    ranked = per_link.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("city", F.col("rank").cast("int"), "link", "rating", "reviews")


def listing_summary_by_city(rows: DataFrame, slugs: list[str]) -> DataFrame:
    """Per province: listing rows, distinct links, unrated rows, and reviewers over distinct links."""
    rows = rows.filter(F.col("link").isNotNull())
    rows = rows.withColumn("city", province.city_or_unknown("link", slugs))
    per_link = rows.groupBy("city", "link").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("rating") == UNRATED).alias("unrated"),
        F.coalesce(F.max("review_count"), F.lit(0)).alias("reviews"),
    )
    return per_link.groupBy("city").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("links"),
        F.sum("unrated").cast("bigint").alias("unrated"),
        F.sum("reviews").cast("bigint").alias("reviews"),
    )


def approx_distinct_links_by_city(index: DataFrame, slugs: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct links per province, with an exact row count."""
    rows = index.select("link").filter(F.col("link").isNotNull())
    rows = rows.withColumn("city", province.city_or_unknown("link", slugs))
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("link", rsd).cast("double").alias("distinct_links"),
    )


def approx_review_count_quantiles(rows: DataFrame, slugs: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of reviewer counts per province (reviewed rows)."""
    rows = rows.select("link", "review_count").filter(F.col("link").isNotNull() & (F.col("review_count") > 0))
    rows = rows.withColumn("city", province.city_or_unknown("link", slugs))
    q = F.percentile_approx("review_count", [0.5, 0.9], accuracy)
    agg = rows.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("city", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))


# A price text such as '35.000đ - 90.000đ': two amounts in đồng with '.' as thousands mark.
PRICE_PATTERN = r"^\s*([0-9][0-9.]*)\s*đ\s*-\s*([0-9][0-9.]*)\s*đ"


def price_bounds(price: Column) -> tuple[Column, Column]:
    """(low, high) amounts of a price text in đồng; NULL when the text is not a price range."""
    ok = price.rlike(PRICE_PATTERN)

    def amount(i: int) -> Column:
        return F.when(ok, F.translate(F.regexp_extract(price, PRICE_PATTERN, i), ".", "").try_cast("bigint"))

    return amount(1), amount(2)


def amounts(price: Column) -> tuple[Column, Column]:
    """The smallest and the largest amount of any price text; amounts beyond a bigint don't count."""
    found = F.transform(F.regexp_extract_all(price, F.lit("([0-9][0-9.]*)đ"), F.lit(1)),
                        lambda a: F.translate(a, ".", "").try_cast("bigint"))
    return F.array_min(found), F.array_max(found)


def price_range_by_city(index: DataFrame, slugs: list[str]) -> DataFrame:
    """Per province: restaurants with a parsed price range, and their low and high prices.

    Each link counts once: its lowest low and highest high over its documents.
    """
    low, high = price_bounds(F.col("price_range"))
    rows = index.select("link", low.alias("low"), high.alias("high")).filter(
        F.col("link").isNotNull() & F.col("low").isNotNull() & F.col("high").isNotNull()
    )
    rows = rows.withColumn("city", province.first_contained(F.col("link"), slugs))
    per_link = matched(rows.groupBy("city", "link").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    return per_link.groupBy("city").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.min("low").alias("min_low"),
        F.avg("low").alias("avg_low"),
        F.avg("high").alias("avg_high"),
        F.max("high").alias("max_high"),
    )
