"""Full-text search over restaurants, ranked by BM25."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from foodlens.functions import text
from foodlens.schemas import COMMENT_SEP, NO_DATA

#: How soon repeats of a term stop adding to the score, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def search_terms(col: Column) -> Column:
    """Accent-free lower-case words; every punctuation mark separates words."""
    return text.tokens(text.replace_punctuation(text.fold_accents(text.nfc(col))))


def requested_searches(search_pages: DataFrame, slugs: list[str]) -> DataFrame:
    """The distinct (city, query) pairs in the urls of saved search pages.

    ``city`` is the first path segment, if it is a province slug; ``query`` is the parameter ``q``
    as written.  Urls that lack either ask for nothing.
    """
    city = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^/?#]*)", 1)
    query = F.regexp_extract("url", r"^[^?#]*\?(?:[^#]*&)?q=([^&#]*)", 1)
    return search_pages.select(city.alias("city"), query.alias("query")).where(F.col("city").isin(slugs)).distinct()


def rank_restaurants(restaurants: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most relevant restaurants of its city for every search.

    ``restaurants`` has one row per link with ``city``, ``name`` and packed ``comments``; terms are
    weighed by how few restaurants of all cities have them.  Only terms that some search asks for
    are counted and shuffled.
    """
    reviews = F.when(F.col("comments") != NO_DATA, F.replace("comments", F.lit(COMMENT_SEP), F.lit(" ")))
    terms = restaurants.select("link", "city", search_terms(F.concat_ws(" ", "name", reviews)).alias("terms"))
    wanted = searches.withColumn("term", F.explode(F.array_distinct(search_terms(F.col("query")))))
    size = F.size("terms")
    total = terms.agg(F.count(F.lit(1)).alias("restaurants"), F.avg(size).alias("mean_size"))
    found = (terms.select("link", "city", size.alias("size"), F.explode("terms").alias("term"))
             .join(wanted.select("term").distinct(), "term", "left_semi")
             .groupBy("link", "city", "size", "term").agg(F.count(F.lit(1)).alias("times")))
    having = found.groupBy("term").agg(F.count(F.lit(1)).alias("having"))
    rarity = F.log1p((F.col("restaurants") - F.col("having") + 0.5) / (F.col("having") + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("size") / F.col("mean_size"))
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + damping)
    weighed = found.join(having, "term").crossJoin(F.broadcast(total)).select("link", "city", "term", weight.alias("weight"))
    scored = (weighed.join(wanted, ["city", "term"]).groupBy("city", "query", "link")
              .agg(F.round(F.sum("weight"), 6).alias("score")))
    best = Window.partitionBy("city", "query").orderBy(F.desc("score"), "link")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("city", "query", "rank", "link", "score")
