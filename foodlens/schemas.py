"""Record schemas, wire names and sentinels.

Inside the engine every column has an English name; at CSV, JSON and index boundaries the
Vietnamese wire names are used.  Ratings and the five aspect scores stay strings so that the
sentinels round-trip; arithmetic goes through ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Sentinels used by the crawl: an unrated listing and a missing detail.
UNRATED = "_._"
NO_DATA = "no data"
# Separator between review comments packed into one string.
COMMENT_SEP = "<sep>"
# A URL is fetchable only when it carries a scheme.
SCHEME_PATTERN = "^[A-Za-z][A-Za-z0-9+.-]*://"
# Brand (chain) pages carry this marker in their link.
BRAND_MARKER = "thuong-hieu"
# Site root that relative branch links are resolved against.
SITE_ROOT = "https://www.monngon.test"

LISTING_COLUMNS = ["name", "rating", "address", "review_count", "link"]
SCORE_COLUMNS = ["score_location", "score_quality", "score_space", "score_service", "score_price"]
DETAIL_COLUMNS = ["comments", *SCORE_COLUMNS, "price_range"]
RESTAURANT_COLUMNS = [*LISTING_COLUMNS, *DETAIL_COLUMNS]

# English column name -> wire name, in record order.  Note the misplaced accent on the
# price-score field; it is part of the wire format.
WIRE_NAMES = {
    "name": "Tên quán",
    "rating": "Điểm đánh giá",
    "address": "Địa chỉ quán",
    "review_count": "Số người review",
    "link": "Link",
    "comments": "Bình Luận",
    "score_location": "Địa chỉ",
    "score_quality": "Chất lượng",
    "score_space": "Không gian",
    "score_service": "Phục vụ",
    "score_price": "Gía cả",
    "price_range": "Mức giá",
}

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LISTING = struct(("name", S), ("rating", S), ("address", S), ("review_count", L), ("link", S))
DETAIL = struct(("link", S), *[(c, S) for c in DETAIL_COLUMNS])
RESTAURANT = struct(*[(c, L if c == "review_count" else S) for c in RESTAURANT_COLUMNS])

PROVINCES = struct(("pos", I), ("slug", S), ("name", S))
SEARCH_ROWS = struct(
    ("hit_id", L), ("source_file", S), ("line_no", I), *[(f.name, f.dataType) for f in LISTING.fields]
)
SEARCH_PAGES = struct(("page_id", L), ("url", S), ("fetched_at", T.TimestampType()), ("html", S))
SHOP_PAGES = struct(("url", S), ("http_status", I), ("fetched_at", T.TimestampType()), ("html", S))
FEED_MESSAGES = struct(("msg_offset", L), ("arrived_at", T.TimestampType()), ("value", S))
RESTAURANT_INDEX = struct(("doc_id", S), *[(f.name, f.dataType) for f in RESTAURANT.fields])
COMMENT_LABELS = struct(("comment_id", L), ("comment", S), ("label", I))
INSIGHT = struct(("city", S), ("sum_cafe", L), ("sum_lau_nuong", L), ("sum_pho", L), ("sum_banh_mi", L))
PREDICTION = struct(("comment", S), ("prediction", T.DoubleType()))

TABLE_SCHEMAS = {
    "provinces": PROVINCES,
    "search_rows": SEARCH_ROWS,
    "search_pages": SEARCH_PAGES,
    "shop_pages": SHOP_PAGES,
    "feed_messages": FEED_MESSAGES,
    "restaurant_index": RESTAURANT_INDEX,
    "comment_labels": COMMENT_LABELS,
}


def wire_schema(schema: T.StructType = RESTAURANT) -> T.StructType:
    """The same record under wire names."""
    return T.StructType([T.StructField(WIRE_NAMES[f.name], f.dataType, True) for f in schema.fields])
