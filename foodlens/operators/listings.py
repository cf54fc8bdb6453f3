"""Operators over listing rows: profiles, conflicts, validation, fetch planning, search, grouping.

Per-link and per-file statistics aggregate on the grouping key first, so partial aggregation
collapses a chain store link that fills a large share of the rows before anything shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from foodlens import workspace
from foodlens.functions import province, text
from foodlens.schemas import BRAND_MARKER, LISTING_COLUMNS, SCHEME_PATTERN, UNRATED


def has_scheme(link: Column) -> Column:
    """True when the link starts with a URL scheme; NULL for a NULL link."""
    return link.rlike(SCHEME_PATTERN)


def is_brand(link: Column) -> Column:
    return link.contains(BRAND_MARKER)


def fold_names(rows: DataFrame) -> DataFrame:
    return rows.select("hit_id", text.fold_accents("name").alias("folded"))


def build_gazetteer(provinces: DataFrame) -> DataFrame:
    return provinces.select("pos", text.slugify("name").alias("slug_built"))


def detect_province_exact(rows: DataFrame, slugs: list[str]) -> DataFrame:
    exact = province.exact_city("link", slugs)
    loose = province.detect_city("link", slugs)
    out = rows.select("hit_id", exact.alias("city"), loose.alias("loose_city"))
    return out.withColumn(
        "differs", F.coalesce(F.col("city") != F.col("loose_city"), F.lit(False))
    )


def find_by_name(rows: DataFrame, q: str = "banh mi") -> DataFrame:
    """Distinct links whose accent-folded name contains the folded query."""
    folded_q = text.fold_accents(F.lit(q))
    hits = rows.filter(F.col("link").isNotNull() & text.fold_accents("name").contains(folded_q))
    return hits.groupBy("link").agg(F.count(F.lit(1)).alias("hits"), F.min("name").alias("name"))


def address_province(address: Column, names: dict[str, str]) -> Column:
    """Slug of the province named after the last comma of an address, else NULL."""
    tail = text.strip_outer_space(F.substring_index(address, ",", -1))
    if not names:
        return F.lit(None).cast("string")
    lookup = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return F.try_element_at(lookup, tail)


def address_link_mismatch(rows: DataFrame, slugs: list[str], names: dict[str, str]) -> DataFrame:
    out = rows.select(
        "hit_id",
        address_province(F.col("address"), names).alias("address_city"),
        province.first_contained(F.col("link"), slugs).alias("link_city"),
    )
    return out.filter(F.col("address_city") != F.col("link_city"))


def file_profile(rows: DataFrame) -> DataFrame:
    """Per listing file: rows, distinct links, unrated rows, brand rows and NULL links."""
    per_link = rows.groupBy("source_file", "link").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("rating") == UNRATED).alias("unrated"),
    )
    return per_link.groupBy("source_file").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("link").alias("links"),
        F.sum("unrated").cast("bigint").alias("unrated"),
        F.sum(F.when(is_brand(F.col("link")), F.col("rows")).otherwise(0)).cast("bigint").alias("brand_rows"),
        F.sum(F.when(F.col("link").isNull(), F.col("rows")).otherwise(0)).cast("bigint").alias("null_links"),
    )


def unreviewed_links_per_file(rows: DataFrame) -> DataFrame:
    """Distinct zero-review links per file; every file appears, with 0 when it has none."""
    per_link = rows.groupBy("source_file", "link").agg(
        F.bool_or(F.col("review_count") == 0).alias("zero")
    )
    return per_link.groupBy("source_file").agg(
        F.count_if(F.col("link").isNotNull() & F.coalesce(F.col("zero"), F.lit(False))).alias("n_links")
    )


def rating_conflicts(rows: DataFrame) -> DataFrame:
    """Links seen with two or more distinct ratings, with their ratings in code-point order."""
    per_rating = rows.filter(F.col("link").isNotNull() & F.col("rating").isNotNull()) \
        .groupBy("link", "rating").agg(F.count(F.lit(1)).alias("n"))
    per_link = per_rating.groupBy("link").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sort_array(F.collect_list("rating")).alias("ratings"),
    )
    return per_link.filter(F.size("ratings") >= 2)


def most_listed_links(rows: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` links by listing rows; only the top ``k`` per partition reach the final merge."""
    per_file = rows.filter(F.col("link").isNotNull()).groupBy("link", "source_file") \
        .agg(F.count(F.lit(1)).alias("n"))
    per_link = per_file.groupBy("link").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_files")
    )
    top = per_link.orderBy(F.desc("n_rows"), F.asc("link")).limit(k)
    w = Window.orderBy(F.desc("n_rows"), F.asc("link"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "link", "n_rows", "n_files")


def listing_reason(rows: DataFrame) -> Column:
    link, rc, rating = F.col("link"), F.col("review_count"), F.col("rating")
    rc_zero = F.coalesce(rc == 0, F.lit(False))
    mismatch = ((rating == UNRATED) & rc.isNotNull() & (rc != 0)) | (
        rc_zero & rating.isNotNull() & (rating != UNRATED)
    )
    return (
        F.when(link.isNull(), "no_link")
        .when(~has_scheme(link) & ~rc_zero, "bad_link")
        .when(F.col("name").isNull(), "no_name")
        .when(F.coalesce(mismatch, F.lit(False)), "rating_mismatch")
        .otherwise("ok")
    )


def validate_listings(rows: DataFrame) -> DataFrame:
    """Each row with the first reason it cannot be enriched, or 'ok'; keeps all columns."""
    return rows.withColumn("reason", listing_reason(rows))


def plan_fetches(rows: DataFrame) -> DataFrame:
    """Per distinct link: placeholder details, a store fetch, a brand fetch, or a rejection.

    A zero-review row gives placeholder details with no fetch; any other row, including one
    with a NULL count, asks for a fetch, which needs a URL scheme.
    """
    zero = F.coalesce(F.col("review_count") == 0, F.lit(False))
    per_link = rows.filter(F.col("link").isNotNull()).groupBy("link").agg(
        F.count_if(zero).alias("zero_rows"), F.count_if(~zero).alias("other_rows")
    )
    link = F.col("link")
    per_link = per_link.withColumn("is_brand", is_brand(link)).withColumn("has_scheme", has_scheme(link))
    action = (
        F.when((F.col("other_rows") > 0) & ~F.col("has_scheme"), "reject")
        .when((F.col("other_rows") > 0) & F.col("is_brand"), "brand")
        .when(F.col("other_rows") > 0, "store")
        .otherwise("placeholder")
    )
    return per_link.withColumn("action", action)


def crawl_frontier(rows: DataFrame, edges: DataFrame, pages: DataFrame) -> DataFrame:
    """The urls that listings or brand pages need and that no stored page answers with status 200.

    ``listing_rows`` and ``branch_entries`` count who asks for a url; ``http_status`` is that of the
    page stored for it, NULL when there is none.
    """
    plan = plan_fetches(rows).select(
        F.col("link").alias("url"), (F.col("zero_rows") + F.col("other_rows")).alias("listing_rows"),
        F.col("action").isin("store", "brand").alias("listed"))
    branches = edges.where("branch_link IS NOT NULL").groupBy(F.col("branch_link").alias("url")).agg(
        F.count(F.lit(1)).alias("branch_entries"))
    needed = plan.join(branches, "url", "full_outer").where("listed OR branch_entries > 0")
    stored = pages.groupBy("url").agg(F.max(F.col("http_status") == 200).alias("fetched"), F.max("http_status").alias("http_status"))
    missing = needed.join(stored, "url", "left").where("fetched IS NOT TRUE")
    return missing.select("url", is_brand(F.col("url")).alias("is_brand"), "http_status",
                          *(F.coalesce(c, F.lit(0)).alias(c) for c in ("listing_rows", "branch_entries")))


def union_listing_sources(csv_rows: DataFrame, index_rows: DataFrame) -> DataFrame:
    """Bag union on the listing columns, matched by name; other columns are dropped."""
    a = csv_rows.select(F.lit("csv").alias("source"), *LISTING_COLUMNS)
    b = index_rows.select(F.lit("index").alias("source"), *LISTING_COLUMNS)
    return a.unionByName(b)


# --- grouping rows into restaurants -------------------------------------------------------

def duplicate_keys(rows: DataFrame) -> DataFrame:
    """Edges from each row to the keys it shares with other rows: its link, its name+address."""
    name_key = F.concat_ws(
        "\u0001", text.collapse_space(text.fold_accents("name")), text.collapse_space(text.fold_accents("address"))
    )
    keys = F.array(
        F.when(F.col("link").isNotNull(), F.concat(F.lit("L"), F.col("link"))),
        F.when(F.col("name").isNotNull() & F.col("address").isNotNull(), F.concat(F.lit("N"), name_key)),
    )
    edges = rows.select("hit_id", F.explode(keys).alias("key"))
    return edges.filter(F.col("key").isNotNull())


def group_duplicates(rows: DataFrame) -> DataFrame:
    """Connected components of rows linked through a shared key, labelled by their smallest hit_id.

    Rows and keys form a bipartite graph, so no pair of rows is ever materialised.  Each round
    moves the smallest label one row-key-row hop (per key the minimum label of its rows, then
    per row the minimum over its keys) and then jumps pointers: a row takes its label's own
    label, which halves the remaining distance along chains.  Labels are hit_ids of the same
    component and only decrease; the loop stops on the first round that changes nothing.
    Every round is checkpointed into the shared folder, so a lost executor recomputes at most
    one round and the plan never grows.  The smallest label per key and the group sizes are joined
    from files: both sides of the join then shuffle anew, which lets adaptive execution split a
    key or group that holds a large share of the rows.
    """
    edges = workspace.cut_lineage(duplicate_keys(rows))
    labels = workspace.cut_lineage(rows.select("hit_id", F.col("hit_id").alias("label")))
    while True:
        key_min = edges.join(labels, "hit_id").groupBy("key").agg(F.min("label").alias("key_label"))
        key_min = workspace.materialize(key_min, "group_duplicates", "keys")
        via_keys = edges.join(key_min, "key").groupBy("hit_id").agg(F.min("key_label").alias("key_label"))
        hopped = labels.join(via_keys, "hit_id", "left").select(
            "hit_id", "label", F.least("label", F.coalesce("key_label", "label")).alias("hop")
        )
        parents = hopped.select(F.col("hit_id").alias("hop"), F.col("hop").alias("parent_hop"))
        jumped = hopped.join(parents, "hop", "left").select(
            "hit_id",
            F.least("hop", F.coalesce("parent_hop", "hop")).alias("new_label"),
            "label",
        )
        updated = workspace.cut_lineage(
            jumped.select("hit_id", F.col("new_label").alias("label"), (F.col("new_label") < F.col("label")).alias("changed"))
        )
        changed = updated.filter("changed").limit(1).count()
        labels = updated.select("hit_id", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    sizes = workspace.materialize(sizes, "group_duplicates", "sizes")
    return labels.join(sizes, "label").select(
        "hit_id", F.col("label").alias("group_id"), "group_size"
    )
