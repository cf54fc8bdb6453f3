"""Continuous enrichment: listing files and stored pages arrive in any order and any number of batches.

Both inputs are one stream.  A batch touches the links of its listing rows, the links of its pages, and
the brands that list one of those pages as a branch.  Only these links are looked up: what earlier
batches left about a link lies in folders by a hash of the link.  Where a link's details differ from
those published before, all its listing rows are published again; otherwise only its new rows are.
The current restaurant records are each row's latest publication.

Tables under the job's root, one folder per batch:

* ``listings``: the listing rows seen;
* ``pages``: what each page says as a store page;
* ``branches`` and ``brands``: which brand page lists which branch, by either side;
* ``details``: the details of each link, once per change;
* ``restaurants``: published records, with the batch that published them;
* ``rejects``: rows that can't be enriched, with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens import schemas, workspace
from foodlens.operators import brands, enrich, extract
from foodlens.sources import topic as topics
from foodlens.sources.tables import open_tables
from foodlens.streaming.sinks import BatchTable, run_batches

#: Folders that a table's rows are dealt to; a small batch reads few of them.
BUCKETS = 32

_TEXTS = ", ".join(f"{c} string" for c in schemas.DETAIL_COLUMNS)
_ROW = "hit_id bigint, name string, rating string, address string, review_count bigint, link string"
SCHEMAS = {
    "listings": f"{_ROW}, bucket int",
    "pages": f"url string, {_TEXTS}, bucket int",
    "branches": "link string, branch_link string, bucket int",
    "brands": "link string, branch_pos int, branch_link string, bucket int",
    "details": f"link string, {_TEXTS}, batch bigint, bucket int",
    "restaurants": f"{_ROW}, {_TEXTS}, batch bigint",
    "rejects": f"{_ROW}, reason string",
}


def _bucket(link: str):
    return F.pmod(F.xxhash64(link), F.lit(BUCKETS)).cast("int").alias("bucket")


class Enrichment:
    """The tables of one enrichment job and the work on one batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = {name: BatchTable(spark, f"{root.rstrip('/')}/{name}") for name in SCHEMAS}

    def _add(self, name: str, rows: DataFrame, batch_id: int, key: str | None = None) -> DataFrame:
        """Write a batch's rows of a table once and return them as written."""
        table = self.tables[name]
        if key:
            table.write(rows.withColumn("bucket", _bucket(key)), batch_id, by="bucket")
        else:
            table.write(rows, batch_id)
        return self.spark.read.schema(SCHEMAS[name]).parquet(table.batch_path(batch_id)).drop("bucket")

    def _about(self, name: str, key: str, links: DataFrame, before: int) -> DataFrame:
        """A table's rows of earlier batches whose ``key`` is one of ``links``, from their folders only."""
        column = links.columns[0]
        buckets = [row[0] for row in links.select(_bucket(column)).distinct().collect()]
        rows = self.tables[name].read(SCHEMAS[name], before=before).where(F.col("bucket").isin(buckets)).drop("bucket")
        return rows.join(links.select(F.col(column).alias(key)), key, "left_semi")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        upto = batch_id + 1
        listings = self._add("listings", batch.where("html is null and url is null").select(
            "hit_id", *schemas.LISTING_COLUMNS), batch_id, "link")
        new_pages = self._store_pages(batch.where("url is not null").select("url", "http_status", "html"), batch_id)

        # Links whose details may change, or that have new rows.
        parents = self._about("branches", "branch_link", new_pages, upto).select("link")
        touched = workspace.materialize(
            listings.select("link").where("link is not null").union(new_pages).union(parents).distinct(),
            "enrich_listings_stream", "touched")

        rows = workspace.materialize(self._about("listings", "link", touched, upto), "enrich_listings_stream", "rows")
        placeholders, to_fetch = enrich.route_by_reviews(rows)
        fetch, refused = enrich.split_invalid_links(to_fetch)
        edges = workspace.materialize(self._about("brands", "link", touched, upto), "enrich_listings_stream", "edges")
        needed = fetch.union(edges.select("branch_link")).where("link is not null").distinct()
        details = enrich.choose_details(placeholders, fetch, self._about("pages", "url", needed, upto), edges)
        details = workspace.materialize(details, "enrich_listings_stream", "details")

        known = self._about("details", "link", touched, batch_id)
        last = known.groupBy("link").agg(F.max_by(F.struct(*schemas.DETAIL_COLUMNS), "batch").alias("last"))
        differs = ~F.struct(*schemas.DETAIL_COLUMNS).eqNullSafe(F.col("last"))
        changed = self._add("details", details.join(last, "link", "left").where(differs).drop("last")
                            .withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id, "link")

        own = ["hit_id", *schemas.LISTING_COLUMNS]
        again = rows.join(changed.select("link"), "link", "left_semi").select(own)
        fresh = listings.join(changed.select("link"), "link", "left_anti").select(own)
        published = enrich.join_details(again.unionByName(fresh), details)
        self._add("restaurants", published.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)

        bad = rows.join(refused, "link", "left_semi").select(own).withColumn("reason", F.lit("rejected_link"))
        nameless = listings.where("link is null").select(own).withColumn("reason", F.lit("no_link"))
        self._add("rejects", bad.unionByName(nameless), batch_id)

    def _store_pages(self, pages: DataFrame, batch_id: int) -> DataFrame:
        """Parse the pages that no earlier batch had, and return their urls."""
        pages = pages.dropDuplicates(["url"])
        stored = self._about("pages", "url", pages.select("url"), batch_id).select("url")
        parsed = workspace.materialize(extract.parse_shop_pages(pages.join(stored, "url", "left_anti")),
                                       "enrich_listings_stream", "parsed")
        edges = brands.edges_of(parsed)
        self._add("brands", edges, batch_id, "link")
        self._add("branches", edges.select("link", "branch_link").distinct(), batch_id, "branch_link")
        return self._add("pages", brands.details_of(parsed), batch_id, "url").select("url")

    def restaurants(self) -> DataFrame:
        """The current record of every listing row whose link has a detail."""
        columns = ["hit_id", *schemas.RESTAURANT_COLUMNS]
        rows = self.tables["restaurants"].read(SCHEMAS["restaurants"])
        last = F.max_by(F.struct(*schemas.RESTAURANT_COLUMNS), "batch").alias("last")
        return rows.groupBy("hit_id").agg(last).select("hit_id", "last.*").select(columns)

    def rejects(self) -> DataFrame:
        """Every row that can't be enriched, once."""
        return self.tables["rejects"].read(SCHEMAS["rejects"]).dropDuplicates(["hit_id"])


def enrich_listings_stream(spark: SparkSession, tables_dir: str, listings: str | None = None, pages: str | None = None,
                           root: str | None = None, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Restaurant records kept current while listing rows and stored pages arrive.

    ``listings`` and ``pages`` name Parquet folders to watch instead of the tables' own sources.  The
    result equals the batch enrichment of everything read so far, however it arrived.  A restart goes
    on where the job stopped, and a batch that is run again changes nothing.
    """
    tables = open_tables(spark, tables_dir)

    def watch(name: str, folder: str | None) -> DataFrame:
        kind, location, options = ("parquet", folder, {}) if folder else tables.stream_source(name)
        return topics.read_stream(spark, location, schemas.TABLE_SCHEMAS[name], kind, options, max_files_per_trigger)

    root = root or workspace.location(spark, "enrich_listings_stream", "run")
    job = Enrichment(spark, root)
    arrivals = watch("search_rows", listings).unionByName(watch("shop_pages", pages), allowMissingColumns=True)
    run_batches(arrivals, job.handle, f"{root.rstrip('/')}/_checkpoints/main", trigger)
    return job.restaurants()
