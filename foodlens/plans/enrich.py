"""Enrichment jobs: listing rows and stored pages to restaurant records, messages and CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens import workspace
from foodlens.functions import codec
from foodlens.operators import enrich as ops
from foodlens.operators import extract
from foodlens.schemas import RESTAURANT_COLUMNS
from foodlens.sources import listing_csv, topic, versioned
from foodlens.sources.tables import Tables, open_tables


def enrich_listings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Full restaurant records for every listing row whose link gets a detail.

    Restaurants and rejects are written as new versions under ``output``; a re-run after a
    stop writes a complete new version, which replaces the old one for readers.
    """
    t = open_tables(spark, tables_dir)
    restaurants, rejects = ops.enrich(t.search_rows, t.shop_pages)
    out = output or workspace.location(spark, "enrich_listings", "output")
    written = versioned.replace(restaurants, f"{out}/restaurants")
    versioned.write_version(rejects, f"{out}/rejects")
    return written


def publish_restaurant_messages(spark: SparkSession, tables_dir: str, topic_folder: str | None = None,
                                format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Encode each enriched record as one message under the wire names and append it to a topic."""
    restaurants = enrich_listings(spark, tables_dir)
    messages = codec.encode_records(restaurants, keep=["hit_id"])
    folder = topic_folder or workspace.location(spark, "publish_restaurant_messages", "topic", run_id="shared")
    topic.publish(messages, folder, format, options)
    return messages


def export_listings_csv(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write one headed CSV per listing file and return the folder read back."""
    rows = open_tables(spark, tables_dir).search_rows
    out = output or workspace.location(spark, "export_listings_csv", "csv")
    path = listing_csv.export_per_file(rows, out)
    return listing_csv.read_exported(spark, path)


def crawl_enrich_publish(spark: SparkSession, tables_dir: str, output: str | None = None,
                         topic_folder: str | None = None) -> DataFrame:
    """From saved search pages to restaurant messages in a topic, by way of a listing CSV folder.

    Every message carries the id of its run, so the run reads back its own messages only and those
    of earlier runs stay.  Returns these messages, decoded.
    """
    t, run_id = open_tables(spark, tables_dir), workspace.new_run_id()
    out = output or workspace.location(spark, "crawl_enrich_publish", "output", run_id)
    folder = listing_csv.write_listings(extract.search_listings(extract.parse_search_pages(t.search_pages)), f"{out}/listings")
    rows = Tables(spark, t.folder, t.sources, listings=folder).search_rows
    restaurants, rejects = ops.enrich(rows, t.shop_pages)
    versioned.write_version(rejects, f"{out}/rejects")
    messages = topic_folder or workspace.location(spark, "crawl_enrich_publish", "topic", run_id="shared")
    topic.publish(codec.encode_records(restaurants).withColumn("run_id", F.lit(run_id)), messages)
    own = spark.read.schema("value string, run_id string").parquet(messages).where(F.col("run_id") == run_id)
    return codec.decode_records(own, keep=[]).select(*RESTAURANT_COLUMNS)
