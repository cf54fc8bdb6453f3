"""Score every review once, although each crawl publishes all reviews of a restaurant again.

What was scored lies in folders by a hash of the restaurant's link, so a batch reads only the folders
of the links it brings, and compares digests, not texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens.functions import text
from foodlens.operators import scoring
from foodlens.plans.comments import scoring_model
from foodlens.schemas import NO_DATA
from foodlens.streaming.jobs import LINK_BUCKETS, Job, _decoded, _feed_stream
from foodlens.streaming.sinks import run_batches

SCORED = "link string, digest string, comment string, prediction double"
FIRST_SEEN = "link string, digest string, msg_offset bigint, arrived_at timestamp, bucket int"


def reviews_of(decoded: DataFrame) -> DataFrame:
    """(link, comment, digest, bucket, msg_offset, arrived_at): each restaurant's different reviews, where first seen.

    A review is a part between '<sep>'; parts that read 'no data' without punctuation are none.
    """
    rows = decoded.where("valid AND link IS NOT NULL AND comments IS NOT NULL")
    pieces = rows.select("link", "msg_offset", "arrived_at", F.explode(text.split_packed_exact("comments")).alias("comment"))
    kept = pieces.where(text.replace_punctuation("comment") != NO_DATA)
    first = kept.groupBy("link", "comment").agg(F.min_by(F.struct("msg_offset", "arrived_at"), "msg_offset").alias("first"))
    bucket = F.pmod(F.xxhash64("link"), F.lit(LINK_BUCKETS)).cast("int")
    return first.select("link", "comment", F.sha2("comment", 256).alias("digest"), bucket.alias("bucket"), "first.*")


def stream_score_new_reviews(spark: SparkSession, tables_dir: str, model_path: str | None = None, topic: str | None = None,
                             root: str | None = None, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Every review of every restaurant with its class and the first message that carries it.

    The model is loaded once, before the stream starts.  Each batch scores the reviews that no earlier
    one had; a message that arrives late may still move a review's first offset back.
    """
    job = Job(spark, "stream_score_new_reviews", tables_dir, topic, root)
    model = scoring_model(spark, model_path)
    scored, seen = job.table("scored"), job.table("first_seen")
    keys = ["link", "digest"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = reviews_of(_decoded(batch)).persist()
        try:
            buckets = [row[0] for row in found.select("bucket").distinct().collect()]
            known = seen.read(FIRST_SEEN, before=batch_id).where(F.col("bucket").isin(buckets)).groupBy(*keys).agg(
                F.min("msg_offset").alias("known"))
            compared = found.join(known, keys, "left")
            new = compared.where("known IS NULL").withColumn("cleaned", text.replace_punctuation("comment"))
            scored.write(scoring.classify(new, model, [*keys, "comment"], comment="cleaned"), batch_id)
            seen.write(compared.where("known IS NULL OR msg_offset < known").drop("known", "comment"), batch_id, by="bucket")
        finally:
            found.unpersist()

    run_batches(_feed_stream(job, max_files_per_trigger), handle, job.checkpoint(), trigger)
    first = seen.read(FIRST_SEEN).groupBy(*keys).agg(F.min_by(F.struct("msg_offset", "arrived_at"), "msg_offset").alias("first"))
    return scored.read(SCORED).join(first, keys).select(
        "link", "comment", F.col("first.msg_offset").alias("first_offset"), F.col("first.arrived_at").alias("first_seen"), "prediction")
