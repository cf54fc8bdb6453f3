"""Streaming jobs over the restaurant topic and the index folder.

Every job reads a file topic (or any streaming source) incrementally, checkpoints what it has
read, and writes its outputs once per micro-batch.  By default a job processes what is
available and stops (``availableNow``); a deployment passes a processing-time trigger to keep
it running.  The returned DataFrame is the job's final table, read from its outputs.

Messages may arrive in any order and in any number of batches; no job drops one for being late.
Every batch appends what it saw in a form that can be combined in any order, and the final table
is the combination:

* counts per time window are summed when read, so a batch costs the same however long the job has
  been running;
* small tables (totals per province, one row per link) are merged forward from batch to batch;
* rating changes are written by each batch from the last rating per link; a late message corrects
  the change after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens import schemas, workspace
from foodlens.functions import codec, province
from foodlens.operators import feed as feed_ops
from foodlens.operators import history
from foodlens.operators import insights, scoring
from foodlens.plans import feed as feed_sql
from foodlens.sources import topic as topics
from foodlens.sources.tables import open_tables
from foodlens.streaming.sinks import BatchTable, RunningTable, count_per_interval, run_batches

DECODED_COLUMNS = ["msg_offset", *schemas.RESTAURANT_COLUMNS]


class Job:
    """Locations of one streaming job: its topic, checkpoints and outputs."""

    def __init__(self, spark: SparkSession, name: str, tables_dir: str, topic: str | None = None,
                 root: str | None = None, table: str = "feed_messages"):
        self.spark = spark
        fmt, location, options = open_tables(spark, tables_dir).stream_source(table)
        self.topic = topic or location
        self.format, self.options = ("parquet", {}) if topic else (fmt, options)
        self.root = (root or workspace.location(spark, name, "run")).rstrip("/")

    def checkpoint(self, name: str = "main") -> str:
        return f"{self.root}/_checkpoints/{name}"

    def table(self, name: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/{name}")


def _feed_stream(job: Job, max_files_per_trigger: int | None = None) -> DataFrame:
    return topics.read_stream(job.spark, job.topic, schemas.FEED_MESSAGES, job.format, job.options,
                              max_files_per_trigger=max_files_per_trigger)


def _decoded(batch: DataFrame) -> DataFrame:
    return codec.decode_records(batch, keep=["msg_offset", "arrived_at"])


def _summed(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Add up partial counts; every column that is not a key is a count."""
    return parts.groupBy(*keys).agg(*(F.sum(c).cast("bigint").alias(c) for c in parts.columns if c not in keys))


def _windowed(job: Job, count, keys: list[str], schema: str, trigger: dict | None,
              max_files_per_trigger: int | None) -> DataFrame:
    """Append each batch's counts per window; late messages add to their own window at any time."""
    parts = job.table("counts")
    run_batches(_feed_stream(job, max_files_per_trigger), lambda batch, i: parts.write(count(batch), i),
                job.checkpoint(), trigger)
    return _summed(parts.read(schema), keys)


# --- windowed monitors ----------------------------------------------------------------------

def arrivals_per_10s(spark: SparkSession, tables_dir: str, topic: str | None = None, root: str | None = None,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages per 10-second arrival window, epoch-aligned in UTC; late messages still count."""
    job = Job(spark, "arrivals_per_10s", tables_dir, topic, root)
    return _windowed(job, lambda batch: count_per_interval(batch, "arrived_at", "10 seconds"), ["window_start"],
                     "window_start timestamp, count bigint", trigger, max_files_per_trigger)


#: How long after its end a window may still change before it is reported as settled.
LATENESS = "5 minutes"
WINDOW_STATE = "window_start timestamp, city string, count bigint, latest timestamp, report string"


def settle_windows(rows: DataFrame) -> DataFrame:
    """Add a batch's hourly counts (``report`` = 'new') to those before, and say what to report.

    A window settles when a message arrives ``LATENESS`` after its end.  A count that grows after
    that is reported as corrected.
    """
    lateness = F.expr(f"INTERVAL {LATENESS}")
    before, now = rows.agg(F.max(F.when(F.col("report") != "new", F.col("latest"))) - lateness, F.max("latest") - lateness).first()
    ended = lambda moment: F.coalesce(F.col("window_start") + F.expr("INTERVAL 1 hour") <= F.lit(moment).cast("timestamp"), F.lit(False))
    merged = rows.groupBy("window_start", "city").agg(
        F.sum("count").cast("bigint").alias("count"), F.max("latest").alias("latest"), F.max(F.col("report") == "new").alias("grown"))
    report = (F.when(ended(before), F.when(F.col("grown"), "corrected").otherwise("reported"))
              .when(ended(now), "settled").otherwise("open"))
    return merged.select("window_start", "city", "count", "latest", report.alias("report")).coalesce(1)


def stream_city_counts_per_hour(spark: SparkSession, tables_dir: str, topic: str | None = None,
                                root: str | None = None, trigger: dict | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid messages per province and hour of arrival; late messages still count.

    After each batch the ``reports`` table gets the windows that settled and corrections of those
    that had settled before.
    """
    job = Job(spark, "stream_city_counts_per_hour", tables_dir, topic, root)
    slugs = province.gazetteer_slugs(open_tables(spark, tables_dir).provinces)
    windows, reports = RunningTable(job.table("windows"), WINDOW_STATE, settle_windows), job.table("reports")

    def handle(batch: DataFrame, batch_id: int) -> None:
        windows.add(_decoded(batch).where("valid").groupBy(
            F.window("arrived_at", "1 hour").start.alias("window_start"), province.city_or_unknown("link", slugs).alias("city"),
        ).agg(F.count(F.lit(1)).alias("count"), F.max("arrived_at").alias("latest"), F.lit("new").alias("report")), batch_id)
        reports.write(windows.read().where("report IN ('settled', 'corrected')").drop("latest"), batch_id)

    run_batches(_feed_stream(job, max_files_per_trigger), handle, job.checkpoint(), trigger)
    return windows.read().select("window_start", "city", "count")


def stream_message_quality_per_hour(spark: SparkSession, tables_dir: str, topic: str | None = None,
                                    root: str | None = None, trigger: dict | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Per arrival hour: total, valid, invalid (not one JSON object) and empty messages."""
    job = Job(spark, "stream_message_quality_per_hour", tables_dir, topic, root)

    def count(batch: DataFrame) -> DataFrame:
        checked = batch.select("arrived_at", codec.is_object("value").alias("ok"), (F.col("value") == "").alias("blank"))
        return checked.groupBy(F.window("arrived_at", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("total"), F.count_if("ok").alias("valid"),
            F.count_if(~F.col("ok") & ~F.col("blank")).alias("invalid"), F.count_if("blank").alias("empty"))

    return _windowed(job, count, ["window_start"],
                     "window_start timestamp, total bigint, valid bigint, invalid bigint, empty bigint", trigger,
                     max_files_per_trigger)


# --- per-batch fan-out ------------------------------------------------------------------------

RAW_SCHEMA = "msg_offset bigint, " + ", ".join(
    f"{c} {'bigint' if c == 'review_count' else 'string'}" for c in schemas.RESTAURANT_COLUMNS
)
PREDICTION_SCHEMA = "msg_offset bigint, pos int, comment string, prediction double"


def ingest(spark: SparkSession, tables_dir: str, model_path: str | None = None, topic: str | None = None,
           root: str | None = None, trigger: dict | None = None, max_files_per_trigger: int | None = None,
           name: str = "ingest_and_score_feed") -> Job:
    """Consume restaurant messages: raw valid rows, rejects and per-comment predictions.

    The model is loaded once, before the stream starts.  Each batch is decoded once and kept
    in memory while its three outputs are written, each exactly once per batch id.
    """
    from foodlens.plans.comments import scoring_model

    job = Job(spark, name, tables_dir, topic, root)
    model = scoring_model(spark, model_path)
    raw, rejects, predictions = job.table("raw"), job.table("rejects"), job.table("predictions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = _decoded(batch).persist()
        try:
            valid = decoded.filter("valid")
            raw.write(valid.select(*DECODED_COLUMNS), batch_id)
            rejects.write(decoded.filter(~F.col("valid")).select("msg_offset", "value"), batch_id)
            pieces = scoring.comment_pieces(valid, keep=["msg_offset"])
            predictions.write(scoring.classify(pieces, model, keep=["msg_offset", "pos", "comment"]), batch_id)
        finally:
            decoded.unpersist()

    run_batches(_feed_stream(job, max_files_per_trigger), handle, job.checkpoint(), trigger)
    return job


def ingest_and_score_feed(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Per-comment predictions of every valid message, from the streaming ingest."""
    return ingest(spark, tables_dir, **kw).table("predictions").read(PREDICTION_SCHEMA)


def stream_fan_out_batches(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """The raw restaurant table written by the streaming ingest (predictions go to the second sink)."""
    kw.setdefault("name", "stream_fan_out_batches")
    return ingest(spark, tables_dir, **kw).table("raw").read(RAW_SCHEMA)


def stream_capped_batches(spark: SparkSession, tables_dir: str, cap: int = 10, topic: str | None = None,
                          root: str | None = None, trigger: dict | None = None,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """Bounded-batch mode: keep the first ``cap`` messages (by offset) of each micro-batch.

    The rest of each batch is discarded on purpose; this is the sampling mode of a consumer that
    can only afford ``cap`` messages per interval.  The full ingest is ``ingest_and_score_feed``.
    """
    job = Job(spark, "stream_capped_batches", tables_dir, topic, root)
    kept = job.table("raw")

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = batch.orderBy("msg_offset").limit(cap)
        decoded = _decoded(first)
        kept.write(decoded.filter("valid").select(*DECODED_COLUMNS), batch_id)

    run_batches(_feed_stream(job, max_files_per_trigger), handle, job.checkpoint(), trigger)
    return kept.read(RAW_SCHEMA)


def _running_totals(job: Job, stream: DataFrame, partial, keys: list[str], schema: str, trigger: dict | None,
                    rejects: bool = False) -> DataFrame:
    """Add each batch's partial counts to the totals of the batch before it."""
    totals = RunningTable(job.table("totals"), schema, lambda rows: _summed(rows, keys).coalesce(1))
    bad = job.table("rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if rejects:
                decoded = _decoded(batch)
                bad.write(decoded.filter(~F.col("valid")).select("msg_offset", "value"), batch_id)
            totals.add(partial(batch), batch_id)
        finally:
            batch.unpersist()

    run_batches(stream, handle, job.checkpoint(), trigger)
    return totals.read()


INSIGHT_SUMS = ["sum_cafe", "sum_lau_nuong", "sum_pho", "sum_banh_mi"]
INSIGHT_PARTIALS = "city string, " + ", ".join(f"{c} bigint" for c in INSIGHT_SUMS)


def stream_city_insights(spark: SparkSession, tables_dir: str, topic: str | None = None, root: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """The flagship province totals, kept current from the message stream; bad messages to rejects."""
    job = Job(spark, "stream_city_insights", tables_dir, topic, root)
    slugs = province.gazetteer_slugs(open_tables(spark, tables_dir).provinces)

    def partial(batch: DataFrame) -> DataFrame:
        decoded = _decoded(batch).filter("valid").select(*schemas.RESTAURANT_COLUMNS)
        return insights.city_insights(decoded, slugs)

    return _running_totals(job, _feed_stream(job), partial, ["city"], INSIGHT_PARTIALS, trigger, rejects=True)


def stream_comment_sentiment_by_city(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                                     topic: str | None = None, root: str | None = None,
                                     trigger: dict | None = None) -> DataFrame:
    """Running positive share per province of the comments in the message stream."""
    from foodlens.plans.comments import scoring_model

    job = Job(spark, "stream_comment_sentiment_by_city", tables_dir, topic, root)
    slugs = province.gazetteer_slugs(open_tables(spark, tables_dir).provinces)
    model = scoring_model(spark, model_path)

    def partial(batch: DataFrame) -> DataFrame:
        valid = _decoded(batch).filter("valid")
        pieces = scoring.comment_pieces(valid, keep=["link"])
        scored = scoring.classify(pieces.withColumn("city", province.city_or_unknown("link", slugs)), model, ["city"])
        return scored.groupBy("city").agg(
            F.count(F.lit(1)).alias("pieces"), F.count_if(F.col("prediction") == 1.0).alias("positive")
        )

    return _running_totals(job, _feed_stream(job), partial, ["city"],
                           "city string, pieces bigint, positive bigint", trigger)


def index_stream_city_insights(spark: SparkSession, tables_dir: str, index_folder: str | None = None,
                               root: str | None = None, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The flagship totals over the index folder as crawls append files to it.

    The checkpoint records which files were read, so a restart counts no file twice; each
    batch adds its totals to those of the batch before.
    """
    job = Job(spark, "index_stream_city_insights", tables_dir, index_folder, root, table="restaurant_index")
    slugs = province.gazetteer_slugs(open_tables(spark, tables_dir).provinces)
    stream = topics.read_stream(spark, job.topic, schemas.RESTAURANT_INDEX, job.format, job.options,
                                max_files_per_trigger=max_files_per_trigger)
    return _running_totals(job, stream, lambda b: insights.city_insights(b, slugs), ["city"], INSIGHT_PARTIALS, trigger)


# --- per-link state -----------------------------------------------------------------------------

LATEST_SCHEMA = "link string, msg_offset bigint, " + ", ".join(
    f"{c} {'bigint' if c == 'review_count' else 'string'}" for c in schemas.RESTAURANT_COLUMNS if c != "link"
)


def stream_latest_by_link(spark: SparkSession, tables_dir: str, topic: str | None = None, root: str | None = None,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current record per link, upserted by every batch; a smaller offset never replaces a larger one."""
    job = Job(spark, "stream_latest_by_link", tables_dir, topic, root)
    table = RunningTable(job.table("table"), LATEST_SCHEMA,
                         lambda rows: feed_ops.latest_by_link(rows.withColumn("valid", F.lit(True))))
    run_batches(_feed_stream(job, max_files_per_trigger),
                lambda batch, i: table.add(feed_ops.latest_by_link(_decoded(batch)), i), job.checkpoint(), trigger)
    return table.read()


RATINGS = "link string, msg_offset bigint, rating string, bucket int"
RATING_EVENTS = "msg_offset bigint, link string, old_rating string, new_rating string, batch bigint"
#: Folders by a hash of the link that ratings are kept in.
LINK_BUCKETS = 32


def rating_events(fresh: DataFrame, known: DataFrame, offset_range: int = history.OFFSET_RANGE) -> DataFrame:
    """Events that ``fresh`` ratings cause, given what was ``known`` of their links around them.

    That is one for each fresh rating that differs from the one before, and one for each known rating
    that now follows a fresh one; of the latter, ``old_rating`` may equal ``new_rating``, which takes
    an earlier event back.
    """
    both = fresh.withColumn("fresh", F.lit(True)).unionByName(known.withColumn("fresh", F.lit(False)))
    compared = history.with_previous(both, F.struct("rating", "fresh"), "previous", offset_range)
    events = compared.where("previous IS NOT NULL").where(
        "(fresh AND previous.rating <> rating) OR (NOT fresh AND previous.fresh)")
    return events.select("msg_offset", "link", F.col("previous.rating").alias("old_rating"), F.col("rating").alias("new_rating"))


def stream_rating_changes(spark: SparkSession, tables_dir: str, topic: str | None = None, root: str | None = None,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """An event whenever a link's rating differs from its previous message's rating, in offset order.

    The last rating of every link is state, and each batch writes its events.  Only where a message
    is older than its link's last one are the link's earlier ratings looked up, and the event after it
    is written anew; the latest event of an offset counts.
    """
    job = Job(spark, "stream_rating_changes", tables_dir, topic, root)
    ratings, events = job.table("ratings"), job.table("events")
    newest = lambda rows: rows.groupBy("link").agg(F.max("msg_offset").alias("msg_offset"), F.max_by("rating", "msg_offset").alias("rating"))
    last = RunningTable(job.table("last"), "link string, msg_offset bigint, rating string", newest)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rated = _decoded(batch).where("valid AND link IS NOT NULL AND rating IS NOT NULL").select("link", "msg_offset", "rating")
        bucket = F.pmod(F.xxhash64("link"), F.lit(LINK_BUCKETS)).cast("int")
        ratings.write(rated.withColumn("bucket", bucket), batch_id, by="bucket")
        fresh = spark.read.schema(RATINGS).parquet(ratings.batch_path(batch_id))
        if events.batch_path(batch_id) is None:
            first = fresh.groupBy("link", "bucket").agg(F.min("msg_offset").alias("first"))
            state = last.read().join(first, "link")
            late = workspace.materialize(state.where("first < msg_offset").select("link", "bucket"), "stream_rating_changes", "late")
            buckets = [row[0] for row in late.select("bucket").distinct().collect()]
            earlier = ratings.read(RATINGS, before=batch_id).where(F.col("bucket").isin(buckets))
            known = state.where("first > msg_offset").select("link", "msg_offset", "rating").unionByName(
                earlier.join(late, ["link", "bucket"], "left_semi").drop("bucket"))
            events.write(rating_events(fresh.drop("bucket"), known).withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)
        last.add(fresh.drop("bucket"), batch_id)

    run_batches(_feed_stream(job, max_files_per_trigger), handle, job.checkpoint(), trigger)
    current = events.read(RATING_EVENTS).groupBy("msg_offset").agg(
        F.max_by(F.struct("link", "old_rating", "new_rating"), "batch").alias("e"))
    return current.select("msg_offset", "e.*").where("old_rating <> new_rating")


#: Days around a batch's arrivals within which its messages are compared with earlier ones.
REPLAY_DAYS = 2


def stream_dedupe_replays(spark: SparkSession, tables_dir: str, topic: str | None = None, root: str | None = None,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct non-empty message once, with its first offset and number of copies.

    Every batch appends the messages that are new to the de-duplicated topic, and counts the copies it
    saw under the message's SHA-256 and week of arrival.  Only digests from weeks within
    ``REPLAY_DAYS`` of the batch's own messages are compared, so a message that returns after a longer
    time may be appended again; the final table still has it once.
    """
    job = Job(spark, "stream_dedupe_replays", tables_dir, topic, root)
    copies, fresh = job.table("copies"), job.table("deduplicated_topic")
    counted = "digest string, msg_offset bigint, copies bigint, week date"

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = batch.where("value <> ''").groupBy(F.sha2("value", 256).alias("digest"), F.to_date("arrived_at").alias("day")).agg(
            F.min("msg_offset").alias("msg_offset"), F.count(F.lit(1)).alias("copies"), F.min("value").alias("value"))
        seen = seen.persist()
        try:
            near = F.array(*(F.trunc(F.date_add("day", days), "week") for days in (-REPLAY_DAYS, 0, REPLAY_DAYS)))
            weeks = [row[0] for row in seen.select(F.explode(near)).distinct().collect()]
            known = copies.read(counted, before=batch_id).where(F.col("week").isin(weeks)).select("digest")
            first = seen.groupBy("digest").agg(F.min("value").alias("value"))
            fresh.write(first.join(known, "digest", "left_anti"), batch_id)
            copies.write(seen.withColumn("week", F.trunc("day", "week")).drop("value", "day"), batch_id, by="week")
        finally:
            seen.unpersist()

    run_batches(_feed_stream(job, max_files_per_trigger), handle, job.checkpoint(), trigger)
    totals = copies.read(counted).groupBy("digest").agg(F.min("msg_offset").alias("msg_offset"),
                                                        F.sum("copies").cast("bigint").alias("copies"))
    values = fresh.read("digest string, value string").dropDuplicates(["digest"])
    return values.join(totals, "digest").select("msg_offset", "value", "copies")


# --- reference SQL (final results over the whole topic) ----------------------------------------

ARRIVALS_PER_10S_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(arrived_at) / 10000000) * 10000000 AS BIGINT)) AS window_start,
       CAST(count(*) AS BIGINT) AS count
FROM feed_messages GROUP BY 1
"""

STREAM_MESSAGE_QUALITY_PER_HOUR_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(arrived_at) / 3600000000) * 3600000000 AS BIGINT)) AS window_start,
  CAST(count(*) AS BIGINT) AS total,
  CAST(count(*) FILTER (WHERE coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)) AS BIGINT) AS valid,
  CAST(count(*) FILTER (WHERE value <> '' AND NOT coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)) AS BIGINT) AS invalid,
  CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS empty
FROM feed_messages GROUP BY 1
"""

STREAM_DEDUPE_REPLAYS_SQL = """
SELECT min(msg_offset) AS msg_offset, value, CAST(count(*) AS BIGINT) AS copies
FROM feed_messages WHERE value <> '' GROUP BY value
"""

_DECODED = feed_sql._DECODED

STREAM_CITY_COUNTS_PER_HOUR_SQL = f"""
WITH d AS (SELECT * FROM ({_DECODED}) WHERE valid)
SELECT make_timestamp(CAST(floor(epoch_us(arrived_at) / 3600000000) * 3600000000 AS BIGINT)) AS window_start,
  coalesce((SELECT arg_min(p.slug, p.pos) FROM provinces p WHERE contains(d.link, p.slug)), 'unknown') AS city,
  CAST(count(*) AS BIGINT) AS count
FROM d GROUP BY 1, 2
"""

STREAM_RATING_CHANGES_SQL = f"""
WITH d AS (SELECT msg_offset, link, rating FROM ({_DECODED}) WHERE valid AND link IS NOT NULL AND rating IS NOT NULL),
l AS (SELECT *, lag(rating) OVER (PARTITION BY link ORDER BY msg_offset) AS old_rating FROM d)
SELECT msg_offset, link, old_rating, rating AS new_rating FROM l WHERE old_rating IS NOT NULL AND old_rating <> rating
"""

STREAM_LATEST_BY_LINK_SQL = feed_sql.LATEST_RESTAURANT_BY_LINK_SQL

STREAM_FAN_OUT_BATCHES_SQL = f"""
SELECT msg_offset, {", ".join(schemas.RESTAURANT_COLUMNS)} FROM ({_DECODED}) WHERE valid
"""
