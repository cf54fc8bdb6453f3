import os

import pytest
from pyspark.sql import functions as F
from foodlens.plans import insights as insight_jobs
from foodlens.streaming import jobs
from tests.conftest import data_root
from tests.oracle import assert_same, rows_of

FOLDER = os.path.join(data_root(), "sf0.01")

CASES = [
    (jobs.arrivals_per_10s, jobs.ARRIVALS_PER_10S_SQL),
    (jobs.stream_message_quality_per_hour, jobs.STREAM_MESSAGE_QUALITY_PER_HOUR_SQL),
    (jobs.stream_dedupe_replays, jobs.STREAM_DEDUPE_REPLAYS_SQL),
    (jobs.stream_city_counts_per_hour, jobs.STREAM_CITY_COUNTS_PER_HOUR_SQL),
    (jobs.stream_rating_changes, jobs.STREAM_RATING_CHANGES_SQL),
    (jobs.stream_latest_by_link, jobs.STREAM_LATEST_BY_LINK_SQL),
    (jobs.stream_fan_out_batches, jobs.STREAM_FAN_OUT_BATCHES_SQL),
    (jobs.ingest_and_score_feed, None),
    (jobs.stream_city_insights, None),
    (jobs.stream_comment_sentiment_by_city, None),
    (jobs.index_stream_city_insights, insight_jobs.CITY_INSIGHTS_SQL),
]


def _same(a, b):
    cols = a.columns
    assert cols == b.columns
    assert rows_of(a.toPandas(), cols) == rows_of(b.toPandas(), cols)


def _split_topic(spark, scratch, parts=4):
    """Deal the topic out over several files in mixed order, one batch each."""
    feed = spark.read.parquet(os.path.join(FOLDER, "feed_messages.parquet"))
    topic = os.path.join(scratch, "topic")
    for i in range(parts):
        feed.filter(F.col("msg_offset") % parts == i).coalesce(1).write.parquet(os.path.join(topic, f"part{i}"))
    return topic + "/*/*.parquet"


ANY_ORDER = [jobs.arrivals_per_10s, jobs.stream_message_quality_per_hour, jobs.stream_city_counts_per_hour,
             jobs.stream_dedupe_replays, jobs.stream_rating_changes, jobs.stream_latest_by_link]


@pytest.mark.parametrize("job", ANY_ORDER, ids=[j.__name__ for j in ANY_ORDER])
def test_mixed_batches_and_a_restart_lose_nothing(spark, scratch_dir, job):
    topic, root = _split_topic(spark, scratch_dir, parts=3), os.path.join(scratch_dir, "run")
    sql = dict(CASES)[job]
    for _ in range(2):
        assert_same(job(spark, FOLDER, topic=topic, root=root, max_files_per_trigger=1), sql, FOLDER)


def test_rating_events_across_offset_ranges(spark):
    rows = [("a", 1, "7.0"), ("a", 2, "7.0"), ("a", 12, "8.0"), ("a", 35, "8.0"), ("a", 36, "7.5"), ("b", 5, "1.0")]
    ratings = spark.createDataFrame(rows, "link string, msg_offset long, rating string")
    for size in (1, 10, 1000):
        got = sorted(tuple(r) for r in jobs.rating_events(ratings, ratings.limit(0), size).collect())
        assert got == [(12, "a", "7.0", "8.0"), (36, "a", "8.0", "7.5")]


def test_ingest_restart_adds_nothing(spark, scratch_dir):
    topic = _split_topic(spark, scratch_dir)
    root = os.path.join(scratch_dir, "ingest")
    first = jobs.ingest_and_score_feed(spark, FOLDER, topic=topic, root=root, max_files_per_trigger=1)
    n = first.count()
    again = jobs.ingest_and_score_feed(spark, FOLDER, topic=topic, root=root, max_files_per_trigger=1)
    assert again.count() == n
    whole = jobs.ingest_and_score_feed(spark, FOLDER)
    _same(again, whole)


def test_replayed_batch_is_written_once(spark, scratch_dir):
    from foodlens.streaming.sinks import BatchTable

    table = BatchTable(spark, os.path.join(scratch_dir, "t"))
    df = spark.range(5)
    table.write(df, 0)
    table.write(df, 0)
    table.write(df.limit(2), 1)
    assert table.read().count() == 7


def test_city_insights_stream_restart_counts_once(spark, scratch_dir):
    topic = _split_topic(spark, scratch_dir, parts=3)
    root = os.path.join(scratch_dir, "insights")
    first = jobs.stream_city_insights(spark, FOLDER, topic=topic, root=root)
    again = jobs.stream_city_insights(spark, FOLDER, topic=topic, root=root)
    _same(first, again)
    _same(again, jobs.stream_city_insights(spark, FOLDER))


def test_index_stream_picks_up_appended_files(spark, scratch_dir):
    index = spark.read.parquet(os.path.join(FOLDER, "restaurant_index.parquet"))
    folder = os.path.join(scratch_dir, "index")
    a, b = index.randomSplit([0.5, 0.5], seed=7)
    a.write.parquet(os.path.join(folder, "crawl1"))
    root = os.path.join(scratch_dir, "run")
    files = folder + "/*/*.parquet"
    jobs.index_stream_city_insights(spark, FOLDER, index_folder=files, root=root).collect()
    b.write.parquet(os.path.join(folder, "crawl2"))
    got = jobs.index_stream_city_insights(spark, FOLDER, index_folder=files, root=root)
    assert_same(got, insight_jobs.CITY_INSIGHTS_SQL, FOLDER)
