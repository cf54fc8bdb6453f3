import os
import signal
import subprocess
import sys
import time

import pytest

from foodlens.functions import codec
from foodlens.plans import enrich, pages
from foodlens.sources.tables import Tables
from tests.conftest import data_root

FOLDER = os.path.join(data_root(), "sf0.001")


def test_a_continuous_job_stays_up_and_writes(scratch_dir):
    command = [sys.executable, "-m", "foodlens.plans.submit", "arrivals_per_10s", "--tables", FOLDER,
               "--output", scratch_dir, "--trigger", "1 second"]
    with open(os.path.join(scratch_dir, "log"), "w") as log:
        job = subprocess.Popen(command, stdout=log, stderr=log, start_new_session=True)
    try:
        written, end = os.path.join(scratch_dir, "counts"), time.time() + 90
        while not any("_SUCCESS" in files for _, _, files in os.walk(written)) and time.time() < end:
            assert job.poll() is None
            time.sleep(1)
        assert any("_SUCCESS" in files for _, _, files in os.walk(written))
        time.sleep(3)
        assert job.poll() is None
    finally:
        os.killpg(job.pid, signal.SIGKILL)
        job.wait()


def test_crawled_listings_can_be_enriched_and_published(spark, scratch_dir):
    crawled = pages.crawl_search_pages(spark, FOLDER, output=scratch_dir)
    tables = Tables(spark, FOLDER, listings=os.path.join(scratch_dir, "listings"))
    topic = os.path.join(scratch_dir, "topic")
    enrich.publish_restaurant_messages(spark, tables, topic_folder=topic)
    sent = codec.decode_records(spark.read.parquet(topic))
    links = {r.link for r in crawled.select("link").collect()}
    assert 0 < sent.count() <= crawled.count()
    assert sent.where("not valid").isEmpty() and {r.link for r in sent.select("link").collect()} <= links


# made-up messages around the rule "exactly one JSON object"
MESSAGES = [
    ('{"Link": "http://a.test"} more', False, None, None), ('{"Link": "a"}{"Link": "b"}', False, None, None),
    ("{'Link': 'a'}", False, None, None), ('{"Link": "a", "Link": "b"}', True, "b", None),
    ('{"Điểm đánh giá": 5.70}', True, None, "5.70"), ('{"\\u0110i\\u1ec3m \\u0111\\u00e1nh gi\\u00e1": 1e3}', True, None, "1e3"),
    ('{"Điểm đánh giá": "_._"}', True, None, "_._"), ("[]", False, None, None), ("", False, None, None), (None, False, None, None),
]


def test_only_single_objects_are_decoded_validated_and_loaded(spark, scratch_dir):
    from foodlens.sources.documents import load_documents

    rows = spark.createDataFrame([(i, m[0]) for i, m in enumerate(MESSAGES)], "msg_offset int, value string")
    got = {r.msg_offset: (r.valid, r.link, r.rating) for r in codec.decode_records(rows).collect()}
    assert got == {i: m[1:] for i, m in enumerate(MESSAGES)}
    usable = {r.msg_offset for r in rows.where(~codec.message_reason("value").isin("empty", "not_json", "not_object")).collect()}
    assert usable == {i for i, m in enumerate(MESSAGES) if m[1]}
    lines = os.path.join(scratch_dir, "lines")
    rows.where("value is not null").coalesce(1).select("value").write.text(lines)
    assert load_documents(spark, lines, os.path.join(scratch_dir, "documents")).count() == len(usable)
