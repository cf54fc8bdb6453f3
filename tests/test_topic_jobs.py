"""The broker source, new reviews, the index repair and the restaurant facts."""

import os
from collections import Counter

import pytest
from foodlens.schemas import RESTAURANT_COLUMNS
from foodlens.sources.tables import Tables
from foodlens.streaming.broker import RECORDS, ingest_broker_topic
from foodlens.streaming.reviews import stream_score_new_reviews
from foodlens.streaming.sinks import BatchTable
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")
ODD = os.path.join(data_root(), "odd")


def test_broker_records_are_stored_once_with_their_position(spark, scratch_dir):
    # made-up records, shaped like those of a Kafka topic
    rows = [(0, 0, None, b'{"Link": "a"}'), (0, 1, None, b'{"Link": "a"}'), (1, 0, None, None), (1, 1, None, b'{"Link": "\xff"}'),
            (1, 2, None, b"[]"), (2, 0, None, '{"Link": "ế", "Điểm đánh giá": 7.50}'.encode())]
    folder, root = f"{scratch_dir}/records", f"{scratch_dir}/run"
    table = Tables(spark, SMALL, {"feed_messages": ("parquet", folder, {})})
    records = spark.createDataFrame(rows, RECORDS)
    run = lambda: sorted((r.partition, r.offset, r.link, r.rating) for r in ingest_broker_topic(
        spark, table, root, max_files_per_trigger=1).collect())
    records.where("partition <> 1").coalesce(1).write.parquet(folder)
    want = [(0, 0, "a", None), (0, 1, "a", None), (2, 0, "ế", "7.50")]
    assert run() == want
    records.where("partition = 1").coalesce(1).write.mode("append").parquet(folder)
    assert run() == run() == want
    rejects = BatchTable(spark, f"{root}/rejects").read().collect()
    assert {(r.partition, r.offset, r.value and bytes(r.value)) for r in rejects} == {(p, o, v) for p, o, _, v in rows if p == 1}
