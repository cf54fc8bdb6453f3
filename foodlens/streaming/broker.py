"""Store restaurant messages of a message broker's partitioned topic, each with its position.

Records have the columns of Spark's Kafka source.  The checkpoint keeps the next offset of every
partition, so a restart resumes each one where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens import schemas, workspace
from foodlens.functions import codec
from foodlens.sources.tables import open_tables
from foodlens.sources.topic import FILE_FORMATS
from foodlens.streaming.sinks import BatchTable, run_batches

RECORDS = "partition int, offset bigint, timestamp timestamp, value binary"
POSITION = ["partition", "offset"]
STORED = "partition int, offset bigint, arrived_at timestamp, " + ", ".join(
    f"{c} {'bigint' if c == 'review_count' else 'string'}" for c in schemas.RESTAURANT_COLUMNS)


def decode_broker_records(records: DataFrame) -> DataFrame:
    """Records with ``valid`` and the restaurant's fields; a value that is NULL, no UTF-8 or no JSON object is invalid."""
    read = records.select(*POSITION, F.col("timestamp").alias("arrived_at"), "value",
                          F.try_validate_utf8(F.col("value").cast("string")).alias("text"))
    return codec.decode_records(read, "text", keep=[*POSITION, "arrived_at", "value"]).drop("text")


def ingest_broker_topic(spark: SparkSession, tables_dir: str, root: str | None = None, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every valid record once to the raw restaurant table, and the others to ``rejects``.

    The source named ``feed_messages`` says where to read: format ``kafka`` with ``subscribe``,
    ``kafka.bootstrap.servers`` and any credentials among its options, or a folder of stored records.
    """
    kind, location, options = open_tables(spark, tables_dir).stream_source("feed_messages")
    reader = spark.readStream.format(kind).options(**options)
    if kind in FILE_FORMATS:
        reader = reader.schema(RECORDS).option("maxFilesPerTrigger", str(max_files_per_trigger or 1000))
        records = reader.load(location)
    else:
        records = reader.load()
    root = (root or workspace.location(spark, "ingest_broker_topic", "run")).rstrip("/")
    raw, rejects = BatchTable(spark, f"{root}/raw"), BatchTable(spark, f"{root}/rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_broker_records(batch).persist()
        try:
            raw.write(decoded.where("valid").select(*POSITION, "arrived_at", *schemas.RESTAURANT_COLUMNS), batch_id)
            rejects.write(decoded.where("NOT valid").select(*POSITION, "value"), batch_id)
        finally:
            decoded.unpersist()

    run_batches(records, handle, f"{root}/_checkpoints/main", trigger)
    return raw.read(STORED)
