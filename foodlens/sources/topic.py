"""Topics: folders of message files, or any Spark streaming source given by format and options.

A topic folder holds Parquet files with at least a ``value`` text column.  Publishing appends
new files and never rewrites earlier ones; a stream reads files in arrival order and
checkpoints which files it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from foodlens import schemas


def publish(messages: DataFrame, topic: str, format: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Append messages (a ``value`` column and any key columns) to a topic.

    Formats without files, such as Kafka, name their topic and servers in ``options``.
    """
    writer = messages.write.format(format).options(**(options or {})).mode("append")
    if format in FILE_FORMATS:
        writer.save(topic)
    else:
        writer.save()


FILE_FORMATS = ("parquet", "json", "csv", "text", "orc")


def read_stream(spark: SparkSession, topic: str, schema: T.StructType = schemas.FEED_MESSAGES,
                format: str = "parquet", options: dict[str, str] | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic.

    File topics take the declared schema and read new files as they land.  A Kafka topic
    (``format="kafka"``, with ``subscribe``, ``kafka.bootstrap.servers`` and any credentials in
    ``options``) is mapped onto the message schema: its partition and offset together are
    ``msg_offset`` (unique, in order within a partition), its timestamp ``arrived_at`` and its
    value, as UTF-8 text, ``value``.
    """
    reader = spark.readStream.format(format).options(**(options or {}))
    if format in FILE_FORMATS:
        reader = reader.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.load(topic)
    if format == "kafka":
        raw = reader.load()
        return raw.select((F.col("partition") * F.lit(1 << 48) + F.col("offset")).alias("msg_offset"), F.col("timestamp").alias("arrived_at"),
                          F.col("value").cast("string").alias("value"))
    return reader.load(topic)


def read_batch(spark: SparkSession, topic: str, schema: T.StructType = schemas.FEED_MESSAGES,
               format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    return spark.read.format(format).options(**(options or {})).schema(schema).load(topic)


def publish_with(messages: DataFrame, send, batch_size: int = 500) -> None:
    """Send messages through a caller-supplied function, from the executors.

    ``send(values)`` receives lists of at most ``batch_size`` message texts and is called on the
    executors, once per batch of each partition; it is how a broker client publishes.  The
    function must be picklable and open its own connection.
    """

    def per_partition(rows):
        batch = []
        for row in rows:
            batch.append(row["value"])
            if len(batch) >= batch_size:
                send(batch)
                batch = []
        if batch:
            send(batch)

    messages.select("value").foreachPartition(per_partition)
