"""Topic sources and sinks for Structured Streaming.

A topic is read either from Kafka or from a folder of Parquet/JSON files that hold
``msg_offset, msg_partition, arrived_at, value`` records. Both give the same columns,
so every job downstream is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def topic_stream(spark: SparkSession, path_or_topic: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of topic records with ``msg_offset, msg_partition, arrived_at, value``.

    For ``fmt="kafka"`` pass the topic name and broker options (``startingOffsets``
    defaults to ``latest`` as a new consumer does); otherwise a file folder or file.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "latest")
        raw = spark.readStream.format("kafka").option("subscribe", path_or_topic).options(**options).load()
        return raw.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
                          F.col("timestamp").alias("arrived_at"), F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(schemas.TOPIC_SCHEMA).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_path(spark, path_or_topic))


def change_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of decoded change entries from a folder of entry files."""
    reader = spark.readStream.schema(schemas.BINLOG_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_path(spark, path))


def message_schema() -> T.StructType:
    return T.StructType([T.StructField("seq", T.LongType()), T.StructField("row_index", T.IntegerType()),
                         T.StructField("value", T.StringType())])


def topic_writer(messages: DataFrame, target: str, checkpoint: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None):
    """A stream writer publishing messages: to a Kafka topic or to a file folder.

    The Kafka sink is configured for ``acks=all`` and idempotent producing; the file
    sink commits each batch once through its own log. In Kafka, the message key holds the position of
    the change (``seq``, ``row_index``) as JSON.
    """
    writer = messages.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if fmt == "kafka":
        return (_keyed(messages).writeStream.option("checkpointLocation", checkpoint).format("kafka")
                .options(**_kafka(target, options)))
    return writer.format(fmt).option("path", target).options(**(options or {}))


def publish_batch(messages: DataFrame, batch_id: int, target: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> None:
    """Publish the messages of one micro-batch, from inside ``foreachBatch``.

    In a file folder, a batch that is run again replaces what it wrote. In Kafka, its messages come again with the same keys.
    """
    if fmt == "kafka":
        _keyed(messages).write.format("kafka").options(**_kafka(target, options)).save()
    else:
        messages.write.format(fmt).mode("overwrite").options(**(options or {})).save(f"{target}/batch={batch_id}")


def _keyed(messages: DataFrame) -> DataFrame:
    return messages.select(F.to_json(F.struct("seq", "row_index")).alias("key"), "value")


def _kafka(topic: str, options: dict[str, str] | None) -> dict[str, str]:
    return {"topic": topic, "kafka.acks": "all", "kafka.enable.idempotence": "true", **(options or {})}


def message_stream(spark: SparkSession, path_or_topic: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Stream of the messages that :func:`topic_writer` published: ``seq, row_index, value``."""
    if fmt == "kafka":
        raw = (spark.readStream.format("kafka").option("subscribe", path_or_topic)
               .options(**{"startingOffsets": "earliest", **(options or {})}).load())
        at = F.from_json(F.col("key").cast("string"), "seq bigint, row_index int")
        return raw.select(at["seq"].alias("seq"), at["row_index"].alias("row_index"), F.col("value").cast("string").alias("value"))
    schema = message_schema()
    return spark.readStream.schema(schema).format(fmt).options(**(options or {})).load(path_or_topic).select(*schema.names)
