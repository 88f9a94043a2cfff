"""Captured input tables, read with declared schemas.

A declared schema avoids a schema-inference pass over the files and keeps the
column types fixed when new files arrive; Catalyst still prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstream.session import table_path

SCHEMAS = {
    "envelope_msgs": "msg_offset bigint, kafka_partition int, topic string, msg_key string, "
                     "value string, kafka_ts timestamp",
    "mqtt_msgs": "msg_id bigint, topic string, payload binary, received_at timestamp",
    "stream_catalog": "mapping_pos int, topic string, converter string, provider_id string, "
                      "provider_title string, location string, stream_id string, "
                      "stream_title string, measurement string",
    "register_reads": "read_id bigint, gateway string, unit int, topic string, method string, "
                      "start_address int, ts timestamp, registers array<int>",
    "node_tree": "node_id string, parent_id string, name string, node_class string, "
                 "type_definition string, data_type_id int, access int, user_access int",
    "node_samples": "sample_id bigint, node_id string, parent_id string, source_ts timestamp, "
                    "server_ts timestamp, value array<double>",
    "fact_msgs": "msg_id bigint, topic string, body string, kafka_ts timestamp",
    "foreign_msgs": "msg_id bigint, source string, body string, received_at timestamp",
    "csv_lines": "file_name string, line_no int, line string",
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read captured table ``name`` from the data folder ``base``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots when the input has fewer splits than slots.

    A capture delivered as a few large, unsplittable files would otherwise be
    parsed by a few tasks. With many input files (the normal case on a cluster)
    the frame is returned unchanged and no shuffle is added.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # sessions without RDD access (Spark Connect) leave the frame as it is
        return df
    return df.repartition(slots) if splits < slots else df


def stream_table(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read files of captured table ``name`` under ``path`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def captured_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Captured table ``name`` in the data folder ``base`` as a stream."""
    # written as a pattern, because a stream takes a path without one for a folder
    return stream_table(spark, table_path(base, name).removesuffix(".parquet") + "[.]parquet", name, max_files)


def read_topic(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest") -> DataFrame:
    """Stream records of message-bus topics (needs the Spark Kafka connector on the classpath).

    The columns match the captured ``envelope_msgs`` table. Empty values come too: they are
    counted and quarantined like other invalid records.
    """
    from pyspark.sql import functions as F
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", starting).load())
    return raw.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("kafka_partition"), "topic",
                      F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("kafka_ts"))
