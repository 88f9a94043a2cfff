"""Envelope messages from the message bus -> validated records -> readings.

An envelope is ``{"metadata": {...}, "data": {sensor: [{"timestamp", "value"}, ...]}}``.
A bus record is identified by (topic, kafka_partition, msg_offset); redelivery
repeats whole rows, so records are reduced to one copy first.

The JSON is parsed once per record with ``from_json`` into a map of arrays of
structs, which keeps sensor names as data (they hold '.', ';', '=', '/',
spaces and non-ASCII and are case-sensitive) instead of column names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.functions.time import parse_utc_timestamp
from millstream.functions.values import to_double

RECORD_KEY = ["topic", "kafka_partition", "msg_offset"]
READING_KEY = ["topic", "kafka_partition", "seq", "sensor", "pos"]
READING_ORDER = ["ts", "topic", "kafka_partition", "seq", "pos"]
SERIES = ["device_id", "sensor"]

ENVELOPE_SCHEMA = ("array<struct<metadata: string, "
                   "data: map<string, array<struct<timestamp: string, value: string>>>>>")

READING_COLUMNS = ["topic", "kafka_partition", "seq", "sensor", "pos", "device_id", "ts",
                   "value", "value_text", "metadata", "kafka_ts"]

# Reject reasons, in the order they are checked.
REASONS = ["null_value", "empty", "bad_json", "bad_shape", "bad_timestamp"]


def dedup_records(msgs: DataFrame) -> DataFrame:
    """One row per bus record with ``copies`` = rows the capture holds for it.

    Copies are identical, so any one stands for the record; the partial
    aggregation keeps one copy per key on the map side before the shuffle.
    """
    return (msgs.groupBy(*RECORD_KEY)
            .agg(F.first("msg_key", ignorenulls=False).alias("msg_key"),
                 F.first("value", ignorenulls=False).alias("value"),
                 F.min("kafka_ts").alias("kafka_ts"),
                 F.count(F.lit(1)).alias("copies")))


def _device_id(metadata: Column, msg_key: Column) -> Column:
    dev = F.get_json_object(metadata, "$.deviceID")
    # only a text that looks like another JSON type needs the second look
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(metadata), "$.deviceID", "variant"))
    dev = F.when(~dev.rlike(r"^(-?[0-9]|true$|false$|\{|\[)") | (kind == "STRING"), dev)
    key = F.regexp_replace(msg_key, r'^"(.*)"$', "$1")
    return F.coalesce(F.when(dev != "", dev), key, F.lit(""))


def classify_records(records: DataFrame) -> DataFrame:
    """Parse each record and give it a ``reason`` ('ok' or the first failed check).

    Adds ``metadata`` (JSON text), ``device_id`` and ``data``: a map from sensor
    to the array of (ts, value_text) with timestamps already parsed.
    """
    # as an array with a null behind the record, so that text behind the object is an error or a third element
    whole = F.concat(F.lit("["), F.col("value"), F.lit(",null]"))
    parses = F.filter(F.array(F.from_json(whole, ENVELOPE_SCHEMA)), lambda a: F.size(a) == 2)
    env = F.get(parses, 0)[0]
    parsed = records.withColumn("_env", env)
    data = F.col("_env.data")
    # timestamps parsed once; the check and the readings both use the result
    typed = F.transform_values(
        data, lambda k, arr: F.transform(
            arr, lambda e: F.struct(parse_utc_timestamp(e["timestamp"]).alias("ts"),
                                    e["value"].alias("value_text"),
                                    e.isNull().alias("bad"))))
    parsed = parsed.withColumn("data", typed)
    bad_shape = data.isNull() | F.exists(
        F.map_values(F.col("data")), lambda a: a.isNull() | F.exists(a, lambda e: e["bad"]))
    # a missing key and a null look alike in the structs, so records with nulls are looked at again
    has_null = F.exists(F.map_values(data), lambda a: F.exists(a, lambda e: e["timestamp"].isNull() | e["value"].isNull()))
    as_maps = F.from_json(F.col("value"), "data map<string, array<map<string, string>>>")["data"]
    no_key = F.exists(F.map_values(as_maps), lambda a: F.exists(
        a, lambda e: ~F.map_contains_key(e, "timestamp") | ~F.map_contains_key(e, "value")))
    bad_ts = F.exists(F.map_values(F.col("data")),
                      lambda a: F.exists(a, lambda e: e["ts"].isNull()))
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.col("value") == "", "empty")
              # the second parse only runs for the rare records from_json could not shape
              .when(data.isNull() & F.try_parse_json(whole).isNull(), "bad_json")
              .when(bad_shape, "bad_shape")
              .when(F.when(has_null, no_key), "bad_shape")
              .when(bad_ts, "bad_timestamp")
              .otherwise("ok"))
    meta = F.col("_env.metadata")
    return (parsed.withColumn("reason", reason)
            .withColumn("metadata", meta)
            .withColumn("device_id", _device_id(meta, F.col("msg_key")))
            .drop("_env"))


def picked(classified: DataFrame, valid: bool, columns: list[str]) -> DataFrame:
    """``columns`` of the valid or of the invalid records.

    A plain filter on ``reason`` would be pushed below the parse and repeat it, so the records pass a generator first.
    """
    chosen = F.when((F.col("reason") == "ok") == valid, F.struct(*columns))
    return classified.select(F.explode_outer(F.array(chosen)).alias("_p")).where("_p is not null").select("_p.*")


def explode_readings(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records -> one row per reading, in the canonical readings layout, with the record's columns ``keep``."""
    # No filter on the parsed columns: Catalyst would push it below the projection
    # and re-evaluate from_json inside it. Invalid records explode a null map, and
    # explode_outer keeps the optimizer from inferring such a filter itself; the
    # null rows it leaves are dropped after the generator.
    valid_data = F.when(F.col("reason") == "ok", F.col("data"))
    per_sensor = classified.select(
        "topic", "kafka_partition", F.col("msg_offset").alias("seq"), "device_id", "metadata",
        "kafka_ts", *keep, F.explode_outer(valid_data).alias("sensor", "_readings")).where(F.col("sensor").isNotNull())
    rows = per_sensor.select(
        "*", F.posexplode("_readings").alias("pos", "_r")).drop("_readings")
    return rows.select(
        "topic", "kafka_partition", "seq", "sensor", "pos", "device_id",
        F.col("_r.ts").alias("ts"),
        to_double(F.col("_r.value_text")).alias("value"),
        F.col("_r.value_text").alias("value_text"),
        "metadata", "kafka_ts", *keep)


def parse_envelopes(msgs: DataFrame, dedup: bool = True) -> tuple[DataFrame, DataFrame]:
    """Captured envelope messages -> (readings, rejects).

    ``rejects`` holds topic, kafka_partition, msg_offset, reason and the raw
    value of every invalid record, for quarantine.
    """
    records = dedup_records(msgs) if dedup else msgs
    classified = classify_records(records)
    return explode_readings(classified), picked(classified, False, [*RECORD_KEY, "reason", "value", "kafka_ts"])


def envelope_readings(msgs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Readings of all valid records, each bus record counted once.

    A job that reads the result in several branches names the ``columns`` they need together.
    Each branch then has the same shuffle below it, so that the records are parsed only once.

    Records are parsed where they are read and copies are removed afterwards,
    on the reading key: copies are identical, so they give identical readings.
    The de-duplicating shuffle then carries only the reading columns a query
    uses (Catalyst prunes the rest) instead of the raw JSON with its
    kilobyte-long notes.
    """
    rows = explode_readings(classify_records(msgs))
    # Dealt by record first. There are few copies, and sorting all rows for them before the shuffle takes much memory.
    # And the readings of a record stay together, so that its metadata is compressed well.
    if columns:
        return rows.select(*columns).repartition("topic", "kafka_partition", "seq").distinct()
    return rows.repartition("topic", "kafka_partition", "seq").dropDuplicates(READING_KEY)


def clustered_readings(msgs: DataFrame, keys: list[str], bucket_seconds: int = 3600,
                       columns: tuple[str, ...] = ("device_id", "ts", "value", "value_text")) -> DataFrame:
    """Readings de-duplicated by one shuffle that also serves later per-series work.

    Rows are hash-partitioned by ``keys`` plus the event-time bucket used by
    :func:`millstream.operators.ordered.series_scan`. Device and bucket are
    fixed per reading, so adding them to the de-duplication key changes
    nothing, but it lets the de-duplication, the bucketed windows and any
    grouping that contains these columns share this single exchange. All ``columns`` besides the
    reading key take part in the de-duplication. So no branch of a plan can leave one out, and
    branches that use different columns still read the same exchange: records are parsed once.

    ``metadata`` isn't repeated for each reading: of a record's readings in one bucket at least one holds it, the others may have null.
    """
    from millstream.operators.ordered import BUCKET, add_bucket
    classified = classify_records(msgs)
    if "metadata" in columns:
        # the first reading holds it for its own bucket, and so does every reading of another bucket
        first = F.struct(F.get(F.map_keys("data"), 0).alias("sensor"), F.get(F.get(F.map_values("data"), 0), 0)["ts"].alias("ts"))
        rows = explode_readings(classified.withColumn("_first", first), ("_first",))
        bucket = add_bucket(rows, "_first.ts", bucket_seconds).withColumnRenamed(BUCKET, "_first_bucket")
        others = add_bucket(bucket, "ts", bucket_seconds)
        repeated = (F.col(BUCKET) == F.col("_first_bucket")) & ((F.col("pos") > 0) | (F.col("sensor") != F.col("_first.sensor")))
        rows = others.withColumn("metadata", F.when(F.coalesce(repeated, F.lit(False)), None).otherwise(F.col("metadata"))).drop(BUCKET)
    else:
        rows = explode_readings(classified)
    rows = rows.select(*READING_KEY, *columns)
    # never null for a valid reading; saying so keeps joins from filtering one branch only
    bucketed = add_bucket(rows, "ts", bucket_seconds).withColumn(BUCKET, F.coalesce(BUCKET, F.lit(0)))
    return bucketed.repartition(*keys, BUCKET).distinct()


def message_stats(msgs: DataFrame) -> DataFrame:
    """Records, copies received and readings produced per topic and reject reason.

    Records are classified where they are read; copies are then counted on a few numbers instead of the raw JSON.
    """
    n_readings = F.when(
        F.col("reason") == "ok",
        F.aggregate(F.map_values("data"), F.lit(0).cast("bigint"),
                    lambda acc, a: acc + F.size(a))).otherwise(F.lit(0).cast("bigint"))
    records = (classify_records(msgs).select(*RECORD_KEY, "reason", n_readings.alias("readings"))
               .groupBy(*RECORD_KEY, "reason", "readings").agg(F.count(F.lit(1)).alias("copies")))
    return (records.groupBy("topic", "reason")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("copies").cast("bigint").alias("received_copies"),
                 F.sum("readings").cast("bigint").alias("readings")))
