"""Document-store and webhook shaping of envelope records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON output keeps null fields as null instead of dropping the key.
KEEP_NULLS = {"ignoreNullFields": "false"}

RAW_SCHEMA = "metadata string, data map<string, array<string>>"


def _raw(value: Column) -> Column:
    return F.from_json(value, RAW_SCHEMA)


def to_documents(records: DataFrame, value_col: str = "value") -> DataFrame:
    """One document per record: '.' in sensor names becomes '-', colliding names are merged.

    Elements keep their JSON types; missing metadata is written as ''. The
    merge works inside one row (no shuffle): distinct renamed keys in record
    order, each with the concatenation of the arrays that map to it.
    """
    raw = _raw(F.col(value_col))
    entries = F.transform(F.map_entries(raw["data"]), lambda e: F.struct(
        F.translate(e["key"], ".", "-").alias("k"), e["value"].alias("v")))
    keys = F.array_distinct(F.transform(entries, lambda e: e["k"]))
    merged = F.transform(keys, lambda k: F.transform(
        F.flatten(F.transform(F.filter(entries, lambda e: e["k"] == k), lambda e: e["v"])),
        lambda x: F.parse_json(x)))
    data_json = F.to_json(F.map_from_arrays(keys, merged), KEEP_NULLS)
    meta = F.coalesce(raw["metadata"], F.lit('""'))
    doc = F.concat(F.lit('{"data":'), data_json, F.lit(',"metadata":'), meta, F.lit("}"))
    return records.withColumn("doc", doc)


def to_webhook_bodies(records: DataFrame, value_col: str = "value") -> DataFrame:
    """POST bodies: nested {data, metadata} objects, and a variant with both as JSON strings."""
    data = F.get_json_object(F.col(value_col), "$.data")
    meta = F.get_json_object(F.col(value_col), "$.metadata")
    nested = F.concat(F.lit('{"data":'), F.coalesce(data, F.lit("null")), F.lit(',"metadata":'),
                      F.coalesce(meta, F.lit("null")), F.lit("}"))
    stringified = F.to_json(F.struct(data.alias("data"), meta.alias("metadata")), KEEP_NULLS)
    return records.withColumns({"nested": nested, "stringified": stringified})


def post_bodies(bodies: DataFrame, url: str, body_col: str = "nested", sender=None) -> int:
    """POST every body once (no retry); returns the number of failed posts.

    ``sender(url, body)`` defaults to a ``urllib`` POST; failures are counted
    with an accumulator.
    """
    spark = bodies.sparkSession
    failed = spark.sparkContext.accumulator(0)

    def default_send(target: str, body: bytes) -> None:
        import urllib.request
        req = urllib.request.Request(target, data=body, method="POST",
                                     headers={"Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=30) as resp:
            resp.read()

    send = sender or default_send

    def post_partition(rows):
        for row in rows:
            try:
                send(url, row[body_col].encode("utf-8"))
            except Exception:
                failed.add(1)

    bodies.select(body_col).foreachPartition(post_partition)
    return failed.value
