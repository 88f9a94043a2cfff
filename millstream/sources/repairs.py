"""Repair of rejected envelope records whose faults are known, to be checked again like any other record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A colon instead of the point before the fraction of a second: 2025-03-03T10:00:00:25.
MISSPELLED = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}):([0-9]{1,6})$"

_SENSORS = "map<string, array<map<string, string>>>"


def _joined(parts: Column) -> Column:
    """A list of data objects as one; arrays of the same sensor follow each other in the order of the list."""
    entries = F.flatten(F.transform(parts, F.map_entries))
    sensors = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(sensors, F.transform(sensors, lambda s: F.flatten(
        F.transform(F.filter(entries, lambda e: e["key"] == s), lambda e: e["value"]))))


def repair_records(records: DataFrame) -> DataFrame:
    """``records`` that show a known fault, with the repaired ``value`` and the ``fault``; others are left out.

    Faults: 'timestamp' (see ``MISSPELLED``), 'data_list' (``data`` is a list of objects), or 'both'. Everything else
    in a record stays as it is, so one with further faults is still invalid afterwards.
    """
    listed = F.from_json("value", f"data array<{_SENSORS}>")["data"]
    data = F.coalesce(_joined(listed), F.from_json("value", f"data {_SENSORS}")["data"])
    # read behind a generator, so that later filters aren't pushed below the parse and repeat it
    found = records.select("*", F.explode_outer(F.array(F.struct(data.alias("data"), listed.isNotNull().alias("listed")))).alias("_r"))
    misspelled = F.exists(F.flatten(F.map_values("_r.data")), lambda e: e["timestamp"].rlike(MISSPELLED))
    spelled = F.transform_values("_r.data", lambda _, readings: F.transform(readings, lambda e: F.transform_values(
        e, lambda name, v: F.when(name == "timestamp", F.regexp_replace(v, MISSPELLED, "$1.$2")).otherwise(v))))
    # as a list with a null behind the record, so that text behind the object is an error or a third element
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "value", F.lit(",null]"))), "$", "array<variant>")
    metadata = F.to_json(F.try_variant_get(F.get(whole, 0), "$.metadata", "variant"))
    value = F.concat(F.lit('{"metadata":'), F.coalesce(metadata, F.lit("null")), F.lit(',"data":'),
                     F.to_json(spelled, {"ignoreNullFields": "false"}), F.lit("}"))
    fault = (F.when(F.col("_r.listed") & F.coalesce(misspelled, F.lit(False)), "both")
             .when(F.col("_r.listed"), "data_list").when(misspelled, "timestamp"))
    repaired = found.withColumn("fault", F.when(F.size(whole) == 2, fault)).withColumn("value", value)
    return repaired.where("fault is not null").drop("_r")
