"""Flat JSON records -> typed records, checked against a configured field list."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
NUMBER_KINDS = INTEGER_KINDS + ["DOUBLE", "FLOAT"]


def _kind(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$['{key}']", "variant"))


def parse_records(msgs: DataFrame, fields: Mapping[str, str], body_col: str = "body") -> DataFrame:
    """Parse flat JSON records and check them; adds typed field columns and ``reason``.

    ``fields`` maps field name -> expected JSON kind: 'string', 'string_or_null',
    'integer', 'number' or 'any'. A record is valid when its key set equals the
    field list and every field has its kind; otherwise ``reason`` names the check.
    """
    v = F.try_parse_json(F.col(body_col))
    keys = F.json_object_keys(F.col(body_col))
    expected = F.array(*[F.lit(k) for k in sorted(fields)])
    data = msgs.withColumns({"_v": v, "_keys": keys})
    type_ok = F.lit(True)
    for key, kind in fields.items():
        k = _kind(F.col("_v"), key)
        if kind == "string":
            cond = k == "STRING"
        elif kind == "string_or_null":
            cond = k.isin("STRING", "VOID")
        elif kind == "integer":
            cond = k.isin(INTEGER_KINDS)
        elif kind == "number":
            cond = k.isin(NUMBER_KINDS) | k.startswith("DECIMAL")
        else:
            cond = F.lit(True)
        type_ok = type_ok & F.coalesce(cond, F.lit(False))
    reason = (F.when(F.col("_v").isNull() | F.col("_keys").isNull(), "not_json_object")
              .when(F.array_sort(F.col("_keys")) != expected, "wrong_keys")
              .when(~type_ok, "wrong_type")
              .otherwise("ok"))
    out = data.withColumn("reason", reason)
    typed = {}
    for key, kind in fields.items():
        target = {"integer": "int", "number": "double"}.get(kind, "string")
        typed[key] = F.try_variant_get(F.col("_v"), f"$['{key}']", target)
    return out.withColumns(typed).drop("_v", "_keys")
