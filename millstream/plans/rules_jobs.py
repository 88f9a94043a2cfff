"""Rule jobs over the flat fact records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON output keeps null fields as null instead of dropping the key.
KEEP_NULLS = {"ignoreNullFields": "false"}

from millstream.functions.time import parse_utc_timestamp, utc_date
from millstream.operators import rules
from millstream.sources.records import parse_records
from millstream.sources.tables import read_table

PART_TOPIC_PREFIX = "quality.parts.raw."
PART_TOPICS = ["quality.parts.raw.1", "quality.parts.raw.2", "quality.parts.raw.3"]
PRODUCT_TOPIC = "shop.products.raw"
GRADED_TOPIC = "quality.parts.graded"
CHECKED_TOPIC = "shop.products.checked"

# Part record fields and their JSON kinds.
PART_FIELDS = {"id": "any", "machine_id": "string", "vibration_level_1": "integer",
               "vibration_level_2": "integer", "vibration_level_3": "integer",
               "quality_class": "string_or_null", "timestamp": "any"}
# Product record fields and their JSON kinds.
PRODUCT_FIELDS = {"id": "any", "price": "number", "category": "any", "status": "any", "timestamp": "any"}

# The user rule set for products.
PRODUCT_RULES = [
    {"name": "r1", "salience": 3, "when": "status = 'discontinued'", "set": {"price": "CAST(0 AS DOUBLE)"}},
    {"name": "r2", "salience": 2, "when": "price > 150", "set": {"category": "'premium'"}},
    {"name": "r3", "salience": 1, "when": "category = 'spare'", "set": {"status": "'review'"}},
]

PART_COLUMNS = ["msg_id", "id", "machine_id", "vibration_level_1", "vibration_level_2", "vibration_level_3",
                "quality_class", "timestamp"]
PRODUCT_COLUMNS = ["msg_id", "id", "price", "category", "status", "timestamp"]


def parsed_parts(facts: DataFrame) -> DataFrame:
    """Part records of the quality topics with validity reason."""
    return parse_records(facts.where(F.col("topic").startswith(PART_TOPIC_PREFIX)), PART_FIELDS)


def graded_parts(facts: DataFrame) -> DataFrame:
    """Valid part records graded by the vibration rules."""
    ok = parsed_parts(facts).where(F.col("reason") == "ok")
    return rules.grade_vibration(ok).withColumn("out_topic", F.lit(GRADED_TOPIC))


def part_rejects(facts: DataFrame) -> DataFrame:
    """Part records failing the field-list or type checks, with the reason."""
    return parsed_parts(facts).where(F.col("reason") != "ok").select("msg_id", "topic", "reason", "body")


def part_record_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine of the quality topics: part records that cannot be graded, with the reason."""
    return part_rejects(read_table(spark, base, "fact_msgs"))


def grade_parts(spark: SparkSession, base: str) -> DataFrame:
    """Graded part records for the output topic."""
    return graded_parts(read_table(spark, base, "fact_msgs")).select(*PART_COLUMNS, "out_topic")


def parsed_products(facts: DataFrame) -> DataFrame:
    """Product records with validity reason."""
    return parse_records(facts.where(F.col("topic") == PRODUCT_TOPIC), PRODUCT_FIELDS)


def checked_products(facts: DataFrame) -> DataFrame:
    """Valid product records after the user rules."""
    return rules.apply_rules(parsed_products(facts).where(F.col("reason") == "ok"), PRODUCT_RULES)


def product_rejects(facts: DataFrame) -> DataFrame:
    """Product records failing the field-list or type checks, with the reason."""
    return parsed_products(facts).where(F.col("reason") != "ok").select("msg_id", "topic", "reason", "body")


def apply_rules(spark: SparkSession, base: str) -> DataFrame:
    """Product records after the salience-ordered user rules."""
    return checked_products(read_table(spark, base, "fact_msgs")).select(*PRODUCT_COLUMNS, "fired_rules")


def route_rule_sets(spark: SparkSession, base: str) -> DataFrame:
    """Parts graded and products checked in one job, each with its own output topic."""
    facts = read_table(spark, base, "fact_msgs")
    parts = graded_parts(facts.where(F.col("topic").isin(PART_TOPICS))).select(
        "msg_id", "topic", "out_topic", "id",
        F.to_json(F.struct(*[F.col(c) for c in PART_COLUMNS[1:]]), KEEP_NULLS).alias("record"))
    products = checked_products(facts).select(
        "msg_id", "topic", F.lit(CHECKED_TOPIC).alias("out_topic"), "id",
        F.to_json(F.struct(*[F.col(c) for c in PRODUCT_COLUMNS[1:]]), KEEP_NULLS).alias("record"))
    return parts.unionByName(products)


def grade_rates_per_machine(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of each quality class per machine."""
    graded = graded_parts(read_table(spark, base, "fact_msgs"))
    day = F.coalesce(utc_date(parse_utc_timestamp(F.col("timestamp"))), utc_date(F.col("kafka_ts")))
    counts = graded.groupBy("machine_id", day.alias("day"), "quality_class").agg(F.count(F.lit(1)).alias("parts"))
    from pyspark.sql import Window
    total = F.sum("parts").over(Window.partitionBy("machine_id", "day"))
    return counts.withColumn("share", F.col("parts") / total)
