"""OPC UA: data-change samples -> readings, and the address-space walks.

The address space (node tree) is a small, fixed table; walks over it use a
recursive common table expression, which Spark evaluates as repeated joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.functions.values import nan_to_null

ROOT_ID = "i=84"
# Folder and object names never descended into, whatever the configuration.
ALWAYS_SKIPPED_FOLDERS = ["Views", "Types", "AccessLevels"]
ALWAYS_SKIPPED_OBJECTS = ["Server"]


def expand_array_values(samples: DataFrame) -> DataFrame:
    """Scalars keep the node id as sensor; arrays give sensors '<node> <index>'.

    The device is the parent node ('' when unknown); NaN becomes null; samples
    with a null or empty value give no rows.
    """
    rows = samples.where(F.size("value") > 0).select(
        "sample_id", "node_id", "parent_id", "source_ts", "server_ts",
        F.size("value").alias("_k"), F.posexplode("value").alias("pos", "_v"))
    sensor = F.when(F.col("_k") == 1, F.col("node_id")).otherwise(
        F.concat_ws(" ", F.col("node_id"), F.col("pos").cast("string")))
    return rows.select("sample_id", "pos", F.coalesce("parent_id", F.lit("")).alias("device_id"),
                       sensor.alias("sensor"), F.col("source_ts").alias("ts"), "server_ts",
                       nan_to_null(F.col("_v")).alias("value"), "node_id")


def _sql_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values) or "NULL"


def select_nodes(nodes: DataFrame, node_type: Sequence[str] = ("BaseDataVariableType",),
                 to_ignore: Sequence[str] = (), roots: Sequence[str] = (ROOT_ID,)) -> DataFrame:
    """Readable numeric variables reachable from ``roots`` through folders and plain objects.

    Descends through the roots, ``FolderType`` nodes (except 'Views', 'Types',
    'AccessLevels' and ``to_ignore``) and ``BaseObjectType`` nodes (except
    'Server' and ``to_ignore``). A reached variable is selected when its type
    definition is in ``node_type``, its data type id is 1..11 and both the
    access and the user access masks allow reading.
    """
    spark = nodes.sparkSession
    view = f"_ms_nodes_{abs(hash((tuple(node_type), tuple(to_ignore), tuple(roots)))) % 10**9}"
    nodes.createOrReplaceTempView(view)
    folders = _sql_list(list(ALWAYS_SKIPPED_FOLDERS) + list(to_ignore))
    objects = _sql_list(list(ALWAYS_SKIPPED_OBJECTS) + list(to_ignore))
    walk = spark.sql(f"""
        WITH RECURSIVE reached(node_id, descend) AS (
          SELECT node_id, true FROM {view} WHERE node_id IN ({_sql_list(roots)})
          UNION ALL
          SELECT c.node_id,
                 (c.type_definition = 'FolderType' AND c.name NOT IN ({folders}))
                 OR (c.type_definition = 'BaseObjectType' AND c.name NOT IN ({objects}))
          FROM reached r JOIN {view} c ON c.parent_id = r.node_id
          WHERE r.descend
        )
        SELECT DISTINCT node_id FROM reached""")
    chosen = nodes.join(walk, on="node_id", how="left_semi").where(
        (F.col("node_class") == "Variable") & F.col("type_definition").isin(list(node_type))
        & F.col("data_type_id").between(1, 11)
        & (F.col("access").bitwiseAND(1) == 1) & (F.col("user_access").bitwiseAND(1) == 1))
    return chosen.select("node_id", "parent_id", "name", "data_type_id")


def node_paths(nodes: DataFrame, root: str = ROOT_ID, sep: str = "/") -> DataFrame:
    """Browse path (names from the root, joined by ``sep``) and depth of every reachable node."""
    spark = nodes.sparkSession
    view = f"_ms_paths_{abs(hash((root, sep))) % 10**9}"
    nodes.createOrReplaceTempView(view)
    esc = sep.replace("'", "''")
    return spark.sql(f"""
        WITH RECURSIVE walk(node_id, path, depth) AS (
          SELECT node_id, name, 0 FROM {view} WHERE node_id = '{root.replace("'", "''")}'
          UNION ALL
          SELECT c.node_id, concat(w.path, '{esc}', c.name), w.depth + 1
          FROM walk w JOIN {view} c ON c.parent_id = w.node_id
        )
        SELECT node_id, path, CAST(depth AS INT) AS depth FROM walk""")


def area_status(nodes: DataFrame, variables: DataFrame, samples: DataFrame, root: str = ROOT_ID) -> DataFrame:
    """For each node with some of the ``variables`` below it, how many there are, how many report, and since when.

    Samples are first reduced to a row for each variable, so the walk up the tree never sees them. A sample with
    a null or empty value doesn't count as a report. Without reports both times are null.
    """
    spark = nodes.sparkSession
    own = (samples.where(F.size("value") > 0).groupBy("node_id")
           .agg(F.count(F.lit(1)).alias("_samples"), F.max("source_ts").alias("_last")))
    nodes.createOrReplaceTempView("_ms_area_nodes")
    variables.select("node_id", "parent_id").createOrReplaceTempView("_ms_area_variables")
    above = spark.sql("""
        WITH RECURSIVE above(variable, area) AS (
          SELECT node_id, parent_id FROM _ms_area_variables
          UNION ALL
          SELECT a.variable, n.parent_id FROM above a JOIN _ms_area_nodes n ON n.node_id = a.area
        )
        SELECT DISTINCT variable AS node_id, area FROM above WHERE area IS NOT NULL""")
    counts = above.join(own, "node_id", "left").groupBy(F.col("area").alias("node_id")).agg(
        F.count(F.lit(1)).alias("variables"), F.count("_samples").alias("reporting"),
        F.coalesce(F.sum("_samples"), F.lit(0)).alias("samples"), F.max("_last").alias("last_ts"), F.min("_last").alias("stalest_ts"))
    return node_paths(nodes, root).drop("depth").join(counts, "node_id")
