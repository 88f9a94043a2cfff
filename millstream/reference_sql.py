"""DuckDB SQL that states what some queries return, used to test them.

Each entry runs over views named after the captured tables.
"""

# One row per bus record with the number of copies captured.
DEDUP_ENVELOPE_RECORDS = """
SELECT topic, kafka_partition, msg_offset, any_value(msg_key) AS msg_key, any_value(value) AS value,
       min(kafka_ts) AS kafka_ts, count(*) AS copies
FROM envelope_msgs
GROUP BY topic, kafka_partition, msg_offset
"""

# Records of the merged topics, each once.
MERGE_STREAMS = """
SELECT DISTINCT topic, kafka_partition, msg_offset, msg_key, value
FROM envelope_msgs
WHERE topic IN ('edge.raw', 'edge.sim', 'edge.opcua')
"""

# One reading per register word.
MODBUS_REGISTER_READINGS = """
SELECT read_id, CAST(i - 1 AS INTEGER) AS pos, gateway || '/' || CAST(unit AS VARCHAR) AS device_id,
       topic AS sensor, method, CAST(start_address + i - 1 AS INTEGER) AS address, ts,
       CAST(registers[i] AS DOUBLE) AS value
FROM register_reads, range(1, CAST(coalesce(len(registers), 0) + 1 AS BIGINT)) AS r(i)
"""

# Latest sample of every node with a value.
LATEST_NODE_VALUES = """
SELECT node_id, arg_max(source_ts, (source_ts, sample_id)) AS last_ts,
       arg_max(sample_id, (source_ts, sample_id)) AS sample_id,
       arg_max(value, (source_ts, sample_id)) AS value
FROM node_samples
WHERE value IS NOT NULL AND len(value) > 0
GROUP BY node_id
"""

# Browse paths from the root.
OPCUA_NODE_PATHS = """
WITH RECURSIVE walk(node_id, path, depth) AS (
  SELECT node_id, name, 0 FROM node_tree WHERE node_id = 'i=84'
  UNION ALL
  SELECT c.node_id, w.path || '/' || c.name, w.depth + 1
  FROM walk w JOIN node_tree c ON c.parent_id = w.node_id
)
SELECT node_id, path, CAST(depth AS INTEGER) AS depth FROM walk
"""

# OPC UA samples as readings: scalars keep the node id, arrays one sensor per element.
OPCUA_SAMPLE_READINGS = """
SELECT sample_id, CAST(i - 1 AS INTEGER) AS pos, coalesce(parent_id, '') AS device_id,
       CASE WHEN len(value) = 1 THEN node_id ELSE node_id || ' ' || CAST(i - 1 AS VARCHAR) END AS sensor,
       source_ts AS ts, server_ts,
       CASE WHEN isnan(value[i]) THEN NULL ELSE value[i] END AS value
FROM node_samples, range(1, CAST(coalesce(len(value), 0) + 1 AS BIGINT)) AS r(i)
"""

# Register words whose value changed since the previous poll of the same address.
MODBUS_POLL_CHANGES = """
WITH regs AS (
  SELECT read_id, CAST(i - 1 AS INTEGER) AS pos, gateway || '/' || CAST(unit AS VARCHAR) AS device_id,
         topic AS sensor, CAST(start_address + i - 1 AS INTEGER) AS address, ts, CAST(registers[i] AS DOUBLE) AS value
  FROM register_reads, range(1, CAST(coalesce(len(registers), 0) + 1 AS BIGINT)) AS r(i)
), ordered AS (
  SELECT *, lag(value) OVER (PARTITION BY device_id, sensor, address ORDER BY ts, read_id) AS prev,
         row_number() OVER (PARTITION BY device_id, sensor, address ORDER BY ts, read_id) AS rn
  FROM regs
)
SELECT read_id, pos, device_id, sensor, address, ts, value
FROM ordered WHERE rn = 1 OR value IS DISTINCT FROM prev
"""

# Readable numeric variables reachable through folders and plain objects.
SELECT_OPCUA_NODES = """
WITH RECURSIVE reached(node_id, descend) AS (
  SELECT node_id, true FROM node_tree WHERE node_id = 'i=84'
  UNION ALL
  SELECT c.node_id,
         (c.type_definition = 'FolderType' AND c.name NOT IN ('Views', 'Types', 'AccessLevels', 'Server', 'MyObjects', 'StaticData'))
         OR (c.type_definition = 'BaseObjectType' AND c.name NOT IN ('Server', 'Views', 'Types', 'MyObjects', 'StaticData'))
  FROM reached r JOIN node_tree c ON c.parent_id = r.node_id
  WHERE r.descend
)
SELECT n.node_id, n.parent_id, n.name, n.data_type_id
FROM node_tree n
WHERE n.node_id IN (SELECT node_id FROM reached)
  AND n.node_class = 'Variable' AND n.type_definition = 'BaseDataVariableType'
  AND n.data_type_id BETWEEN 1 AND 11 AND (n.access & 1) = 1 AND (n.user_access & 1) = 1
"""

# Part records of the quality topics, checked and graded by the vibration limits per machine.
GRADE_PARTS = """
WITH parts AS (
  SELECT msg_id, try_cast(body AS JSON) AS b FROM fact_msgs WHERE starts_with(topic, 'quality.parts.raw.')
), valid AS (
  SELECT msg_id, b FROM parts
  WHERE b IS NOT NULL AND json_type(b) = 'OBJECT'
    AND list_sort(json_keys(b)) = ['id', 'machine_id', 'quality_class', 'timestamp',
                                   'vibration_level_1', 'vibration_level_2', 'vibration_level_3']
    AND json_type(b, '$.machine_id') = 'VARCHAR'
    AND json_type(b, '$.vibration_level_1') IN ('BIGINT', 'UBIGINT')
    AND json_type(b, '$.vibration_level_2') IN ('BIGINT', 'UBIGINT')
    AND json_type(b, '$.vibration_level_3') IN ('BIGINT', 'UBIGINT')
    AND json_type(b, '$.quality_class') IN ('VARCHAR', 'NULL')
), typed AS (
  SELECT msg_id, b->>'$.id' AS id, b->>'$.machine_id' AS machine_id,
         CAST(b->>'$.vibration_level_1' AS INTEGER) AS v1, CAST(b->>'$.vibration_level_2' AS INTEGER) AS v2,
         CAST(b->>'$.vibration_level_3' AS INTEGER) AS v3, b->>'$.quality_class' AS qc, b->>'$.timestamp' AS ts
  FROM valid
), limits AS (
  SELECT * FROM (VALUES ('1', 41, 41, 201), ('2', 61, 61, 301), ('3', 201, 401, 361)) AS l(machine_id, l1, l2, l3)
), counted AS (
  SELECT t.*, l.l1 IS NOT NULL AS known,
         CAST(v1 > -l1 AND v1 < l1 AS INTEGER) + CAST(v2 > -l2 AND v2 < l2 AS INTEGER)
           + CAST(v3 > -l3 AND v3 < l3 AS INTEGER) AS n_in,
         CAST(v1 > l1 OR v1 < -l1 AS INTEGER) + CAST(v2 > l2 OR v2 < -l2 AS INTEGER)
           + CAST(v3 > l3 OR v3 < -l3 AS INTEGER) AS n_out
  FROM typed t LEFT JOIN limits l USING (machine_id)
)
SELECT msg_id, id, machine_id, v1 AS vibration_level_1, v2 AS vibration_level_2, v3 AS vibration_level_3,
       CASE WHEN known AND n_in = 3 AND n_out = 0 THEN 'A'
            WHEN known AND n_in = 2 AND n_out = 1 THEN 'B'
            WHEN known AND n_in = 1 AND n_out = 2 THEN 'C'
            ELSE qc END AS quality_class,
       ts AS timestamp, 'quality.parts.graded' AS out_topic
FROM counted
"""

# Product records after the three user rules, fired in descending salience.
APPLY_PRODUCT_RULES = """
WITH p AS (
  SELECT msg_id, try_cast(body AS JSON) AS b FROM fact_msgs WHERE topic = 'shop.products.raw'
), v AS (
  SELECT msg_id, b FROM p
  WHERE b IS NOT NULL AND json_type(b) = 'OBJECT'
    AND list_sort(json_keys(b)) = ['category', 'id', 'price', 'status', 'timestamp']
    AND json_type(b, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), t AS (
  SELECT msg_id, b->>'$.id' AS id, CAST(b->>'$.price' AS DOUBLE) AS price, b->>'$.category' AS category,
         b->>'$.status' AS status, b->>'$.timestamp' AS ts
  FROM v
), r1 AS (
  SELECT *, coalesce(status = 'discontinued', false) AS f1 FROM t
), r2 AS (
  SELECT msg_id, id, CASE WHEN f1 THEN 0.0 ELSE price END AS price, category, status, ts, f1 FROM r1
), r3 AS (
  SELECT *, coalesce(price > 150, false) AS f2 FROM r2
), r4 AS (
  SELECT msg_id, id, price, CASE WHEN f2 THEN 'premium' ELSE category END AS category, status, ts, f1, f2 FROM r3
), r5 AS (
  SELECT *, coalesce(category = 'spare', false) AS f3 FROM r4
)
SELECT msg_id, id, price, category, CASE WHEN f3 THEN 'review' ELSE status END AS status, ts AS timestamp,
       list_concat(CASE WHEN f1 THEN ['r1'] ELSE []::VARCHAR[] END, CASE WHEN f2 THEN ['r2'] ELSE []::VARCHAR[] END,
                   CASE WHEN f3 THEN ['r3'] ELSE []::VARCHAR[] END) AS fired_rules
FROM r5
"""

# Wide CSV lines split by their file's header, one reading per non-empty sensor cell.
WIDE_CSV_READINGS = """
WITH l AS (
  SELECT DISTINCT file_name, line_no, line FROM csv_lines
), h AS (
  SELECT file_name, string_split(line, ';') AS hdr FROM l WHERE line_no = 1
), d AS (
  SELECT l.file_name, l.line_no, string_split(l.line, ';') AS cells, h.hdr
  FROM l JOIN h USING (file_name) WHERE l.line_no > 1
), v AS (
  SELECT * FROM d WHERE len(cells) = len(hdr)
), x AS (
  SELECT file_name, line_no, hdr[i] AS sensor, cells[i] AS cell,
         cells[list_position(hdr, 'ID')] AS device_id, cells[list_position(hdr, 'Time')] AS t
  FROM v, range(1, CAST(len(hdr) + 1 AS BIGINT)) AS r(i)
)
SELECT file_name, line_no, sensor, device_id,
       CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
            THEN try_cast(t AS TIMESTAMP) END AS ts,
       CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(cell AS DOUBLE) END AS value,
       cell AS value_text
FROM x
WHERE sensor NOT IN ('ID', 'Time') AND cell <> ''
"""

# Envelope readings: each bus record once; valid records only (data is an object of arrays of
# objects whose timestamps all parse); device from metadata.deviceID, else the unquoted key.
ENVELOPE_READINGS_CTES = r"""
rec AS (
  SELECT topic, kafka_partition, msg_offset, any_value(msg_key) AS msg_key, any_value(value) AS value,
         min(kafka_ts) AS kafka_ts
  FROM envelope_msgs GROUP BY topic, kafka_partition, msg_offset
), parsed AS (
  SELECT *, try_cast(value AS JSON) AS j FROM rec WHERE value IS NOT NULL AND value <> ''
), objs AS (
  SELECT *, json_transform(j->'data', '"MAP(VARCHAR, JSON)"') AS m
  FROM parsed WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'OBJECT'
), sensors AS (
  SELECT topic, kafka_partition, msg_offset, msg_key, kafka_ts, j, unnest(map_keys(m)) AS sensor,
         unnest(map_values(m)) AS arr
  FROM objs
), elems AS (
  SELECT s.*, json_type(arr) = 'ARRAY' AS is_arr,
         CASE WHEN json_type(arr) = 'ARRAY' THEN json_transform(arr, '["JSON"]') END AS items
  FROM sensors s
), flat AS (
  SELECT topic, kafka_partition, msg_offset, msg_key, kafka_ts, j, sensor, is_arr,
         unnest(CASE WHEN is_arr THEN items ELSE [NULL::JSON] END) AS e,
         generate_subscripts(CASE WHEN is_arr THEN items ELSE [NULL::JSON] END, 1) - 1 AS pos
  FROM elems
), typed AS (
  SELECT *, json_type(e) = 'OBJECT' AS is_obj,
         CASE WHEN regexp_full_match(e->>'$.timestamp', '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN try_cast(e->>'$.timestamp' AS TIMESTAMP) END AS ts
  FROM flat
), ok_records AS (
  SELECT topic, kafka_partition, msg_offset FROM typed
  GROUP BY topic, kafka_partition, msg_offset
  HAVING bool_and(is_arr AND coalesce(is_obj, false)) AND bool_and(ts IS NOT NULL OR e IS NULL)
),
readings AS (
SELECT t.topic, t.kafka_partition, t.msg_offset AS seq, t.sensor, CAST(t.pos AS INTEGER) AS pos,
       CASE WHEN json_type(t.j, '$.metadata.deviceID') = 'VARCHAR' AND t.j->>'$.metadata.deviceID' <> ''
            THEN t.j->>'$.metadata.deviceID'
            ELSE coalesce(regexp_replace(t.msg_key, '^"(.*)"$', '\1'), '') END AS device_id,
       t.ts,
       CASE WHEN json_type(t.e, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(t.e->>'$.value' AS DOUBLE)
            WHEN json_type(t.e, '$.value') = 'VARCHAR'
                 AND regexp_full_match(t.e->>'$.value', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(t.e->>'$.value' AS DOUBLE) END AS value,
       CASE WHEN json_type(t.e, '$.value') = 'VARCHAR' THEN t.e->>'$.value'
            WHEN json_type(t.e, '$.value') = 'NULL' OR json_type(t.e, '$.value') IS NULL THEN NULL
            ELSE CAST(t.e->'$.value' AS VARCHAR) END AS value_text,
       CAST(t.j->'$.metadata' AS VARCHAR) AS metadata, t.kafka_ts
FROM typed t SEMI JOIN ok_records o USING (topic, kafka_partition, msg_offset)
WHERE t.e IS NOT NULL
)
"""


def with_readings(select: str) -> str:
    """A query over the ``readings`` common table expression."""
    return "WITH " + ENVELOPE_READINGS_CTES.strip() + "\n" + select


READING_KEY = "topic, kafka_partition, seq, sensor, pos"
NUMERIC = "(SELECT * FROM readings WHERE value IS NOT NULL)"
ORDER = "ts, topic, kafka_partition, seq, pos"

READINGS_QUERIES = {
    "hide_sensors": with_readings(
        "SELECT topic, kafka_partition, seq, sensor, pos, device_id, ts, value, value_text FROM readings "
        "WHERE sensor NOT IN ('axis;x=pos', 'Temperatur Öl')"),
    "categorize_bins": with_readings(
        "SELECT topic, kafka_partition, seq, sensor, pos, device_id, ts, "
        "CAST(least(greatest(CAST(value > 0 AS INT) + CAST(value > 10 AS INT) + CAST(value > 20 AS INT) "
        "+ CAST(value > 30 AS INT) + CAST(value > 40 AS INT) + CAST(value > 50 AS INT), 1), 5) AS DOUBLE) AS value, "
        "NULL::VARCHAR AS value_text FROM " + NUMERIC),
    "categorize_linspace": with_readings(
        "SELECT topic, kafka_partition, seq, sensor, pos, device_id, ts, "
        "CAST(value > 0 AS INT) + CAST(value > 25 AS INT) + CAST(value > 50 AS INT) + CAST(value > 75 AS INT) "
        "+ CAST(value > 100 AS INT) AS bin FROM " + NUMERIC),
    "time_window_aggregation": with_readings(
        "SELECT device_id, sensor, make_timestamp(t0 + k * w) AS window_start, make_timestamp(t0 + (k + 1) * w) AS window_end, "
        "method, CASE method WHEN 'median' THEN median(value) "
        "WHEN 'last' THEN arg_max(value, (ts, topic, kafka_partition, seq, pos)) ELSE avg(value) END AS value, count(*) AS n "
        "FROM (SELECT *, (epoch_us(ts) - t0) // w AS k FROM ("
        "SELECT *, min(epoch_us(ts)) OVER s AS t0, max(epoch_us(ts)) OVER s AS tmax, 5000000 AS w, "
        "CASE sensor WHEN 'spindle.speed' THEN 'median' WHEN 'temp' THEN 'last' ELSE 'mean' END AS method "
        "FROM " + NUMERIC + " WINDOW s AS (PARTITION BY device_id, sensor))) "
        "WHERE tmax >= t0 + (k + 1) * w GROUP BY device_id, sensor, t0, k, w, method"),
    "count_window_aggregation": with_readings(
        "SELECT device_id, sensor, (rn - 1) // n AS block, arg_max(ts, rn) AS ts, method, "
        "CASE method WHEN 'median' THEN median(value) WHEN 'last' THEN arg_max(value, rn) ELSE avg(value) END AS value "
        "FROM (SELECT *, row_number() OVER (PARTITION BY device_id, sensor ORDER BY " + ORDER + ") AS rn, "
        "count(*) OVER (PARTITION BY device_id, sensor) AS cnt, "
        "CASE sensor WHEN 'spindle.speed' THEN 'median' WHEN 'pressure' THEN 'last' ELSE 'mean' END AS method, "
        "CASE sensor WHEN 'pressure' THEN 3 ELSE 5 END AS n FROM " + NUMERIC + ") "
        "WHERE ((rn - 1) // n + 1) * n <= cnt GROUP BY device_id, sensor, (rn - 1) // n, method"),
}

BLOCKS_ALL = ("SELECT *, (rn - 1) // 5 AS block, ((rn - 1) // 5 + 1) * 5 <= cnt AS complete FROM ("
              "SELECT *, row_number() OVER (PARTITION BY device_id, sensor ORDER BY " + ORDER + ") AS rn, "
              "count(*) OVER (PARTITION BY device_id, sensor) AS cnt FROM readings)")

READINGS_QUERIES.update({
    "fill_empty_windows": with_readings(
        "SELECT g.device_id, g.sensor, make_timestamp(g.t0 + g.k * 3600000000) AS window_start, a.mean, "
        "coalesce(a.cnt, 0) AS cnt, coalesce(a.sum, 0.0) AS sum FROM ("
        "SELECT device_id, sensor, t0, unnest(range(0, (tmax - t0) // 3600000000 + 1)) AS k FROM ("
        "SELECT device_id, sensor, min(epoch_us(ts)) AS t0, max(epoch_us(ts)) AS tmax FROM " + NUMERIC
        + " GROUP BY device_id, sensor)) g LEFT JOIN ("
        "SELECT device_id, sensor, k, avg(value) AS mean, count(value) AS cnt, sum(value) AS sum FROM ("
        "SELECT *, (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY device_id, sensor)) // 3600000000 AS k FROM "
        + NUMERIC + ") GROUP BY device_id, sensor, k) a USING (device_id, sensor, k)"),
    "threshold_blocks": with_readings(
        "SELECT topic, kafka_partition, seq, sensor, pos, device_id, ts, "
        "CASE WHEN value > 7 THEN 10.0 WHEN value < 3 AND value <> 10 THEN 0.0 ELSE value END AS value, "
        "NULL::VARCHAR AS value_text FROM (" + BLOCKS_ALL + ") WHERE complete AND value IS NOT NULL"),
    "threshold_delete_or_mean": with_readings(
        "SELECT topic, kafka_partition, seq, sensor, pos, device_id, ts, "
        "CASE WHEN sensor IN ('oil level', 'humidity') THEN 'delete' ELSE 'mean' END AS mode, "
        "CASE WHEN sensor NOT IN ('oil level', 'humidity') AND (value > 80 OR value < 20) THEN bmean ELSE value END AS value "
        "FROM (SELECT *, avg(value) OVER (PARTITION BY device_id, sensor, block) AS bmean FROM (" + BLOCKS_ALL + ")) "
        "WHERE complete AND value IS NOT NULL "
        "AND NOT (sensor IN ('oil level', 'humidity') AND (value > 80 OR value < 20))"),
    "anonymize_time_windows": with_readings(
        "SELECT topic, kafka_partition, seq, sensor, pos, device_id, ts, "
        "CASE WHEN value > 7 THEN 10.0 WHEN value < 3 AND value <> 10 THEN 0.0 ELSE value END AS value, "
        "NULL::VARCHAR AS value_text FROM (SELECT *, min(epoch_us(ts)) OVER s AS t0, max(epoch_us(ts)) OVER s AS tmax "
        "FROM " + NUMERIC + " WINDOW s AS (PARTITION BY device_id, sensor)) "
        "WHERE tmax >= t0 + ((epoch_us(ts) - t0) // 60000000 + 1) * 60000000"),
    "block_features": with_readings(
        "SELECT device_id, sensor, block, arg_max(ts, rn) AS ts, avg(value) AS mean, stddev_samp(value) AS std, "
        "var_samp(value) AS var, CASE WHEN stddev_samp(value) > 0 THEN kurtosis(value) END AS kurt FROM ("
        "SELECT *, (rn - 1) // 10 AS block FROM (SELECT *, row_number() OVER (PARTITION BY device_id, sensor ORDER BY "
        + ORDER + ") AS rn, count(*) OVER (PARTITION BY device_id, sensor) AS cnt FROM " + NUMERIC + ")) "
        "WHERE (block + 1) * 10 <= cnt GROUP BY device_id, sensor, block"),
    "align_sensors": with_readings(
        "SELECT device_id, ts, voltage_l1, current_l1, voltage_l2, current_l2, piece_counter FROM ("
        "SELECT device_id, ts, "
        "last_value(v1 IGNORE NULLS) OVER w AS voltage_l1, last_value(c1 IGNORE NULLS) OVER w AS current_l1, "
        "last_value(v2 IGNORE NULLS) OVER w AS voltage_l2, last_value(c2 IGNORE NULLS) OVER w AS current_l2, "
        "last_value(pc IGNORE NULLS) OVER w AS piece_counter FROM ("
        "SELECT device_id, ts, "
        "arg_max(value, (topic, kafka_partition, seq, pos)) FILTER (WHERE sensor = 'voltage_l1') AS v1, "
        "arg_max(value, (topic, kafka_partition, seq, pos)) FILTER (WHERE sensor = 'current_l1') AS c1, "
        "arg_max(value, (topic, kafka_partition, seq, pos)) FILTER (WHERE sensor = 'voltage_l2') AS v2, "
        "arg_max(value, (topic, kafka_partition, seq, pos)) FILTER (WHERE sensor = 'current_l2') AS c2, "
        "arg_max(value, (topic, kafka_partition, seq, pos)) FILTER (WHERE sensor = 'piece_counter') AS pc "
        "FROM " + NUMERIC + " WHERE sensor IN ('voltage_l1', 'current_l1', 'voltage_l2', 'current_l2', 'piece_counter') "
        "GROUP BY device_id, ts) WINDOW w AS (PARTITION BY device_id ORDER BY ts ROWS UNBOUNDED PRECEDING)) "
        "WHERE voltage_l1 IS NOT NULL AND current_l1 IS NOT NULL AND voltage_l2 IS NOT NULL AND current_l2 IS NOT NULL"),
})

# Billing: aligned rows per device, energy and pieces per row, right-closed hourly windows from
# the first aligned row, closed windows only, empty windows included, running totals.
_ALIGNED = READINGS_QUERIES["align_sensors"][len("WITH "):]
_ALIGNED_CTES, _ALIGNED_SELECT = _ALIGNED.rsplit("\nSELECT device_id, ts, voltage_l1", 1)
_ALIGNED_SELECT = "SELECT device_id, ts, voltage_l1" + _ALIGNED_SELECT

BILLING_CTES = (_ALIGNED_CTES + ",\naligned AS (" + _ALIGNED_SELECT + "),\n"
                "rows AS (SELECT *, coalesce((epoch_us(ts) - epoch_us(lag(ts) OVER d)) / 1e6, 0.0) AS dt, "
                "CASE WHEN piece_counter < lag(piece_counter) OVER d THEN 1 ELSE 0 END AS piece "
                "FROM aligned WINDOW d AS (PARTITION BY device_id ORDER BY ts)),\n"
                "rows_e AS (SELECT *, (voltage_l1 * current_l1 + voltage_l2 * current_l2) * dt / 3600000.0 AS e FROM rows),\n"
                "bounds AS (SELECT device_id, min(epoch_us(ts)) AS t0, max(epoch_us(ts)) AS tmax FROM rows_e GROUP BY device_id),\n"
                "sums AS (SELECT r.device_id, greatest(1, CAST(ceil((epoch_us(r.ts) - b.t0) / 3600000000.0) AS BIGINT)) AS k, "
                "sum(e) AS E, sum(dt) AS S, sum(piece) AS pieces FROM rows_e r JOIN bounds b USING (device_id) GROUP BY 1, 2),\n"
                "grid AS (SELECT device_id, t0, unnest(range(1, greatest(1, CAST(ceil((tmax - t0) / 3600000000.0) AS BIGINT)))) AS k "
                "FROM bounds),\n"
                "wins AS (SELECT g.device_id, g.k, make_timestamp(g.t0 + (g.k - 1) * 3600000000) AS window_start, "
                "make_timestamp(g.t0 + g.k * 3600000000) AS window_end, coalesce(s.E, 0.0) AS E, coalesce(s.S, 0.0) AS S, "
                "coalesce(s.pieces, 0) AS pieces FROM grid g LEFT JOIN sums s USING (device_id, k)),\n"
                "kpi AS (SELECT *, sum(E) OVER r AS C, CAST(sum(pieces) OVER r AS DOUBLE) AS Q, 0.5 * sum(S) OVER r AS F "
                "FROM wins WINDOW r AS (PARTITION BY device_id ORDER BY k ROWS UNBOUNDED PRECEDING)),\n"
                "kpi2 AS (SELECT *, 0.145 * C AS P, CASE WHEN Q < 200 THEN 200 * (1 - Q / 200) ELSE 0.0 END AS R FROM kpi),\n"
                "kpi3 AS (SELECT *, P + R + F AS T FROM kpi2)")

READINGS_QUERIES.update({
    "energy_per_window": "WITH " + BILLING_CTES + "\nSELECT device_id, window_end, E AS kwh, S AS seconds FROM kpi3",
    "count_cycles": "WITH " + BILLING_CTES + "\nSELECT device_id, window_end, pieces, CAST(Q AS BIGINT) AS total_pieces FROM kpi3",
    "fixed_and_risk_costs": "WITH " + BILLING_CTES
    + "\nSELECT device_id, window_end, 0.5 * S AS fix_cost, F AS fix_total, R AS risk_cost FROM kpi3",
    "pay_per_use_billing": "WITH " + BILLING_CTES + """
SELECT device_id, window_end, window_start, kpi, value FROM kpi3,
LATERAL (VALUES ('Current Consumption', E), ('Accumulated Consumption', C), ('Quantity', Q),
                ('Consumption Price', P), ('Fix costs', F), ('Risk costs', R), ('Total Price', T),
                ('Consumption/Quantity', P / greatest(Q, 1)), ('Fix/Quantity', F / greatest(Q, 1)),
                ('Risk/Quantity', R / greatest(Q, 1)), ('Price/Unit', T / greatest(Q, 1))) AS u(kpi, value)""",
})

_HISTORY_CTES = BILLING_CTES.replace(
    NUMERIC, "(SELECT * FROM readings WHERE value IS NOT NULL "
             "AND ts >= TIMESTAMP '2025-03-05 00:00:00' AND ts < TIMESTAMP '2025-03-12 00:00:00')")
_KPI_ROWS = """
SELECT device_id, window_end, window_start, kpi, value FROM kpi3,
LATERAL (VALUES ('Current Consumption', E), ('Accumulated Consumption', C), ('Quantity', Q),
                ('Consumption Price', P), ('Fix costs', F), ('Risk costs', R), ('Total Price', T),
                ('Consumption/Quantity', P / greatest(Q, 1)), ('Fix/Quantity', F / greatest(Q, 1)),
                ('Risk/Quantity', R / greatest(Q, 1)), ('Price/Unit', T / greatest(Q, 1))) AS u(kpi, value)"""

READINGS_QUERIES.update({
    "daily_energy_per_device": "WITH " + BILLING_CTES + """
SELECT device_id, CAST(ts AS DATE) AS day, sum(e) AS kwh, CAST(sum(piece) AS BIGINT) AS pieces,
       sum(e) / greatest(sum(piece), 1) AS kwh_per_piece
FROM rows_e GROUP BY device_id, CAST(ts AS DATE)""",
    "pay_per_use_history": "WITH " + _HISTORY_CTES + _KPI_ROWS,
    "pay_per_use_with_raw": "WITH " + BILLING_CTES + """,
kpis AS (""" + _KPI_ROWS.strip() + """)
SELECT 'kpi' AS kind, device_id, kpi AS sensor, window_end AS ts, value FROM kpis
UNION ALL
SELECT 'raw', device_id, sensor, ts, value FROM readings
WHERE sensor IN ('voltage_l1', 'current_l1', 'voltage_l2', 'current_l2', 'piece_counter')
  AND device_id IN (SELECT device_id FROM kpis)""",
})

# Records, copies and readings per topic and reject reason (checked in order).
MESSAGE_STATS = r"""
WITH rec AS (
  SELECT topic, kafka_partition, msg_offset, any_value(value) AS value, count(*) AS copies
  FROM envelope_msgs GROUP BY topic, kafka_partition, msg_offset
), p AS (
  SELECT *, CASE WHEN value IS NULL OR value = '' THEN NULL ELSE try_cast(value AS JSON) END AS j FROM rec
), o AS (
  SELECT *, CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'OBJECT'
                 THEN json_transform(j->'data', '"MAP(VARCHAR, JSON)"') END AS m
  FROM p
), s AS (
  SELECT topic, kafka_partition, msg_offset, unnest(map_values(m)) AS arr FROM o WHERE m IS NOT NULL
), el AS (
  SELECT topic, kafka_partition, msg_offset, json_type(arr) = 'ARRAY' AS is_arr,
         CASE WHEN json_type(arr) = 'ARRAY' THEN json_transform(arr, '["JSON"]') END AS items
  FROM s
), ee AS (
  SELECT topic, kafka_partition, msg_offset, is_arr,
         unnest(CASE WHEN is_arr THEN items ELSE [NULL::JSON] END) AS e
  FROM el
), agg AS (
  SELECT topic, kafka_partition, msg_offset,
         bool_and(is_arr AND (e IS NULL OR json_type(e) = 'OBJECT')) AS shape_ok,
         bool_and(e IS NULL OR coalesce(
             regexp_full_match(e->>'$.timestamp', '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             AND try_cast(e->>'$.timestamp' AS TIMESTAMP) IS NOT NULL, false)) AS ts_ok,
         count(e) AS n
  FROM ee GROUP BY topic, kafka_partition, msg_offset
), reasons AS (
  SELECT o.topic, o.copies, coalesce(a.n, 0) AS n,
         CASE WHEN o.value IS NULL THEN 'null_value'
              WHEN o.value = '' THEN 'empty'
              WHEN o.j IS NULL THEN 'bad_json'
              WHEN o.m IS NULL OR NOT coalesce(a.shape_ok, true) THEN 'bad_shape'
              WHEN NOT coalesce(a.ts_ok, true) THEN 'bad_timestamp'
              ELSE 'ok' END AS reason
  FROM o LEFT JOIN agg a USING (topic, kafka_partition, msg_offset)
)
SELECT topic, reason, count(*) AS records, sum(copies) AS received_copies,
       sum(CASE WHEN reason = 'ok' THEN n ELSE 0 END) AS readings
FROM reasons GROUP BY topic, reason
"""

ON_CHANGE = """
SELECT sample_id, node_id, source_ts, value FROM (
  SELECT *, lag(value) OVER w AS prev, row_number() OVER w AS rn
  FROM node_samples WINDOW w AS (PARTITION BY node_id ORDER BY source_ts, sample_id))
WHERE rn = 1 OR value IS DISTINCT FROM prev
"""

_GRADED = GRADE_PARTS.strip()
GRADE_RATES = "WITH graded AS (" + _GRADED + r"""),
dated AS (
  SELECT g.*, coalesce(
      CASE WHEN regexp_full_match(g.timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
           THEN CAST(try_cast(g.timestamp AS TIMESTAMP) AS DATE) END,
      CAST(timezone('UTC', f.kafka_ts) AS DATE)) AS day
  FROM graded g JOIN fact_msgs f USING (msg_id)
), counts AS (
  SELECT machine_id, day, quality_class, count(*) AS parts FROM dated GROUP BY machine_id, day, quality_class
)
SELECT machine_id, day, quality_class, parts, parts / sum(parts) OVER (PARTITION BY machine_id, day) AS share
FROM counts
"""

SUBSCRIBED_READINGS = ("""
SELECT s.sample_id, s.pos, s.sensor, p.path, s.ts, s.value
FROM (
  SELECT sample_id, node_id, CAST(i - 1 AS INTEGER) AS pos,
         CASE WHEN len(value) = 1 THEN node_id ELSE node_id || ' ' || CAST(i - 1 AS VARCHAR) END AS sensor,
         source_ts AS ts, CASE WHEN isnan(value[i]) THEN NULL ELSE value[i] END AS value
  FROM node_samples, range(1, CAST(coalesce(len(value), 0) + 1 AS BIGINT)) AS r(i)
) s
JOIN (""" + SELECT_OPCUA_NODES + """) c USING (node_id)
JOIN (""" + OPCUA_NODE_PATHS + """) p USING (node_id)
""")

READINGS_QUERIES.update({"on_change": ON_CHANGE, "grade_rates_per_machine": GRADE_RATES,
                         "opcua_subscribed_readings": SUBSCRIBED_READINGS})

# Value of every node at each quarter-hour tick: each sample covers the ticks from its own
# time up to the next sample's time.
SAMPLE_AT_TICKS = """
WITH v AS (
  SELECT node_id, sample_id, source_ts, value FROM node_samples WHERE value IS NOT NULL AND len(value) > 0
), o AS (
  SELECT *, epoch_us(source_ts) AS us,
         lead(epoch_us(source_ts)) OVER (PARTITION BY node_id ORDER BY source_ts, sample_id) AS nxt
  FROM v
), t AS (
  SELECT *, us + (((-us) % 900000000) + 900000000) % 900000000 AS a,
         CASE WHEN nxt IS NULL THEN us - ((us % 900000000) + 900000000) % 900000000
              ELSE (nxt - 1) - (((nxt - 1) % 900000000) + 900000000) % 900000000 END AS b
  FROM o
)
SELECT node_id, make_timestamp(tick) AS poll_ts, source_ts, value
FROM t, range(a, b + 1, 900000000) AS r(tick)
WHERE a <= b
"""
READINGS_QUERIES["sample_at_ticks"] = SAMPLE_AT_TICKS

# Invalid envelope records, each once, with their reason.
ENVELOPE_REJECTS = (MESSAGE_STATS
                    .replace("any_value(value) AS value, count(*) AS copies",
                             "any_value(value) AS value, count(*) AS copies, min(kafka_ts) AS kafka_ts")
                    .replace("SELECT o.topic, o.copies, coalesce(a.n, 0) AS n,",
                             "SELECT o.topic, o.kafka_partition, o.msg_offset, o.value, o.kafka_ts, o.copies, "
                             "coalesce(a.n, 0) AS n,")
                    .split("SELECT topic, reason, count(*) AS records")[0]
                    + "SELECT topic, kafka_partition, msg_offset, reason, value, kafka_ts FROM reasons "
                      "WHERE reason <> 'ok'\n")

# Wide CSV data lines whose cell count differs from their header's, or whose file has no header.
WIDE_CSV_REJECTS = """
WITH l AS (
  SELECT DISTINCT file_name, line_no, line FROM csv_lines
), h AS (
  SELECT file_name, string_split(line, ';') AS hdr FROM l WHERE line_no = 1
)
SELECT l.file_name, l.line_no, l.line, CASE WHEN h.hdr IS NULL THEN 'no_header' ELSE 'cell_count' END AS reason
FROM l LEFT JOIN h USING (file_name)
WHERE l.line_no > 1 AND (h.hdr IS NULL OR len(string_split(l.line, ';')) <> len(h.hdr))
"""
READINGS_QUERIES["wide_csv_rejects"] = WIDE_CSV_REJECTS

READINGS_QUERIES["time_window_methods"] = with_readings(
    "SELECT device_id, sensor, make_timestamp(t0 + k * 3600000000) AS window_start, count(value) AS cnt, "
    "sum(value) AS sum, avg(value) AS mean, median(value) AS median, min(value) AS min, max(value) AS max, "
    "arg_min(value, (ts, topic, kafka_partition, seq, pos)) AS first, arg_max(value, (ts, topic, kafka_partition, seq, pos)) AS last, "
    "stddev_samp(value) AS std, var_samp(value) AS var, stddev_samp(value) / sqrt(count(value)) AS sem, "
    "product(value) AS prod, count(DISTINCT value) AS nunique, "
    "CASE WHEN count(value) >= 3 AND stddev_samp(value) > 0 THEN skewness(value) END AS skew "
    "FROM (SELECT *, (epoch_us(ts) - t0) // 3600000000 AS k FROM (SELECT *, min(epoch_us(ts)) OVER "
    "(PARTITION BY device_id, sensor) AS t0 FROM " + NUMERIC + ")) GROUP BY device_id, sensor, t0, k")

ROUTE_RULE_SETS = (
    "SELECT g.msg_id, f.topic, g.out_topic, g.id, to_json(struct_pack(id := g.id, machine_id := g.machine_id, "
    "vibration_level_1 := g.vibration_level_1, vibration_level_2 := g.vibration_level_2, "
    "vibration_level_3 := g.vibration_level_3, quality_class := g.quality_class, timestamp := g.timestamp)) AS record "
    "FROM (" + GRADE_PARTS + ") g JOIN fact_msgs f USING (msg_id) "
    "WHERE f.topic IN ('quality.parts.raw.1', 'quality.parts.raw.2', 'quality.parts.raw.3') "
    "UNION ALL "
    "SELECT r.msg_id, 'shop.products.raw' AS topic, 'shop.products.checked' AS out_topic, r.id, "
    "to_json(struct_pack(id := r.id, price := r.price, category := r.category, status := r.status, "
    "timestamp := r.timestamp)) AS record FROM (" + APPLY_PRODUCT_RULES + ") r")
READINGS_QUERIES["route_rule_sets"] = ROUTE_RULE_SETS

QUERIES: dict[str, str] = {
    "apply_rules": APPLY_PRODUCT_RULES,
    "ingest_wide_csv": WIDE_CSV_READINGS,
    "grade_parts": GRADE_PARTS,
    "ingest_opcua_samples": OPCUA_SAMPLE_READINGS,
    "modbus_poll_changes": MODBUS_POLL_CHANGES,
    "select_opcua_nodes": SELECT_OPCUA_NODES,
    "ingest_modbus_registers": MODBUS_REGISTER_READINGS,
    "latest_node_values": LATEST_NODE_VALUES,
    "opcua_node_paths": OPCUA_NODE_PATHS,
}
QUERIES.update(READINGS_QUERIES)
