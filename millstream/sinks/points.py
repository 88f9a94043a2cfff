"""Time-series store output: points, tags, final store state and line protocol."""

from __future__ import annotations



from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.functions.time import micros


def to_points(readings: DataFrame, measurement: str | Column, tags: dict[str, Column]) -> DataFrame:
    """One point per reading with a numeric value: measurement, tags, field = sensor, time, value."""
    m = F.lit(measurement) if isinstance(measurement, str) else measurement
    return readings.where(F.col("value").isNotNull()).select(
        m.alias("measurement"), *[c.alias(n) for n, c in tags.items()],
        F.col("sensor").alias("field"), F.col("ts").alias("time"), "value", *[
            c for c in readings.columns if c in ("kafka_ts", "topic", "kafka_partition", "seq", "pos", "msg_id")])


def store_state(points: DataFrame, point_key: list[str], write_order: Column) -> DataFrame:
    """Final state of a store where a later write to the same point overwrites an earlier one.

    ``write_order`` ranks writes; the greatest wins. Partial aggregation keeps
    one candidate per point and partition before the shuffle.
    """
    return points.groupBy(*point_key).agg(F.max_by(F.col("value"), write_order).alias("value"))


def escape_name(c: Column) -> Column:
    """Escape a measurement, tag value or field key: backslash doubled, then ',', ' ' and '='."""
    out = F.regexp_replace(c, r"\\", r"\\\\")
    return F.regexp_replace(out, r"([, =])", r"\\$1")


def line_protocol(points: DataFrame, tag_cols: list[str]) -> Column:
    """Line-protocol text: measurement,tag=value field=value time_ns."""
    tags = [F.concat(F.lit("," + t + "="), escape_name(F.col(t))) for t in tag_cols]
    ns = (micros("time") * F.lit(1000)).cast("string")
    return F.concat(escape_name(F.col("measurement")), *tags, F.lit(" "), escape_name(F.col("field")),
                    F.lit("="), F.col("value").cast("string"), F.lit(" "), ns)


def write_lines(lines: DataFrame, path: str, col: str = "line") -> None:
    """Write line-protocol text files (one line per point), ready for a bulk loader."""
    lines.select(col).write.text(path)


def write_points_http(points: DataFrame, url: str, database: str, batch_size: int = 5000,
                      sender=None) -> None:
    """Write points to a store over HTTP in batches per partition, creating the database first.

    ``sender(url, body)`` posts one batch; it defaults to a ``urllib`` POST and
    can be replaced in tests. Each partition posts its lines in batches.
    """
    import urllib.request

    def default_send(target: str, body: bytes) -> None:
        req = urllib.request.Request(target, data=body, method="POST")
        with urllib.request.urlopen(req, timeout=30) as resp:
            resp.read()

    send = sender or default_send
    send(f"{url.rstrip('/')}/query?q=CREATE+DATABASE+{database}", b"")
    write_url = f"{url.rstrip('/')}/write?db={database}"

    def post_partition(rows):
        batch = []
        for row in rows:
            batch.append(row.line)
            if len(batch) >= batch_size:
                send(write_url, "\n".join(batch).encode("utf-8"))
                batch = []
        if batch:
            send(write_url, "\n".join(batch).encode("utf-8"))

    tag_cols = [c for c in points.columns if c not in ("measurement", "field", "time", "value")]
    points.select(line_protocol(points, tag_cols).alias("line")).foreachPartition(post_partition)


