"""Raw lines of semicolon-separated wide exports -> readings.

Line 1 of every file is its header (``ID``, ``Time`` and one column per
sensor, in any order). Headers are one row per file, a small table joined to
the data lines; each valid line is split once and zipped with its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.functions.values import to_double
from millstream.operators.joins import join_small

# Export timestamps: UTC 'YYYY-MM-DD HH:MM:SS.fff'.
CSV_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def parse_wide_lines(lines: DataFrame, sep: str = ";", key_col: str = "ID", time_col: str = "Time",
                     max_broadcast_rows: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Wide CSV lines -> (readings, rejected lines).

    A data line is valid when it has exactly as many cells as its header.
    Each non-empty sensor cell gives one reading named after its header column.
    """
    from millstream.functions.time import parse_utc_timestamp
    pattern = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    uniq = lines.dropDuplicates(["file_name", "line_no"])
    headers = (uniq.where(F.col("line_no") == 1)
               .select("file_name", F.split("line", pattern, -1).alias("_header")))
    data = uniq.where(F.col("line_no") > 1).withColumn("_cells", F.split("line", pattern, -1))
    data = join_small(data, headers, on=["file_name"], how="left", max_rows=max_broadcast_rows)
    valid = F.col("_header").isNotNull() & (F.size("_cells") == F.size("_header"))
    rejected = (data.where(~valid)
                .select("file_name", "line_no", "line",
                        F.when(F.col("_header").isNull(), "no_header").otherwise("cell_count").alias("reason")))
    ok = data.where(valid)
    key_idx = F.array_position("_header", key_col)
    time_idx = F.array_position("_header", time_col)
    ok = ok.withColumns({
        "device_id": F.when(key_idx > 0, F.element_at("_cells", key_idx.cast("int"))),
        "ts": parse_utc_timestamp(F.when(time_idx > 0, F.element_at("_cells", time_idx.cast("int"))),
                                  CSV_TS_PATTERN),
    })
    cells = ok.select("file_name", "line_no", "device_id", "ts",
                      F.inline(F.arrays_zip(F.col("_header").alias("sensor"), F.col("_cells").alias("cell"))))
    out = cells.where(~F.col("sensor").isin(key_col, time_col) & (F.col("cell") != ""))
    readings = out.select("file_name", "line_no", "sensor", "device_id", "ts",
                          to_double(F.col("cell")).alias("value"), F.col("cell").alias("value_text"))
    return readings, rejected


def from_wide(df: DataFrame, key_col: str | None = None, ts_col: str | None = "auto") -> DataFrame:
    """A wide frame (one column per sensor) -> readings, one per non-empty cell.

    The first column is the key when ``key_col`` is not given. ``ts_col`` names
    the time column, or 'auto' to stamp the current time. Sensor names stay
    data, so any column name survives.
    """
    key = key_col or df.columns[0]
    fixed = [key] + ([ts_col] if ts_col and ts_col != "auto" and ts_col in df.columns else [])
    sensors = [c for c in df.columns if c not in fixed]
    # names are quoted, so names with '.', spaces or backticks survive
    def col(c):
        return F.col("`" + c.replace("`", "``") + "`")
    cells = F.array(*[F.struct(F.lit(c).alias("sensor"), col(c).cast("string").alias("value_text"))
                      for c in sensors])
    use_now = not ts_col or ts_col == "auto" or ts_col not in df.columns
    if use_now:
        ts = F.current_timestamp()
    elif dict(df.dtypes)[ts_col] == "string":
        from millstream.functions.time import parse_utc_timestamp
        ts = parse_utc_timestamp(col(ts_col), CSV_TS_PATTERN)
    else:
        ts = col(ts_col)
    long = df.select(col(key).cast("string").alias("device_id"), ts.alias("ts"), F.inline(cells))
    return long.where(F.col("value_text").isNotNull() & (F.col("value_text") != "")).select(
        "device_id", "sensor", "ts", to_double(F.col("value_text")).alias("value"), "value_text")


def read_wide_csv(spark, path: str, sep: str = ";", key_col: str | None = None,
                  ts_col: str | None = "auto", usecols: list[str] | None = None) -> DataFrame:
    """Read wide CSV export files with a header and turn them into readings."""
    df = spark.read.option("header", True).option("sep", sep).csv(path)
    if usecols:
        df = df.select(*usecols)
    return from_wide(df, key_col, ts_col)
