"""Straightforward single-machine versions of the jobs, used as test oracles on small tables."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

import pandas as pd

TS_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
NUM_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def parse_ts(s):
    if not isinstance(s, str) or not TS_RE.match(s):
        return None
    s2 = s.replace(" ", "T")
    base, _, frac = s2.partition(".")
    try:
        dt = datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    us = int((frac + "000000")[:6]) if frac else 0
    return dt.replace(microsecond=us, tzinfo=timezone.utc)


def value_of(tok):
    if tok is None or isinstance(tok, bool):
        return None
    if isinstance(tok, (int, float)):
        return None if isinstance(tok, float) and math.isnan(tok) else float(tok)
    if isinstance(tok, str) and NUM_RE.match(tok):
        v = float(tok)
        return None if math.isnan(v) else v
    return None


def text_of(tok):
    if tok is None:
        return None
    if isinstance(tok, str):
        return tok
    return json.dumps(tok, separators=(",", ":"))


def classify(value):
    if value is None:
        return "null_value", None
    if value == "":
        return "empty", None
    try:
        msg = json.loads(value)
    except ValueError:
        return "bad_json", None
    if not isinstance(msg, dict):
        return "bad_shape", None
    data = msg.get("data")
    if not isinstance(data, dict):
        return "bad_shape", None
    for arr in data.values():
        if not isinstance(arr, list) or any(not isinstance(e, dict) for e in arr):
            return "bad_shape", None
    for arr in data.values():
        for e in arr:
            if parse_ts(e.get("timestamp")) is None:
                return "bad_timestamp", None
    return "ok", msg


def envelope_readings(msgs: pd.DataFrame) -> pd.DataFrame:
    recs = msgs.drop_duplicates(["topic", "kafka_partition", "msg_offset"])
    rows = []
    for r in recs.itertuples(index=False):
        reason, msg = classify(r.value)
        if reason != "ok":
            continue
        meta = msg.get("metadata")
        dev = meta.get("deviceID") if isinstance(meta, dict) else None
        if not (isinstance(dev, str) and dev != ""):
            key = r.msg_key
            if isinstance(key, str):
                dev = key[1:-1] if len(key) >= 2 and key.startswith('"') and key.endswith('"') else key
            else:
                dev = ""
        for sensor, arr in msg["data"].items():
            for pos, e in enumerate(arr):
                tok = e.get("value")
                rows.append({"topic": r.topic, "kafka_partition": int(r.kafka_partition),
                             "seq": int(r.msg_offset), "sensor": sensor, "pos": pos, "device_id": dev,
                             "ts": parse_ts(e["timestamp"]), "value": value_of(tok),
                             "value_text": text_of(tok), "kafka_ts": r.kafka_ts,
                             "metadata": json.dumps(meta) if meta is not None else None})
    return pd.DataFrame(rows)


def message_stats(msgs: pd.DataFrame) -> dict:
    out = {}
    copies = msgs.groupby(["topic", "kafka_partition", "msg_offset"]).size()
    recs = msgs.drop_duplicates(["topic", "kafka_partition", "msg_offset"])
    for r in recs.itertuples(index=False):
        reason, msg = classify(r.value)
        n = sum(len(a) for a in msg["data"].values()) if reason == "ok" else 0
        key = (r.topic, reason)
        rec, cop, rd = out.get(key, (0, 0, 0))
        out[key] = (rec + 1, cop + int(copies[(r.topic, r.kafka_partition, r.msg_offset)]), rd + n)
    return out


def mqtt_convert(msgs: pd.DataFrame, catalog: pd.DataFrame):
    """Returns (readings by msg_id, reject counts by (topic, reason))."""
    first_pos = catalog.groupby("topic")["mapping_pos"].min().to_dict()
    readings, rejects = {}, {}
    for r in msgs.itertuples(index=False):
        text = bytes(r.payload).decode("utf-8", errors="ignore")
        try:
            msg = json.loads(text)
        except ValueError:
            msg = None
        reason = None
        body = msg.get("body") if isinstance(msg, dict) else None
        if msg is None:
            reason = "not_json"
        elif r.topic not in first_pos:
            reason = "no_mapping"
        else:
            rows = catalog[(catalog.topic == r.topic) & (catalog.mapping_pos == first_pos[r.topic])]
            if rows.iloc[0].converter != "linemetrics":
                reason = "other_converter"
            elif not isinstance(body, dict) or body.get("dataProviderId") is None or body.get("id") is None \
                    or body.get("timestamp") is None:
                reason = "bad_shape"
            else:
                hit = rows[(rows.provider_id == str(body["dataProviderId"])) & (rows.stream_id == str(body["id"]))]
                if hit.empty:
                    reason = "unknown_stream"
                else:
                    row = hit.sort_values("stream_title").iloc[0]
                    val = (body.get("value") or {}).get("val") if isinstance(body.get("value"), dict) else None
                    ms = int(body["timestamp"])
                    readings[int(r.msg_id)] = (row.provider_title, row.stream_title, row.location, row.measurement,
                                               datetime.fromtimestamp(ms // 1000, tz=timezone.utc),
                                               value_of(val), text_of(val))
        if reason:
            rejects[(r.topic, reason)] = rejects.get((r.topic, reason), 0) + 1
    return readings, rejects


def wide_csv(lines: pd.DataFrame) -> dict:
    lines = lines.drop_duplicates(["file_name", "line_no"])
    headers = {r.file_name: r.line.split(";") for r in lines[lines.line_no == 1].itertuples(index=False)}
    out = {}
    for r in lines[lines.line_no > 1].itertuples(index=False):
        h = headers.get(r.file_name)
        cells = r.line.split(";")
        if h is None or len(cells) != len(h):
            continue
        dev = cells[h.index("ID")] if "ID" in h else None
        tcell = cells[h.index("Time")] if "Time" in h else None
        ts = parse_ts(tcell) if tcell and " " in tcell else None
        for name, cell in zip(h, cells):
            if name in ("ID", "Time") or cell == "":
                continue
            out[(r.file_name, int(r.line_no), name)] = (dev, ts, value_of(cell), cell)
    return out


def select_nodes(tree: pd.DataFrame, node_type, to_ignore) -> set:
    children = {}
    for r in tree.itertuples(index=False):
        children.setdefault(r.parent_id, []).append(r)
    root = tree[tree.node_id == "i=84"].iloc[0]
    chosen, stack = set(), [root]
    folders = {"Views", "Types", "AccessLevels", *to_ignore}
    objects = {"Server", *to_ignore}
    while stack:
        n = stack.pop()
        for c in children.get(n.node_id, []):
            if c.node_class == "Variable":
                if (c.type_definition in node_type and c.data_type_id is not None and 1 <= c.data_type_id <= 11
                        and c.access == c.access and c.user_access == c.user_access
                        and int(c.access) & 1 and int(c.user_access) & 1):
                    chosen.add(c.node_id)
            if (c.type_definition == "FolderType" and c.name not in folders) or \
                    (c.type_definition == "BaseObjectType" and c.name not in objects):
                stack.append(c)
    return chosen


LIMITS = {"1": (41, 41, 201), "2": (61, 61, 301), "3": (201, 401, 361)}
PART_KEYS = {"id", "machine_id", "vibration_level_1", "vibration_level_2", "vibration_level_3",
             "quality_class", "timestamp"}


def grade_parts(facts: pd.DataFrame) -> dict:
    out = {}
    for r in facts[facts.topic.str.startswith("quality.parts.raw.")].itertuples(index=False):
        try:
            b = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(b, dict) or set(b) != PART_KEYS or not isinstance(b["machine_id"], str):
            continue
        lv = [b[f"vibration_level_{i}"] for i in (1, 2, 3)]
        if any(isinstance(v, bool) or not isinstance(v, int) for v in lv):
            continue
        if b["quality_class"] is not None and not isinstance(b["quality_class"], str):
            continue
        cls = b["quality_class"]
        lim = LIMITS.get(b["machine_id"])
        if lim:
            n_in = sum(1 for v, L in zip(lv, lim) if -L < v < L)
            n_out = sum(1 for v, L in zip(lv, lim) if v > L or v < -L)
            cls = {(3, 0): "A", (2, 1): "B", (1, 2): "C"}.get((n_in, n_out), cls)
        out[int(r.msg_id)] = (b["machine_id"], *lv, cls)
    return out


def _us(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def _order(r):
    return (_us(r["ts"]), r["topic"], r["kafka_partition"], r["seq"], r["pos"])


def time_windows(readings: pd.DataFrame, config: dict, default) -> dict:
    """config: sensor -> (method, window seconds). Closed windows only."""
    out = {}
    num = readings[readings["value"].notna()]
    for (dev, sensor), g in num.groupby(["device_id", "sensor"]):
        method, wsec = config.get(sensor, default)
        w = int(wsec * 1_000_000)
        rows = sorted(g.to_dict("records"), key=_order)
        t0 = _us(rows[0]["ts"])
        tmax = max(_us(r["ts"]) for r in rows)
        wins = {}
        for r in rows:
            k = (_us(r["ts"]) - t0) // w
            wins.setdefault(k, []).append(r)
        for k, rs in wins.items():
            if tmax < t0 + (k + 1) * w:
                continue
            vals = [r["value"] for r in rs]
            if method == "mean":
                v = sum(vals) / len(vals)
            elif method == "median":
                s = sorted(vals)
                n = len(s)
                v = s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2
            else:
                v = max(rs, key=_order)["value"]
            out[(dev, sensor, t0 + k * w)] = (method, v, len(rs))
    return out


def count_windows(readings: pd.DataFrame, config: dict, default) -> dict:
    out = {}
    num = readings[readings["value"].notna()]
    for (dev, sensor), g in num.groupby(["device_id", "sensor"]):
        method, n = config.get(sensor, default)
        rows = sorted(g.to_dict("records"), key=_order)
        for b in range(len(rows) // n):
            blk = rows[b * n:(b + 1) * n]
            vals = [r["value"] for r in blk]
            if method == "mean":
                v = sum(vals) / n
            elif method == "median":
                s = sorted(vals)
                v = s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2
            else:
                v = blk[-1]["value"]
            out[(dev, sensor, b)] = (_us(blk[-1]["ts"]), method, v)
    return out


def billing(readings: pd.DataFrame, window_s: int, price=0.145, fix=0.5, risk=200.0, minimum=200.0) -> dict:
    sensors = ["voltage_l1", "current_l1", "voltage_l2", "current_l2", "piece_counter"]
    req = sensors[:4]
    w = window_s * 1_000_000
    out = {}
    data = readings[readings["sensor"].isin(sensors) & readings["value"].notna()]
    for dev, g in data.groupby("device_id"):
        by_ts = {}
        for r in sorted(g.to_dict("records"), key=lambda r: (_us(r["ts"]), r["topic"], r["kafka_partition"],
                                                             r["seq"], r["pos"])):
            by_ts.setdefault(_us(r["ts"]), {})[r["sensor"]] = r["value"]
        cur, rows = {}, []
        for ts in sorted(by_ts):
            cur.update(by_ts[ts])
            if all(cur.get(s) is not None for s in req):
                rows.append((ts, dict(cur)))
        if not rows:
            continue
        t0, tmax = rows[0][0], rows[-1][0]
        K = max(1, -(-(tmax - t0) // w)) - 1
        sums = {}
        prev = None
        for ts, v in rows:
            dt = 0.0 if prev is None else (ts - prev[0]) / 1e6
            e = (v["voltage_l1"] * v["current_l1"] + v["voltage_l2"] * v["current_l2"]) * dt / 3600000.0
            c, pc = v.get("piece_counter"), (prev[1].get("piece_counter") if prev else None)
            piece = 1 if (c is not None and pc is not None and c < pc) else 0
            k = max(1, -(-(ts - t0) // w))
            s = sums.setdefault(k, [0.0, 0.0, 0])
            s[0] += e
            s[1] += dt
            s[2] += piece
            prev = (ts, v)
        C = Q = S = 0.0
        for k in range(1, K + 1):
            E, dts, pcs = sums.get(k, [0.0, 0.0, 0])
            C += E
            Q += pcs
            S += dts
            F = fix * S
            P = price * C
            R = risk * (1 - Q / minimum) if Q < minimum else 0.0
            T = P + R + F
            q1 = max(Q, 1.0)
            for name, val in zip(["Current Consumption", "Accumulated Consumption", "Quantity", "Consumption Price",
                                  "Fix costs", "Risk costs", "Total Price", "Consumption/Quantity", "Fix/Quantity",
                                  "Risk/Quantity", "Price/Unit"],
                                 [E, C, Q, P, F, R, T, P / q1, F / q1, R / q1, T / q1]):
                out[(dev, t0 + k * w, name)] = val
    return out


def sample_at_ticks(samples: pd.DataFrame, step_s: int) -> dict:
    step = step_s * 1_000_000
    out = {}
    valid = samples[samples["value"].apply(lambda v: v is not None and len(v) > 0)]
    for node, g in valid.groupby("node_id"):
        rows = sorted(((_us(r.source_ts), int(r.sample_id), r) for r in g.itertuples(index=False)),
                      key=lambda x: (x[0], x[1]))
        first, last = rows[0][0], rows[-1][0]
        t = first + (-first) % step
        i = 0
        while t <= last:
            while i + 1 < len(rows) and rows[i + 1][0] <= t:
                i += 1
            out[(node, t)] = rows[i][0]
            t += step
    return out


FOREIGN = {
    "weather-gw": dict(value=["station", "reading", "val"], time=["station", "time"], name=(["station", "field"], "temp_out"),
                       field="temp_out", data=None, meta="metadata"),
    "line-scada": dict(value=["v"], time=["t"], name=None, field="line_value", data=["device", "series"], meta="metadata"),
    "lab-bench": dict(value=["val"], time=["ts"], name=(["field"], "ph"), field="ph", data=["payload"], meta="meta"),
}


def _get(obj, path):
    for step in path:
        if not isinstance(obj, dict) or step not in obj:
            return None, False
        obj = obj[step]
    return obj, True


def foreign_points(msgs: pd.DataFrame) -> dict:
    out = {}
    for r in msgs.itertuples(index=False):
        try:
            b = json.loads(r.body)
        except ValueError:
            continue
        pts = []
        if r.source == "energy-meter":
            t, ok = _get(b, ["meter", "ts"])
            for f in ("p1", "p2", "p3"):
                v, has = _get(b, ["meter", f])
                if has:
                    pts.append((f, 0, t, v))
        elif r.source in FOREIGN:
            spec = FOREIGN[r.source]
            if spec["data"]:
                lst, has = _get(b, spec["data"])
                elems = list(enumerate(lst)) if has and isinstance(lst, list) else []
            else:
                elems = [(0, b)]
            for i, e in elems:
                if spec["name"]:
                    nm, has = _get(e, spec["name"][0])
                    if not has or nm != spec["name"][1]:
                        continue
                v, has = _get(e, spec["value"])
                if not has:
                    continue
                t, _ = _get(e, spec["time"])
                if isinstance(v, list):
                    pts += [(spec["field"], j, t, x) for j, x in enumerate(v)]
                else:
                    pts.append((spec["field"], i, t, v))
        for f, i, t, v in pts:
            ts = parse_ts(t)
            if ts is None:
                continue
            out[(int(r.msg_id), f, i)] = (ts, value_of(v))
    return out


def documents(msgs: pd.DataFrame) -> dict:
    out = {}
    for r in msgs.drop_duplicates(["topic", "kafka_partition", "msg_offset"]).itertuples(index=False):
        reason, msg = classify(r.value)
        if reason != "ok":
            continue
        data = {}
        for k, arr in msg["data"].items():
            data.setdefault(k.replace(".", "-"), []).extend(arr)
        meta = msg["metadata"] if "metadata" in msg else ""
        out[(r.topic, int(r.kafka_partition), int(r.msg_offset))] = {"data": data, "metadata": meta}
    return out


def pack(readings: pd.DataFrame) -> dict:
    out = {}
    rs = readings.copy()
    rs["minute"] = rs["ts"].apply(lambda t: _us(t) // 60_000_000)
    for (dev, minute), g in rs.groupby(["device_id", "minute"]):
        rows = sorted(g.to_dict("records"), key=_order)
        data, meta = {}, {}
        for r in rows:
            ts = pd.Timestamp(r["ts"])
            data.setdefault(r["sensor"], []).append(
                {"timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S.%f"), "value": r["value_text"]})
            m = json.loads(r["metadata"]) if r["metadata"] else {}
            if isinstance(m, dict):
                for k, v in m.items():
                    meta.setdefault(k, v)
        out[(dev, minute)] = {"metadata": meta, "data": data}
    return out


ARRIVAL = ["kafka_ts", "topic", "kafka_partition", "seq", "pos"]


def stream_time_windows(readings: pd.DataFrame, config: dict, default) -> tuple[dict, dict]:
    """Emitted windows, and for each series the readings received, late and left in open windows.

    ``config`` maps a sensor to (method, microseconds). Straight from the rule: a window is emitted by the first
    reading that arrives after its first one and lies at or behind its end; what arrives for it later is late.
    """
    out, counts = {}, {}
    num = readings[readings["value"].notna()].assign(_us=readings["ts"].map(_us, na_action="ignore")).sort_values([*ARRIVAL, "_us"])
    for (dev, sen), g in num.groupby(["device_id", "sensor"], sort=False):
        method, w = config.get(sen, default)
        if method is None:
            continue
        rows = list(g.itertuples(index=False))
        times = [int(t) for t in g["_us"]]
        t0, members = times[0], {}
        for i, t in enumerate(times):
            if t >= t0:
                members.setdefault((t - t0) // w, []).append(i)
        late, still_open = sum(t < t0 for t in times), 0
        for k, own in members.items():
            end = t0 + (k + 1) * w
            closed = next((j for j in range(own[0] + 1, len(times)) if times[j] >= end), None)
            taken = [i for i in own if closed is None or i < closed]
            late += len(own) - len(taken)
            if closed is None:
                still_open += len(taken)
                continue
            vals = sorted(rows[i].value for i in taken)
            n = len(vals)
            med = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
            last = max(taken, key=lambda i: (times[i], rows[i].topic, rows[i].kafka_partition, rows[i].seq, rows[i].pos))
            out[(dev, sen, t0 + k * w)] = ({"mean": sum(vals) / n, "median": med, "last": rows[last].value}[method], n)
        counts[(dev, sen)] = (len(times), late, still_open)
    return out, counts


def accepted_billing_readings(readings: pd.DataFrame, sensors) -> pd.DataFrame:
    """Billing readings in arrival order, dropping those older than the device's latest accepted one."""
    r = readings[readings.sensor.isin(sensors) & readings.value.notna()].sort_values(ARRIVAL)
    keep, last = [], {}
    for row in r.itertuples(index=False):
        t = _us(row.ts)
        ok = row.device_id not in last or t >= last[row.device_id]
        if ok:
            last[row.device_id] = t
        keep.append(ok)
    return r[keep]
