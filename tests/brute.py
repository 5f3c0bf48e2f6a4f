"""Plain-Python versions of the parsing rules, used as brute-force oracles.

They read payloads with the standard `json` module (which also accepts NaN
and Infinity) one message at a time - slow, simple and independent of Spark.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from datetime import datetime, timezone

import duckdb
import pandas as pd

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?$")


def parse_time(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    t = text.replace(" ", "T").replace("Z", "+00:00")
    if "+" not in t[10:]:
        t += "+00:00"
    head, _, tail = t.partition(".")
    if tail:
        frac, _, off = tail.partition("+")
        t = f"{head}.{(frac + '000000')[:6]}+{off}"
    try:
        return datetime.fromisoformat(t).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _str(v):
    return v if isinstance(v, str) else None


def parse_payload(raw):
    """(is_corrupt, fields dict) for one reading payload."""
    empty = dict(sensor_id=None, timestamp=None, lat=None, lon=None, temperature=None, humidity=None,
                 wind_speed=None, alert=None, sensor_id_hash=None)
    if raw is None or len(raw) == 0:
        return True, empty
    try:
        doc = json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return True, empty
    if not isinstance(doc, dict):
        return True, empty
    loc = doc.get("location")
    loc = loc if isinstance(loc, dict) else {}
    return False, dict(
        sensor_id=_str(doc.get("sensor_id")),
        sensor_id_hash=_str(doc.get("sensor_id_hash")),
        timestamp=_str(doc.get("timestamp")),
        lat=_num(loc.get("lat")),
        lon=_num(loc.get("lon")),
        temperature=_num(doc.get("temperature")),
        humidity=_num(doc.get("humidity")),
        wind_speed=_num(doc.get("wind_speed")),
        alert=_str(doc.get("alert")),
    )


def sha(text):
    return None if text is None else hashlib.sha256(text.encode("utf-8")).hexdigest()


def usable(x):
    return x is not None and not math.isnan(x)


def read_messages(data_dir: str, table: str = "reading_messages") -> pd.DataFrame:
    """A message table parsed row by row in Python."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    raw = con.execute(
        f"SELECT kafka_partition, kafka_offset, timezone('UTC', kafka_ts) AS kafka_ts, value "
        f"FROM '{data_dir}/{table}.parquet'"
    ).fetchall()
    rows = []
    for part, off, ts, value in raw:
        corrupt, f = parse_payload(value)
        f.update(kafka_partition=part, kafka_offset=off, kafka_ts=ts, value=value, is_corrupt=corrupt,
                 event_time=parse_time(f["timestamp"]))
        rows.append(f)
    return pd.DataFrame(rows)


def micros(t) -> int:
    t = pd.Timestamp(t)
    return int(t.value // 1000)


def read_table(data_dir: str, table: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(f"SELECT * FROM '{data_dir}/{table}.parquet'").df()


def cities(data_dir: str):
    return read_table(data_dir, "cities").to_dict("records")


def in_cities(lat, lon, city_rows, radius=0.6):
    if not (usable(lat) and usable(lon)):
        return []
    return [c for c in city_rows
            if c["lat"] - radius <= lat <= c["lat"] + radius and c["lon"] - radius <= lon <= c["lon"] + radius]


def lexicon(data_dir: str):
    cues = read_table(data_dir, "label_cues")
    labels = {}
    for r in cues.itertuples():
        entry = labels.setdefault(r.label, [int(r.label_pos), float(r.prior), {}])
        if isinstance(r.cue, str) and not pd.isna(r.weight):
            entry[2][r.cue] = float(r.weight)
    return sorted(((name, pos, prior, cs) for name, (pos, prior, cs) in labels.items()), key=lambda x: x[1])


def classify(text, lex):
    low = (text or "").lower()
    logits = [prior + sum(w for c, w in cs.items() if c in low) for _, _, prior, cs in lex]
    top = max(logits)
    exps = [math.exp(v - top) for v in logits]
    total = sum(exps)
    best = logits.index(top)
    event = lex[best][0]
    risk = "HIGH" if event in ("cyclone", "flood", "storm") else "MEDIUM" if event == "heatwave" else "LOW"
    return event, risk, exps[best] / total, [e / total for e in exps]
