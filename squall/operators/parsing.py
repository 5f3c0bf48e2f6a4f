"""Decode message payloads into typed records.

Payloads are UTF-8 JSON objects.  A payload is *readable* when it is present,
non-empty, valid UTF-8, well-formed JSON (NaN and Infinity count as numbers)
and an object.  Keys that are not declared are ignored, and a value of the
wrong JSON type (a quoted number for a double, say) reads as null while the
other fields survive.  Unreadable payloads give all-null fields plus a flag,
so the loss can be counted instead of silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall import schemas
from squall.functions.columns import event_time_from_text, pseudonym
from squall.operators.fence import fence

# White space JSON allows around values: space, tab, line feed, carriage return.
_JSON_SPACE = " \t\n\r"

READING_KEYS = ("sensor_id", "timestamp", "location", "temperature", "humidity", "wind_speed", "alert")
ALERT_KEYS = ("sensor_id_hash", "timestamp", "location", "temperature", "humidity", "wind_speed", "alert")
ENRICHED_KEYS = ALERT_KEYS + ("predicted_event", "risk_level", "confidence")


def payload_text(value: Column) -> Column:
    """The payload as a string column (binary Kafka values are cast)."""
    return value.cast("string")


def _sub_schema(schema: T.StructType, keys) -> T.StructType:
    wanted = set(keys) if keys is not None else None
    return T.StructType([f for f in schema.fields if wanted is None or f.name in wanted])


def parse_document(
    df: DataFrame, schema: T.StructType, value: str = "value", keys=None
) -> DataFrame:
    """Add one column per declared key (null when unreadable) and `is_corrupt`.

    See `_decode`; the decoded columns are fenced, so filters on them do not
    repeat the decoding.
    """
    decoded = _decode(df, schema, value, keys)
    added = [c for c in decoded.columns if c not in df.columns or c in _sub_schema(schema, keys).fieldNames()]
    return fence(decoded, added)


def _decode(
    df: DataFrame, schema: T.StructType, value: str = "value", keys=None
) -> DataFrame:
    """Add one column per declared key (null when unreadable) and `is_corrupt`.

    Only `keys` (default: all of `schema`) are decoded, so long texts a query
    does not need are never materialized.  A value of the wrong JSON type -
    a number where a string belongs, a quoted number where a double belongs -
    reads as null while the other keys survive.  The parse runs once per row: it
    sits behind a generator, which keeps the optimizer from copying it into
    filters on the parsed fields.

    The payload is read as the first of two elements of a JSON array.  Only a
    single well-formed object leaves exactly two, the first not null; text
    after the object, which the JSON reader would ignore, does not.
    """
    fields = _sub_schema(schema, keys)
    raw = F.col(value)
    text = payload_text(raw) if dict(df.dtypes)[value] == "binary" else raw
    options = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
    # Spark's reader turns any JSON token into text for a string field, so
    # string keys are read as VARIANT and kept only when the value really is
    # a JSON string.
    is_string = {f.name for f in fields.fields if isinstance(f.dataType, T.StringType)}
    read_as = [T.StructField(f.name, T.VariantType()) if f.name in is_string else f for f in fields.fields]
    pair = F.from_json(F.concat(F.lit("["), F.col("_text"), F.lit(",{}]")), T.ArrayType(T.StructType(read_as)), options)
    staged = df.withColumn("_text", text).select("*", F.inline(F.array(F.struct(pair.alias("_pair")))))
    readable = (
        F.is_valid_utf8(F.col("_text"))
        & F.endswith(F.rtrim(F.col("_text"), F.lit(_JSON_SPACE)), F.lit("}"))
        & (F.size("_pair") == 2)
        & F.col("_pair")[0].isNotNull()
    )
    flagged = staged.withColumn("_readable", F.coalesce(readable, F.lit(False)))

    def number(v: Column, *keys: str) -> Column:
        # The reader also takes NaN and Infinity in quotes, where they are text.  A payload that gives one of them, which is
        # rare, is read again to learn the kind of value that the key itself has.
        kinds = T.StructType([T.StructField(keys[-1], T.VariantType())])
        for key in keys[-2::-1]:
            kinds = T.StructType([T.StructField(key, kinds)])
        kind = F.from_json("_text", kinds, options)
        for key in keys:
            kind = kind[key]
        return F.when((F.isnan(v) | (F.abs(v) == float("inf"))) & (F.schema_of_variant(kind) == "STRING"), F.lit(None)).otherwise(v)

    def value_of(field: T.StructField) -> Column:
        v = F.col("_pair")[0][field.name]
        if field.name in is_string:
            return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))
        if isinstance(field.dataType, T.StructType):
            inner = F.struct(*[number(v[f.name], field.name, f.name).alias(f.name) for f in field.dataType.fields])
            return F.when(v.isNotNull(), inner)
        return number(v, field.name) if isinstance(field.dataType, T.DoubleType) else v

    cleaned = [F.when(F.col("_readable"), value_of(f)).alias(f.name) for f in fields.fields]
    base = [c for c in df.columns if c not in fields.fieldNames()]
    return flagged.select(*base, *cleaned, (~F.col("_readable")).alias("is_corrupt"))


def _flat(parsed: DataFrame, keys, time_from: str | None = "timestamp") -> list:
    """Output columns of a parsed document: location flattened, event_time added."""
    cols = []
    for k in keys:
        if k == "location":
            cols += [F.col("location.lat").alias("lat"), F.col("location.lon").alias("lon")]
        else:
            cols.append(F.col(k))
        if k == "timestamp" and time_from:
            cols.append(event_time_from_text(F.col("timestamp")).alias("event_time"))
    return cols


def _parse(messages: DataFrame, schema: T.StructType, all_keys, keys, value: str) -> DataFrame:
    chosen = [k for k in all_keys if keys is None or k in keys]
    keep = [c for c in messages.columns if c != value]
    decoded = _decode(messages, schema, value, chosen)
    flat = decoded.select(*keep, *_flat(decoded, chosen), "is_corrupt")
    return fence(flat, [c for c in flat.columns if c not in keep])


def parse_readings(messages: DataFrame, value: str = "value", keys=None) -> DataFrame:
    """Raw reading messages -> typed readings with event time and corruption flag.

    Keeps every message, one row each, with the message's own columns first,
    then the decoded keys (all by default: sensor_id, timestamp, event_time,
    lat, lon, temperature, humidity, wind_speed, alert) and is_corrupt.
    """
    return _parse(messages, schemas.READING, READING_KEYS, keys, value)


def parse_alerts(messages: DataFrame, value: str = "value", keys=None) -> DataFrame:
    """Alert messages -> alert records with event time parsed from `timestamp`.

    A payload's own `event_time` key is ignored: it is recomputed from the
    timestamp text so that every stage agrees on one parsing rule.
    """
    return _parse(messages, schemas.ALERT, ALERT_KEYS, keys, value)


def parse_enriched(messages: DataFrame, value: str = "value", keys=None) -> DataFrame:
    """Classifier output messages -> flat prediction fields (plus message columns).

    Values are stored as sent: labels and levels are not checked here.
    """
    return _parse(messages, schemas.ENRICHED, ENRICHED_KEYS, keys, value)


def with_event_time(df: DataFrame, text: str = "timestamp") -> DataFrame:
    """Add `event_time` parsed from ISO-8601 UTC text; bad text gives null."""
    return df.withColumn("event_time", event_time_from_text(F.col(text)))


def filter_alerts(df: DataFrame) -> DataFrame:
    """Keep records that carry an alert text; an empty text still counts."""
    return df.where(F.col("alert").isNotNull())


def pseudonymize(df: DataFrame, rounds: int = 1, column: str = "sensor_id") -> DataFrame:
    """Replace the raw sensor id by `sensor_id_hash` (SHA-256 hex); null stays null."""
    return df.withColumn("sensor_id_hash", pseudonym(F.col(column), rounds)).drop(column)


def flatten_location(df: DataFrame) -> DataFrame:
    """Replace a `location` struct with trailing `lat` and `lon` columns."""
    return df.select("*", "location.*").drop("location")


def to_predictions(df: DataFrame) -> DataFrame:
    """Select the eleven stored prediction columns in table order."""
    return df.select(*schemas.PREDICTION_COLUMNS)
