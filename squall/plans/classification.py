"""Classification queries: batch requests, label scores, agreement, city alerts.

These use the keyword-lexicon scorer built from the `label_cues` table; the
model-backed variants live in `squall.operators.inference`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions.columns import usable
from squall.operators import classify, geo
from squall.operators.inference import LexiconModelLoader, analyze_batch_with_model
from squall.operators.filters import filter_confidence
from squall.operators.parsing import filter_alerts, parse_readings
from squall.schemas import DEFAULT_CITY_RADIUS, LABELS
from squall.session import use_utc
from squall.sources.tables import read_table


def lexicon(spark: SparkSession, data_dir: str) -> classify.LexiconScorer:
    """The lexicon scorer of a data folder's `label_cues` table."""
    return classify.LexiconScorer.from_table(read_table(spark, data_dir, "label_cues"))


def analyze_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every text of every batch request with the lexicon scorer."""
    use_utc(spark)
    requests = read_table(spark, data_dir, "analyze_requests")
    return classify.analyze_batch(requests, lexicon(spark, data_dir))


def alert_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full softmax score distribution of every distinct stored alert text."""
    use_utc(spark)
    scorer = lexicon(spark, data_dir)
    texts = read_table(spark, data_dir, "predictions").where(F.col("alert").isNotNull()).select("alert").distinct()
    return classify.score_labels(texts, "alert", scorer)


def model_lexicon_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts between stored model labels and the lexicon's labels."""
    use_utc(spark)
    scorer = lexicon(spark, data_dir)
    rows = read_table(spark, data_dir, "predictions").where(
        F.col("alert").isNotNull() & F.col("predicted_event").isNotNull()
    )
    c = F.col("confidence")
    return (
        classify.lexicon_event(rows, scorer, "alert", "lexicon_event")
        .groupBy("predicted_event", "lexicon_event")
        .agg(F.count(F.lit(1)).alias("row_count"), F.avg(F.when(usable(c), c)).alias("mean_confidence"))
    )


def city_alert_summary(spark: SparkSession, data_dir: str, radius: float = DEFAULT_CITY_RADIUS) -> DataFrame:
    """Per city: confident alerts classified from the raw readings, HIGH and MEDIUM
    counts and mean confidence to 2 decimals.

    Raw messages -> parse -> keep alerts -> classify -> confidence >= 0.5 ->
    city boxes -> aggregate; the whole path is column expressions plus one
    broadcast join.
    """
    use_utc(spark)
    messages = read_table(spark, data_dir, "reading_messages")
    readings = filter_alerts(parse_readings(messages, keys=("location", "alert")))
    scored = classify.enrich_alerts(readings.select("alert", "lat", "lon"), lexicon(spark, data_dir))
    confident = filter_confidence(scored)
    in_city = geo.assign_city(confident, read_table(spark, data_dir, "cities"), radius)
    return in_city.groupBy("city").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high"),
        F.count_if(F.col("risk_level") == "MEDIUM").alias("medium"),
        F.round(F.avg("confidence"), 2).alias("mean_confidence"),
    )


def _model_loader(spark: SparkSession, data_dir: str, load_model):
    return load_model or LexiconModelLoader(lexicon(spark, data_dir))


def model_analyze_batch(spark: SparkSession, data_dir: str, load_model=None, batch_size: int = 32,
                        max_chars: int | None = None) -> DataFrame:
    """Classify batch requests with a model run on the executors, 32 texts per call.

    Pass `load_model` to use a pretrained multilingual zero-shot model; without
    one, the folder's label-cue lexicon stands in as the model so the batched
    path can run.
    """
    use_utc(spark)
    requests = read_table(spark, data_dir, "analyze_requests")
    return analyze_batch_with_model(requests, _model_loader(spark, data_dir, load_model), LABELS, batch_size, max_chars)


def label_confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored label and confidence tenth, how often the lexicon agrees with the label.

    If stored confidences are calibrated, agreement should rise with the
    confidence bucket.  Rows with an alert, a predicted event and a usable
    confidence in [0, 1] count (repeats each time); bucket is
    floor(confidence x 10) with 1.0 in bucket 9.  Columns: predicted_event,
    bucket, rows, agree (lexicon label equals the stored one), share.
    """
    use_utc(spark)
    c = F.col("confidence")
    rows = read_table(spark, data_dir, "predictions").where(
        F.col("alert").isNotNull() & F.col("predicted_event").isNotNull() & usable(c) & (c >= 0.0) & (c <= 1.0)
    )
    scored = classify.lexicon_event(rows, lexicon(spark, data_dir), "alert", "lexicon_event")
    bucket = F.least(F.floor(c * F.lit(10.0)), F.lit(9)).cast("int")
    return (
        scored.groupBy("predicted_event", bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lexicon_event") == F.col("predicted_event")).alias("agree"),
        )
        .withColumn("share", F.col("agree") / F.col("rows"))
    )
