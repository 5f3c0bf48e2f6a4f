"""Run the pipeline's streaming jobs as one submitted application.

    spark-submit squall/streaming/app.py readings-to-predictions \\
        --readings TOPIC --table PATH --checkpoint PATH --label-cues PATH
    spark-submit squall/streaming/app.py route-and-store \\
        --readings TOPIC --alerts TOPIC --enriched TOPIC --table PATH --checkpoint PATH
    spark-submit squall/streaming/app.py enrich \\
        --alerts TOPIC --enriched TOPIC --checkpoint PATH --label-cues PATH
    spark-submit squall/streaming/app.py classify-through-topics \\
        --readings TOPIC --alerts TOPIC --enriched TOPIC --table PATH --checkpoint PATH --model-loader MODULE:FUNCTION
    spark-submit squall/streaming/app.py silent-sensors \\
        --readings TOPIC --table PATH --checkpoint PATH [--limit '2 hours']
    spark-submit squall/streaming/app.py lost-alerts \\
        --alerts TOPIC --enriched TOPIC --table PATH --checkpoint PATH [--limit '10 minutes']
    spark-submit squall/streaming/app.py window-aggregates \\
        --readings TOPIC --table PATH --checkpoint PATH [--window '5 minutes'] [--delay '2 minutes']
    spark-submit squall/streaming/app.py dedup-readings \\
        --readings TOPIC --table PATH --checkpoint PATH [--horizon '10 minutes']

A TOPIC is a folder of Parquet message files, or a Kafka topic name when
--kafka is given (bootstrap servers).  Checkpoints live under --checkpoint,
one folder per query; rerunning with the same checkpoint resumes after the
last committed micro-batch.  With several queries the application ends as
soon as any of them stops, and the others are stopped with it - except with
--available-now, where each query drains its backlog and the application
ends when all have.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import DataFrame, SparkSession

from squall.operators.classify import LexiconScorer
from squall.operators.inference import LexiconModelLoader
from squall.session import use_utc
from squall.sources import topics
from squall.streaming import alarms, chain, jobs


def _source(spark: SparkSession, args, topic: str, fmt: str) -> DataFrame:
    if args.kafka:
        return topics.read_kafka_topic(spark, args.kafka, topic, args.starting_offsets, args.max_per_trigger)
    if fmt == "text":
        return topics.read_text_topic(spark, topic, args.max_files_per_trigger)
    return topics.read_topic(spark, topic, args.max_files_per_trigger)


def _trigger(args) -> dict | None:
    if args.available_now:
        return {"availableNow": True}
    return {"processingTime": args.trigger} if args.trigger else None


def _scorer(spark: SparkSession, path: str) -> LexiconScorer:
    return LexiconScorer.from_table(spark.read.parquet(path))


def _loader(name: str):
    """The model loader named as module:function."""
    module, _, function = name.partition(":")
    return getattr(importlib.import_module(module), function)


def run(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="squall-stream")
    parser.add_argument(
        "job", choices=["readings-to-predictions", "route-and-store", "enrich", "classify-through-topics", "silent-sensors", "lost-alerts",
                        "window-aggregates", "dedup-readings"]
    )
    parser.add_argument("--readings")
    parser.add_argument("--alerts")
    parser.add_argument("--enriched")
    parser.add_argument("--table")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--label-cues")
    parser.add_argument("--model-loader", help="module:function that loads a classification model, used instead of the lexicon")
    parser.add_argument("--kafka", help="Kafka bootstrap servers; topics are then topic names")
    # Folder topics: the producers' readings arrive as Parquet message files;
    # the alert and enriched topics written by these jobs are JSON lines.
    parser.add_argument("--readings-format", choices=["parquet", "text"], default="parquet")
    parser.add_argument("--alerts-format", choices=["parquet", "text"], default="text")
    parser.add_argument("--enriched-format", choices=["parquet", "text"], default="text")
    parser.add_argument("--starting-offsets", default="latest")
    parser.add_argument("--max-per-trigger", type=int)
    parser.add_argument("--max-files-per-trigger", type=int)
    parser.add_argument("--trigger", help="processing-time trigger, e.g. '30 seconds'")
    parser.add_argument("--available-now", action="store_true", help="drain what is there, then stop")
    parser.add_argument("--window", default="5 minutes", help="window length for window-aggregates")
    parser.add_argument("--delay", default="2 minutes", help="accepted lateness for window-aggregates")
    parser.add_argument("--horizon", default="10 minutes", help="de-duplication horizon for dedup-readings")
    parser.add_argument("--limit", help="silence after which silent-sensors raises an alarm, or time that lost-alerts gives the classifier")
    parser.add_argument("--by-day", action="store_true", help="lay the predictions table out by event date")
    parser.add_argument("--state-partitions", type=int, help="state partitions of a new stateful query")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"squall-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    use_utc(spark)
    trigger = _trigger(args)
    ckpt = args.checkpoint.rstrip("/")
    spark.streams.resetTerminated()
    queries = []
    if args.job == "classify-through-topics":
        loader = _loader(args.model_loader) if args.model_loader else LexiconModelLoader(_scorer(spark, args.label_cues))
        chain.classify_through_topics(
            spark, lambda: _source(spark, args, args.readings, args.readings_format), loader, args.alerts, args.enriched, args.table, ckpt,
            None if args.available_now else trigger, args.available_now, args.kafka, by_day=args.by_day)
    elif args.job == "silent-sensors":
        queries.append(alarms.start_silent_sensors(
            _source(spark, args, args.readings, args.readings_format), args.table, f"{ckpt}/silent_sensors", args.limit or "2 hours", trigger))
    elif args.job == "lost-alerts":
        queries.append(alarms.start_lost_alerts(
            _source(spark, args, args.alerts, args.alerts_format), _source(spark, args, args.enriched, args.enriched_format), args.table,
            f"{ckpt}/lost_alerts", args.limit or "10 minutes", trigger))
    elif args.job == "readings-to-predictions":
        queries.append(jobs.start_readings_to_predictions(
            _source(spark, args, args.readings, args.readings_format), _scorer(spark, args.label_cues), args.table,
            f"{ckpt}/readings_to_predictions", trigger or {"processingTime": "30 seconds"}, files=None,
            by_day=args.by_day,
        ))
    elif args.job == "route-and-store":
        queries.append(jobs.start_route_alerts(
            _source(spark, args, args.readings, args.readings_format), args.alerts, f"{ckpt}/route_alerts", trigger, args.kafka))
        queries.append(jobs.start_store_enriched(
            _source(spark, args, args.enriched, args.enriched_format), args.table, f"{ckpt}/store_enriched", trigger,
            by_day=args.by_day))
    elif args.job == "window-aggregates":
        queries.append(jobs.start_window_aggregates(
            _source(spark, args, args.readings, args.readings_format), args.table, f"{ckpt}/window_aggregates",
            args.window, args.delay, trigger, args.state_partitions))
    elif args.job == "dedup-readings":
        queries.append(jobs.start_deduplicated_readings(
            _source(spark, args, args.readings, args.readings_format), args.table, f"{ckpt}/dedup_readings",
            args.horizon, trigger, args.state_partitions))
    elif args.model_loader:
        queries.append(jobs.start_model_enrich(
            _source(spark, args, args.alerts, args.alerts_format), _loader(args.model_loader), args.enriched,
            f"{ckpt}/enrich_alerts", trigger, kafka=args.kafka))
    else:
        queries.append(jobs.start_enrich(
            _source(spark, args, args.alerts, args.alerts_format), _scorer(spark, args.label_cues), args.enriched,
            f"{ckpt}/enrich_alerts", trigger, args.kafka))
    try:
        if args.available_now:
            # Draining: every query stops by itself once its backlog is done.
            for q in queries:
                q.awaitTermination()
        elif queries:
            spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    failed = [q for q in queries if q.exception() is not None]
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(run(sys.argv[1:]))
