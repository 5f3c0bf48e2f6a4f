"""Streams that feed each other, run as one application.

Every stage reads what the one before it writes and keeps a checkpoint of
its own, so a restart resumes each where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from squall.operators.inference import ModelLoader
from squall.sources import topics
from squall.streaming import jobs

# Starts one stage with the given trigger.
Stage = Callable[[dict | None], StreamingQuery]


def run_chain(stages: Sequence[Stage], trigger: dict | None = None, drain: bool = False) -> None:
    """Run all stages at the same time; they start in order, so a topic exists before it is read.

    With `drain` the first stage takes what is there and ends.  Otherwise all
    run until one of them is stopped.  Each stage after that one then ends as
    soon as it has committed everything that the one before it left.  If a
    stage fails, the others are stopped at once and its error is raised; the
    next run resumes from the checkpoints.
    """
    queries: list[StreamingQuery] = []
    try:
        for stage in stages:
            queries.append(stage({"availableNow": True} if drain and not queries else trigger or ({"processingTime": "0 seconds"} if drain else None)))
        while all(query.isActive for query in queries):
            queries[0].awaitTermination(1)
        ended = next(place for place, query in enumerate(queries) if not query.isActive)
        for query in queries[:ended]:
            query.stop()
        for query in queries[ended:]:
            if query.exception() is not None:
                raise query.exception()
            if query.isActive:
                query.processAllAvailable()
                query.stop()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def classify_through_topics(
    spark: SparkSession,
    read_readings: Callable[[], DataFrame],
    load_model: ModelLoader,
    alerts: str,
    enriched: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    drain: bool = False,
    kafka: str | None = None,
    batch_size: int = 32,
    by_day: bool = False,
) -> None:
    """Raw readings -> alert topic -> the user's model -> enriched topic -> stored predictions.

    `read_readings` opens the stream of reading messages.  The two topics in
    between are folders of JSON lines, or Kafka topics of the `kafka` servers.
    A last group of fewer than `batch_size` alerts is classified like any other.
    """
    def read(topic: str) -> DataFrame:
        return topics.read_kafka_topic(spark, kafka, topic, "earliest") if kafka else topics.read_text_topic(spark, topic)

    run_chain([
        lambda when: jobs.start_route_alerts(read_readings(), alerts, f"{checkpoint}/route_alerts", when, kafka),
        lambda when: jobs.start_model_enrich(read(alerts), load_model, enriched, f"{checkpoint}/enrich_alerts", when, batch_size, kafka),
        lambda when: jobs.start_store_enriched(read(enriched), table, f"{checkpoint}/store_enriched", when, files=None, by_day=by_day),
    ], trigger, drain)
