"""Batched model inference on the executors (the one Python path of the library).

A *model loader* is a picklable callable returning a model; a *model* is a
callable `model(texts, labels) -> array (len(texts), len(labels))` of
entailment logits.  `model_logits` wraps it in an iterator pandas UDF: the
model is loaded once per Python worker process (workers are reused across
tasks) and fed texts in groups of `batch_size`, the short last group
included, so rows and results stay aligned.  Each distinct text is scored
once per batch, and a bounded per-process cache skips texts seen before.  Softmax, best label, risk and
rounding are the same column expressions the lexicon scorer uses.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections import OrderedDict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.functions.columns import risk_level, round_confidence
from squall.operators.classify import LexiconScorer, best_label, explode_requests

Model = Callable[[list[str], Sequence[str]], np.ndarray]
ModelLoader = Callable[[], Model]

_LOADED: dict[str, Model] = {}
_LOADER_KEYS: dict[int, tuple[ModelLoader, str]] = {}
_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of a local session.

    The UDF refers to the library's own functions, so its workers must be able
    to import it.  On a cluster, ship the package with spark-submit
    --py-files (or install it on the executors); in local mode a zip of it is
    added once per application with `addPyFile`.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    import squall

    root = os.path.dirname(os.path.abspath(squall.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="squall-lib-"), "squall.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def _loader_key(loader: ModelLoader) -> str:
    """A name for the loader that every task of every query using it sees; made once where the query is built."""
    key = getattr(loader, "cache_key", None)
    if key is None:
        kept = _LOADER_KEYS.setdefault(id(loader), (loader, uuid.uuid4().hex))  # holds the loader, so its id is not reused
        key = kept[1]
    return str(key)


def _model(key: str, loader: ModelLoader) -> Model:
    """The loader's model, loaded at most once in this Python process."""
    if key not in _LOADED:
        _LOADED[key] = loader()
    return _LOADED[key]


# Texts remembered per worker process; alert texts repeat a great deal.
CACHE_SIZE = 100_000


class ScoreCache:
    """A bounded least-recently-used map from (text, labels) to logits."""

    def __init__(self, size: int = CACHE_SIZE):
        self.size = size
        self.items: OrderedDict = OrderedDict()

    def get(self, key):
        if key in self.items:
            self.items.move_to_end(key)
            return self.items[key]
        return None

    def put(self, key, value) -> None:
        self.items[key] = value
        self.items.move_to_end(key)
        while len(self.items) > self.size:
            self.items.popitem(last=False)


_CACHES: dict[str, ScoreCache] = {}


def _cache(key: str) -> ScoreCache:
    """This process's scores of one loader's model, kept from task to task."""
    return _CACHES.setdefault(key, ScoreCache())


def score_in_groups(model: Model, texts: pd.Series, labels: Sequence[str], batch_size: int,
                    max_chars: int | None, cache: ScoreCache | None = None) -> pd.Series:
    """Logit lists for a series of texts; null -> null.

    Each distinct text not already in `cache` is sent to the model once, in
    groups of `batch_size` (the last group may be shorter); results are
    spread back to every row holding that text, in row order.
    """
    labels = list(labels)
    label_key = tuple(labels)
    cache = cache if cache is not None else ScoreCache(0)
    known: dict[str, list[float]] = {}
    pending: dict[str, None] = {}
    for t in texts:
        if t is None or t in known or t in pending:
            continue
        hit = cache.get((t, label_key))
        if hit is not None:
            known[t] = hit
        else:
            pending[t] = None
    todo = list(pending)
    for start in range(0, len(todo), batch_size):
        group = todo[start:start + batch_size]
        batch = group if max_chars is None else [t[:max_chars] for t in group]
        logits = np.asarray(model(batch, labels), dtype="float64")
        for row, t in enumerate(group):
            known[t] = logits[row].tolist()
            cache.put((t, label_key), known[t])
    return pd.Series([None if t is None else known[t] for t in texts], index=texts.index, dtype=object)


def model_logits(
    text: Column,
    load_model: ModelLoader,
    labels: Sequence[str],
    batch_size: int = 32,
    max_chars: int | None = None,
) -> Column:
    """array<double> of one logit per label for each text, computed by the model."""
    labels = list(labels)
    key = _loader_key(load_model)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def logits_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _model(key, load_model)
        for texts in batches:
            yield score_in_groups(model, texts, labels, batch_size, max_chars, _cache(key))

    return logits_udf(text)


def enrich_with_model(
    df: DataFrame,
    load_model: ModelLoader,
    labels: Sequence[str],
    text: str = "alert",
    batch_size: int = 32,
    max_chars: int | None = None,
) -> DataFrame:
    """Add predicted_event, risk_level and confidence from a model's logits.

    A null text gets null results.  The softmax runs across the labels, so the
    winning score is at least 1 / len(labels).
    """
    ship_library(df.sparkSession)
    staged = df.withColumn("_logits", model_logits(F.col(text), load_model, labels, batch_size, max_chars))
    logits = [F.col("_logits")[i] for i in range(len(labels))]
    top = F.array_max(F.col("_logits"))
    total = F.aggregate(F.col("_logits"), F.lit(0.0), lambda acc, x: acc + F.exp(x - top))
    event = best_label(list(labels), logits)
    present = F.col("_logits").isNotNull()
    return (
        staged.withColumn("predicted_event", F.when(present, event))
        .withColumn("confidence", F.when(present, round_confidence(F.lit(1.0) / total)))
        .withColumn("risk_level", F.when(present, risk_level(F.col("predicted_event"))))
        .drop("_logits")
    )


def analyze_batch_with_model(
    requests: DataFrame, load_model: ModelLoader, labels: Sequence[str], batch_size: int = 32,
    max_chars: int | None = None,
) -> DataFrame:
    """Model-backed batch classification: one row per (request_id, pos)."""
    rows = enrich_with_model(explode_requests(requests), load_model, labels, "alert", batch_size, max_chars)
    return rows.select(
        "request_id", F.col("pos").cast("int").alias("pos"), "alert", "predicted_event", "risk_level", "confidence"
    )


class LexiconModel:
    """The label-cue lexicon behind the model interface.

    Lets the batched-inference path run (and be checked against the column
    scorer) where no pretrained model is installed.  It is not a zero-shot
    model.
    """

    def __init__(self, scorer: LexiconScorer):
        self.table = [(lab.name, lab.prior, lab.cues) for lab in scorer.labels]

    def __call__(self, texts: list[str], labels: Sequence[str]) -> np.ndarray:
        by_name = {name: (prior, cues) for name, prior, cues in self.table}
        out = np.zeros((len(texts), len(labels)))
        for i, text in enumerate(texts):
            lowered = text.lower()
            for j, label in enumerate(labels):
                prior, cues = by_name.get(label, (0.0, ()))
                out[i, j] = prior + sum(w for cue, w in cues if cue in lowered)
        return out


class LexiconModelLoader:
    """Picklable loader of a `LexiconModel`."""

    def __init__(self, scorer: LexiconScorer):
        self.scorer = scorer
        self.cache_key = ("lexicon", tuple((lab.name, lab.prior, lab.cues) for lab in scorer.labels))

    def __call__(self) -> Model:
        return LexiconModel(self.scorer)
