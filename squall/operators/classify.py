"""Alert-text classification: label scores, best label, risk and confidence.

A *scorer* turns a text column into one logit per candidate label, in the
candidate order.  Everything after the logits is shared: a softmax across the
labels, the best label (ties go to the earlier label), the risk rule and the
rounded confidence.  Two scorers ship with the library:

* `LexiconScorer`, built from a table of (label, prior, cue, weight) rows.  A
  label's logit is its prior plus the weights of its distinct cues found in
  the lower-cased text.  It is made of column expressions only, so it runs
  inside whole-stage codegen and on streams.  It is a keyword lexicon, not a
  zero-shot model.
* A model loader (see `squall.operators.inference`): a pretrained model run on
  the executors through an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions.columns import risk_level, round_confidence
from squall.operators.fence import fence


@dataclass(frozen=True)
class Label:
    """A candidate label: its place in the candidate order, prior logit and weighted cues."""

    name: str
    position: int
    prior: float
    cues: tuple[tuple[str, float], ...]


class LexiconScorer:
    """Keyword lexicon scorer built from a label-cue table."""

    def __init__(self, labels: list[Label]):
        if not labels:
            raise ValueError("a lexicon needs at least one label")
        self.labels = sorted(labels, key=lambda lab: lab.position)

    @property
    def names(self) -> list[str]:
        return [lab.name for lab in self.labels]

    @classmethod
    def from_table(cls, label_cues: DataFrame) -> "LexiconScorer":
        """Build from rows (label, label_pos, prior, cue, weight).

        The lexicon becomes part of the query, so it is read whole by the
        driver; a cue listed twice for a label counts once.
        """
        rows = label_cues.select("label", "label_pos", "prior", "cue", "weight").collect()
        info: dict[str, tuple[int, float]] = {}
        cues: dict[str, dict[str, float]] = {}
        for r in rows:
            info[r["label"]] = (int(r["label_pos"]), float(r["prior"]))
            cues.setdefault(r["label"], {})
            if r["cue"] is not None and r["weight"] is not None:
                cues[r["label"]][r["cue"]] = float(r["weight"])
        labels = [
            Label(name, pos, prior, tuple(sorted(cues[name].items())))
            for name, (pos, prior) in info.items()
        ]
        return cls(labels)

    def logits(self, lowered: str) -> list[Column]:
        """One logit expression per label, in candidate order, over a lower-cased text column.

        A label's cues are one constant array, however many there are, and the
        logit adds up the weights of those found.  A null or empty text finds
        no cue and scores the priors alone.
        """
        return [_logit(F.col(lowered), lab) for lab in self.labels]


def _logit(text: Column, label: Label) -> Column:
    if not label.cues:
        return F.lit(label.prior)
    cues = json.dumps([{"cue": cue, "weight": weight} for cue, weight in label.cues])
    listed = F.from_json(F.lit(cues), "array<struct<cue:string,weight:double>>")
    return F.aggregate(listed, F.lit(label.prior), lambda total, c: total + F.when(F.contains(text, c["cue"]), c["weight"]).otherwise(0.0))


def with_logits(df: DataFrame, text: str, scorer: LexiconScorer) -> tuple[DataFrame, list[str]]:
    """Add one logit column per label (`_logit0`, ...), each computed once per row.

    The text is lower-cased once, and the logits are separate columns so the
    softmax and arg-max that read them many times do not repeat the cue
    search.
    """
    names = [f"_logit{i}" for i in range(len(scorer.labels))]
    lowered = df.withColumn("_lowered", F.lower(F.col(text)))
    staged = lowered.withColumns(dict(zip(names, scorer.logits("_lowered")))).drop("_lowered")
    return staged, names


def _greatest(cols: list[Column]) -> Column:
    return F.greatest(*cols) if len(cols) > 1 else cols[0]


def with_softmax(df: DataFrame, logit_cols: list[str]) -> tuple[DataFrame, list[Column]]:
    """Add `_top` (max logit) and `_total` (sum of shifted exponents); return score columns."""
    staged = df.withColumn("_top", _greatest([F.col(c) for c in logit_cols]))
    exps = [F.exp(F.col(c) - F.col("_top")) for c in logit_cols]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    staged = staged.withColumn("_total", total)
    return staged, [F.exp(F.col(c) - F.col("_top")) / F.col("_total") for c in logit_cols]


def best_label(names: list[str], logits: list[Column], top: Column | None = None) -> Column:
    """Name of the highest logit; ties go to the earlier label."""
    top = top if top is not None else _greatest(logits)
    choice = F.when(logits[0] == top, F.lit(names[0]))
    for name, lg in zip(names[1:], logits[1:]):
        choice = choice.when(lg == top, F.lit(name))
    return choice


def score_labels(df: DataFrame, text: str, scorer: LexiconScorer, prefix: str = "") -> DataFrame:
    """Add one softmax score column per label (named after the label, spaces as '_')."""
    staged, logit_cols = with_logits(df, text, scorer)
    staged, scores = with_softmax(staged, logit_cols)
    named = {prefix + name.replace(" ", "_"): sc for name, sc in zip(scorer.names, scores)}
    return fence(staged.withColumns(named).drop(*logit_cols, "_top", "_total"), list(named))


def enrich_alerts(df: DataFrame, scorer: LexiconScorer, text: str = "alert") -> DataFrame:
    """Add (or replace) predicted_event, risk_level and confidence for each alert.

    predicted_event is the best label (ties to the earlier label), confidence
    its softmax score rounded to 3 decimals (the winner's shifted exponent is
    exp(0) = 1, so the score is 1 / total), and risk_level the risk rule
    applied to predicted_event, so the three columns always agree.
    """
    staged, logit_cols = with_logits(df.drop("predicted_event", "risk_level", "confidence"), text, scorer)
    staged, _ = with_softmax(staged, logit_cols)
    event = best_label(scorer.names, [F.col(c) for c in logit_cols], F.col("_top"))
    out = staged.withColumns(
        {"predicted_event": event, "confidence": round_confidence(F.lit(1.0) / F.col("_total"))}
    ).withColumn("risk_level", risk_level(F.col("predicted_event")))
    return fence(out.drop(*logit_cols, "_top", "_total"), ["predicted_event", "confidence", "risk_level"])


def lexicon_event(df: DataFrame, scorer: LexiconScorer, text: str, name: str) -> DataFrame:
    """Add the lexicon's best label for a text column under `name`."""
    staged, logit_cols = with_logits(df, text, scorer)
    event = best_label(scorer.names, [F.col(c) for c in logit_cols])
    return fence(staged.withColumn(name, event).drop(*logit_cols), [name])


def explode_requests(requests: DataFrame, alerts: str = "alerts") -> DataFrame:
    """One row per element of each request's list, with its 0-based position.

    A null or empty list gives no rows; a null element is kept.
    """
    keep = [c for c in requests.columns if c != alerts]
    return requests.select(*keep, F.posexplode(F.col(alerts)).alias("pos", "alert"))


def analyze_batch(requests: DataFrame, scorer: LexiconScorer, alerts: str = "alerts") -> DataFrame:
    """Classify every text of every request: (request_id, pos, alert, event, risk, confidence)."""
    rows = enrich_alerts(explode_requests(requests, alerts), scorer)
    return rows.select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        "alert",
        "predicted_event",
        "risk_level",
        "confidence",
    )
