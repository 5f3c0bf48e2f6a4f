"""Lexicon scoring, batch requests and the batched model path."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from squall.operators import classify, inference
from squall.plans import classification as C
from squall.schemas import LABELS
from tests import brute
from tests.frames import assert_same


@pytest.fixture(scope="module")
def lex(sf001):
    return brute.lexicon(sf001)


def test_alert_label_scores(spark, sf001, lex):
    p = brute.read_table(sf001, "predictions")
    texts = sorted(set(t for t in p.alert if t is not None))
    rows = []
    for t in texts:
        scores = brute.classify(t, lex)[3]
        rows.append(dict(alert=t, **{name.replace(" ", "_"): s for (name, *_), s in zip(lex, scores)}))
    got = C.alert_label_scores(spark, sf001).toPandas()
    assert_same(got, pd.DataFrame(rows), rel=1e-12)
    assert all(abs(sum(r[1:]) - 1) < 1e-12 for r in got.itertuples(index=False))


def test_analyze_batch(spark, sf001, lex):
    req = brute.read_table(sf001, "analyze_requests")
    rows = []
    for r in req.itertuples():
        if r.alerts is None or r.alerts is pd.NA:
            continue
        for pos, text in enumerate(r.alerts):
            text = None if text is pd.NA else text
            ev, risk, conf, _ = brute.classify(text, lex)
            rows.append(dict(request_id=r.request_id, pos=pos, alert=text, predicted_event=ev, risk_level=risk,
                             confidence=round(conf, 3)))
    got = C.analyze_batch(spark, sf001).toPandas()
    assert_same(got, pd.DataFrame(rows))


def test_analyze_batch_odd_requests(spark, sf001):
    scorer = C.lexicon(spark, sf001)
    # Made-up requests: null list, empty list, null and empty elements, repeats, case.
    req = spark.createDataFrame(
        [(1, None), (2, []), (3, [None, "", "Cyclone Alert", "Cyclone Alert", "CYCLONE ALERT"])],
        "request_id long, alerts array<string>",
    )
    got = classify.analyze_batch(req, scorer).orderBy("request_id", "pos").collect()
    assert [(r.request_id, r.pos) for r in got] == [(3, 0), (3, 1), (3, 2), (3, 3), (3, 4)]
    assert got[0].alert is None and got[0].predicted_event == "normal weather" and got[0].risk_level == "LOW"
    assert got[2].predicted_event == got[3].predicted_event == got[4].predicted_event == "cyclone"
    assert got[2].risk_level == "HIGH" and got[2].confidence == got[4].confidence


def test_ties_go_to_earlier_label(spark):
    labels = [classify.Label("a", 1, 0.0, (("x", 1.0),)), classify.Label("b", 2, 0.0, (("y", 1.0),)),
              classify.Label("c", 3, 0.0, ())]
    scorer = classify.LexiconScorer(labels)
    df = spark.createDataFrame([("x y",), ("y",), ("",)], "alert string")
    got = [r.predicted_event for r in classify.enrich_alerts(df, scorer).collect()]
    assert got == ["a", "b", "a"]


def test_city_alert_summary(spark, sf001, lex):
    msgs = brute.read_messages(sf001)
    cities = brute.cities(sf001)
    acc = {}
    for r in msgs.itertuples():
        if r.alert is None:
            continue
        ev, risk, conf, _ = brute.classify(r.alert, lex)
        conf = round(conf, 3)
        if conf < 0.5:
            continue
        for c in brute.in_cities(r.lat, r.lon, cities):
            a = acc.setdefault(c["city"], [0, 0, 0, 0.0])
            a[0] += 1
            a[1] += risk == "HIGH"
            a[2] += risk == "MEDIUM"
            a[3] += conf
    exp = pd.DataFrame([dict(city=k, alerts=v[0], high=v[1], medium=v[2], mean_confidence=round(v[3] / v[0], 2))
                        for k, v in acc.items()])
    assert_same(C.city_alert_summary(spark, sf001).toPandas(), exp, rel=1e-9)


def test_model_lexicon_agreement(spark, sf001, lex):
    p = brute.read_table(sf001, "predictions")
    p = p[p.alert.notna() & p.predicted_event.notna()].copy()
    p["lexicon_event"] = [brute.classify(t, lex)[0] for t in p.alert]
    p["c"] = p.confidence.where(p.confidence.notna() & ~p.confidence.isna())
    exp = p.groupby(["predicted_event", "lexicon_event"]).agg(row_count=("c", "size"), mean_confidence=("c", "mean")).reset_index()
    assert_same(C.model_lexicon_agreement(spark, sf001).toPandas(), exp)


@pytest.mark.parametrize("rows", [0, 1, 31, 32, 33, 70])
def test_model_path_agrees_with_expressions(spark, sf001, rows):
    scorer = C.lexicon(spark, sf001)
    texts = ["Heatwave warning", "चक्रवात चेतावनी", "Cyclone Alert", None, "", "calm"] * 12
    df = spark.createDataFrame([(i, texts[i % len(texts)]) for i in range(rows)], "id int, alert string").repartition(3)
    by_model = inference.enrich_with_model(df, inference.LexiconModelLoader(scorer), LABELS).orderBy("id").collect()
    by_expr = classify.enrich_alerts(df, scorer).orderBy("id").collect()
    assert len(by_model) == rows
    for m, e in zip(by_model, by_expr):
        if m.alert is None:
            assert m.predicted_event is None and m.confidence is None and m.risk_level is None
        else:
            assert (m.predicted_event, m.risk_level, m.confidence) == (e.predicted_event, e.risk_level, e.confidence)


def test_groups_of_32_with_short_last_group():
    import numpy as np

    calls = []

    def model(texts, labels):
        calls.append(len(texts))
        return np.array([[float(len(t)), 0, 0, 0, 0] for t in texts])

    series = pd.Series([f"t{i}" for i in range(70)] + [None])
    out = inference.score_in_groups(model, series, LABELS, 32, None)
    assert calls == [32, 32, 6]
    assert out.iloc[-1] is None and len(out) == 71


def test_repeated_texts_scored_once_and_aligned():
    import numpy as np

    seen = []

    def model(texts, labels):
        seen.extend(texts)
        return np.array([[float(len(t)), 0, 0, 0, 0] for t in texts])

    cache = inference.ScoreCache(10)
    series = pd.Series(["aa", "b", "aa", None, "ccc", "b"])
    out = inference.score_in_groups(model, series, LABELS, 32, None, cache)
    assert seen == ["aa", "b", "ccc"]
    assert [None if v is None else v[0] for v in out] == [2.0, 1.0, 2.0, None, 3.0, 1.0]
    again = inference.score_in_groups(model, pd.Series(["ccc", "dddd"]), LABELS, 32, None, cache)
    assert seen == ["aa", "b", "ccc", "dddd"] and again.iloc[0][0] == 3.0


def test_model_analyze_batch_laws(spark, sf001):
    got = C.model_analyze_batch(spark, sf001).toPandas()
    exp = C.analyze_batch(spark, sf001).toPandas()
    assert len(got) == len(exp)
    ok = got[got.alert.notna()]
    assert ok.predicted_event.isin(LABELS).all()
    assert ((ok.confidence >= 0.2) & (ok.confidence <= 1)).all()
    assert got[got.alert.isna()].predicted_event.isna().all()


def test_cues_with_quotes_and_backslashes(spark):
    # A made-up lexicon whose cues need escaping in SQL.
    labels = [classify.Label("a", 1, 0.5, (("it's", 2.0), ("back\\slash", 1.5), ("ಬಿಸಿ", 4.0))),
              classify.Label("b", 2, 1e-05, ())]
    df = spark.createDataFrame([("It's hot",), ("a back\\slash",), ("ಬಿಸಿ ಗಾಳಿ",), ("none",), (None,)], "alert string")
    staged, cols = classify.with_logits(df, "alert", classify.LexiconScorer(labels))
    got = [(r._logit0, r._logit1) for r in staged.collect()]
    assert got == [(2.5, 1e-05), (2.0, 1e-05), (4.5, 1e-05), (0.5, 1e-05), (0.5, 1e-05)]


def test_label_confidence_calibration(spark, sf001, lex):
    p = brute.read_table(sf001, "predictions")
    ok = p.alert.notna() & p.predicted_event.notna() & p.confidence.notna() & (p.confidence >= 0) & (p.confidence <= 1)
    p = p[ok].copy()
    p["bucket"] = [min(int(math.floor(c * 10)), 9) for c in p.confidence]
    p["agree"] = [brute.classify(t, lex)[0] == e for t, e in zip(p.alert, p.predicted_event)]
    exp = p.groupby(["predicted_event", "bucket"]).agg(rows=("agree", "size"), agree=("agree", "sum")).reset_index()
    exp["share"] = exp.agree / exp.rows
    assert_same(C.label_confidence_calibration(spark, sf001).toPandas(), exp)
