"""Headline classification: pluggable models applied to a text column at scale.

A model turns stripped, non-blank text into ``struct<label string, confidence double>``.
:func:`classify` adds the guards every backend shares: blank or null text gives
(UNKNOWN, 0.0) without calling the model, and a failing text gives (ERROR, 0.0)
for that row only.

Backends:

* :class:`HashModel` -- a deterministic test double written as a column
  expression (it stays in generated JVM code; it detects nothing).
* :class:`BatchModel` -- any Python ``predict(texts) -> [(label, confidence)]``
  loaded once per task and fed Arrow batches by an iterator pandas UDF; this is
  how transformer or ONNX weights are brought in.
* :class:`RemoteModel` -- POSTs ``{"text": ...}`` to a scoring endpoint with one
  HTTP session per partition (``mapInPandas``), parsing replies with the client's
  fallbacks; a transport can be injected.
* :class:`PipelineClassifier` -- a fitted MLlib pipeline, such as those of
  :mod:`newsflow.operators.evaluate`.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.functions import text as tx

PREDICTION = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
])
UNKNOWN = "UNKNOWN"
ERROR = "ERROR"


def prediction(label, confidence) -> Column:
    lab = F.lit(label) if isinstance(label, str) else label
    conf = F.lit(float(confidence)) if isinstance(confidence, (int, float)) else confidence
    return F.struct(lab.alias("label"), conf.cast("double").alias("confidence"))


class HashModel:
    """Deterministic test double: token MD5 weights summed into a score.

    Tokens are lower-cased ``[A-Za-z0-9]+`` matches; a token weighs the first
    byte of its MD5 minus 128; ``z`` is the sum. Label LABEL_1 when z > 0, else
    LABEL_0; confidence 1 / (1 + exp(-|z| / 256)). The text ``fail_text``
    stands for a text the model fails on.
    """

    def __init__(self, fail_text: str = "__fail__", scale: float = 256.0):
        self.fail_text = fail_text
        self.scale = scale

    def z(self, text: Column) -> Column:
        weights = F.transform(
            tx.tokens(text),
            lambda w: F.conv(F.substring(F.md5(w), 1, 2), 16, 10).cast("bigint") - F.lit(128),
        )
        return F.aggregate(weights, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    def predict(self, text: Column) -> Column:
        z = self.z(text)
        conf = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(z) / F.lit(self.scale)))
        ok = prediction(F.when(z > 0, F.lit("LABEL_1")).otherwise(F.lit("LABEL_0")), conf)
        return F.when(text == F.lit(self.fail_text), prediction(ERROR, 0.0)).otherwise(ok)

    # Plain-Python form of the same model, for batch backends and tests.
    def predict_texts(self, texts: list[str]) -> list[tuple[str, float]]:
        import hashlib
        import re

        out = []
        for t in texts:
            if t == self.fail_text:
                raise ValueError("model failure")
            z = sum(hashlib.md5(w.lower().encode()).digest()[0] - 128 for w in re.findall("[A-Za-z0-9]+", t))
            out.append(("LABEL_1" if z > 0 else "LABEL_0", 1.0 / (1.0 + math.exp(-abs(z) / self.scale))))
        return out


class BatchModel:
    """A Python batch predictor run in an iterator pandas UDF, loaded once per task.

    ``loader()`` returns ``predict(list[str]) -> list[(label, confidence)]``.
    A batch that raises is re-scored text by text so only failing texts are ERROR.
    """

    def __init__(self, loader: Callable[[], Callable[[list[str]], list[tuple[str, float]]]]):
        self.loader = loader

    def predict(self, text: Column) -> Column:
        loader = self.loader

        @F.pandas_udf(PREDICTION)
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            predict = loader()
            for texts in batches:
                yield _score_batch(predict, texts)

        return score.asNondeterministic()(text)


class PipelineClassifier:
    """A fitted MLlib pipeline that reads ``title`` and predicts 1 for fake headlines."""

    def __init__(self, pipeline):
        self.pipeline = pipeline

    def classify(self, df: DataFrame, text_col: str, label_col: str, confidence_col: str) -> DataFrame:
        """``df`` with the predicted label and its probability; blank texts are UNKNOWN."""
        from pyspark.ml.functions import vector_to_array

        # The rows travel in one struct, so their columns can't clash with those of the pipeline.
        rows = df.select(F.struct(*df.columns).alias("row"), tx.strip_ws(F.coalesce(F.col(text_col), F.lit(""))).alias("title"))
        label = F.when(F.col("prediction") == 1, F.lit("LABEL_1")).otherwise(F.lit("LABEL_0"))
        found = F.when(F.length("title") == 0, prediction(UNKNOWN, 0.0)).otherwise(
            prediction(label, F.array_max(vector_to_array("probability"))))
        return self.pipeline.transform(rows).select("row", found.alias("found")).select(
            "row.*", F.col("found.label").alias(label_col), F.col("found.confidence").alias(confidence_col))


def _score_batch(predict, texts: pd.Series) -> pd.DataFrame:
    labels = [UNKNOWN] * len(texts)
    confs = [0.0] * len(texts)
    todo = [i for i, t in enumerate(texts) if t is not None and str(t).strip() != ""]
    items = [str(texts.iloc[i]) for i in todo]
    try:
        results = list(predict(items)) if items else []
    except Exception:
        results = []
        for t in items:
            try:
                results.append(predict([t])[0])
            except Exception:
                results.append((ERROR, 0.0))
    for i, (lab, conf) in zip(todo, results):
        labels[i] = lab
        confs[i] = float(conf)
    return pd.DataFrame({"label": labels, "confidence": confs})


def classify(
    df: DataFrame,
    text_col: str,
    model,
    label_col: str = "prediction_label",
    confidence_col: str = "prediction_confidence",
) -> DataFrame:
    """Add the model's label and confidence for ``text_col`` (stripped) to every row."""
    stripped = tx.strip_ws(F.coalesce(F.col(text_col), F.lit("")))
    blank = F.length(stripped) == 0
    if isinstance(model, (RemoteModel, PipelineClassifier)):
        return model.classify(df, text_col, label_col, confidence_col)
    pred = F.when(blank, prediction(UNKNOWN, 0.0)).otherwise(model.predict(stripped))
    return df.withColumn("_pred", pred).select(
        *[F.col(c) for c in df.columns],
        F.col("_pred.label").alias(label_col),
        F.col("_pred.confidence").alias(confidence_col),
    )


# ---------------------------------------------------------------- remote scoring

REPLY = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("confidence", T.StringType()),
])


def parse_reply(status: Column, body: Column) -> Column:
    """The (label, confidence) a client takes from a scoring reply.

    (ERROR, 0.0) for a missing or non-2xx status, a null body or a body that is
    not a JSON object. Otherwise the label as text ('UNKNOWN' when missing or
    null) and the confidence when it is a number or numeric text, else 0.0.
    """
    parsed = F.from_json(body, REPLY)
    failed = status.isNull() | ~status.between(200, 299) | body.isNull() | F.json_object_keys(body).isNull()
    conf = F.coalesce(tx.number_or_null(parsed["confidence"]), F.lit(0.0))
    ok = prediction(F.coalesce(parsed["label"], F.lit(UNKNOWN)), conf)
    return F.when(failed, prediction(ERROR, 0.0)).otherwise(ok)


def parse_reply_py(status: int | None, body: str | None) -> tuple[str, float]:
    """Plain-Python form of :func:`parse_reply`, used inside remote scoring tasks."""
    import re

    if status is None or not (200 <= status <= 299) or body is None:
        return (ERROR, 0.0)
    try:
        obj = json.loads(body)
    except ValueError:
        return (ERROR, 0.0)
    if not isinstance(obj, dict):
        return (ERROR, 0.0)
    label = obj.get("label")
    label = UNKNOWN if label is None else (label if isinstance(label, str) else json.dumps(label))
    c = obj.get("confidence")
    conf = 0.0
    if isinstance(c, (int, float)) and not isinstance(c, bool):
        conf = float(c)
    elif isinstance(c, str) and re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", c.strip()):
        conf = float(c.strip())
    if math.isnan(conf):
        conf = 0.0
    return (label, conf)


class RemoteModel:
    """Scores text by POSTing ``{"text": ...}`` to ``url``; one session per partition.

    ``transport(session, url, text) -> (status, body)`` performs one call; the
    default uses ``requests`` when it is installed. ``session_factory`` builds
    the per-partition session (default: a ``requests.Session``).
    """

    def __init__(self, url: str, transport: Callable[[Any, str, str], tuple[int | None, str | None]] | None = None,
                 session_factory: Callable[[], Any] | None = None, timeout: float = 30.0):
        self.url = url
        self.transport = transport
        self.session_factory = session_factory
        self.timeout = timeout

    def classify(self, df: DataFrame, text_col: str, label_col: str, confidence_col: str) -> DataFrame:
        url, transport, factory, timeout = self.url, self.transport, self.session_factory, self.timeout
        out_schema = T.StructType(
            df.schema.fields
            + [T.StructField(label_col, T.StringType()), T.StructField(confidence_col, T.DoubleType())]
        )

        def http_call(session, u, text):
            try:
                r = session.post(u, json={"text": text}, timeout=timeout)
                return r.status_code, r.text
            except Exception:
                return None, None

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            if factory is not None:
                session = factory()
            else:
                try:
                    import requests

                    session = requests.Session()
                except ImportError:
                    session = None
            call = transport or http_call
            for pdf in batches:
                labels, confs = [], []
                for t in pdf[text_col]:
                    s = "" if t is None else str(t).strip()
                    if s == "":
                        labels.append(UNKNOWN)
                        confs.append(0.0)
                        continue
                    try:
                        status, body = call(session, url, s)
                        lab, conf = parse_reply_py(status, body)
                    except Exception:
                        lab, conf = ERROR, 0.0
                    labels.append(lab)
                    confs.append(conf)
                pdf = pdf.copy()
                pdf[label_col] = labels
                pdf[confidence_col] = confs
                yield pdf

        return df.mapInPandas(run, out_schema)


def scoring_results(calls: DataFrame) -> DataFrame:
    """Each logged scoring call with the client's (label, confidence) and a blank-text flag."""
    r = parse_reply(F.col("status"), F.col("body"))
    return calls.select(
        "call_id", "post_id", "called_at", "latency_ms",
        r["label"].alias("label"), r["confidence"].alias("confidence"),
        tx.is_blank("text").alias("blank_text"),
    )


def scoring_health_by_hour(calls: DataFrame) -> DataFrame:
    r = scoring_results(calls)
    return r.groupBy(tx.utc_hour("called_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("label") == ERROR).alias("errors"),
        F.count_if(F.col("label") == UNKNOWN).alias("unknown"),
        F.count_if("blank_text").alias("blank_text"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


def scoring_latency_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    g = calls.groupBy(tx.utc_day("called_at").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return g.select("day", "calls", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p95", "p99"])])
