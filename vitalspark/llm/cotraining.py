"""Quality classifier by co-training on two views of a document.

One view sees the text (characters, repetition, word forms), the other the
page's data (source, language, size and lines). Each view has a linear
discriminant, fitted on the labelled documents and on those others of which
the other view is sure; the two are fitted anew for some rounds. A view's
scores are calibrated on labelled documents that no fit has seen, and the
calibrated views together score every document. Fits need only sums over the
documents, which Spark adds up; the driver gets numbers for each pair of
features, however many documents there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import slices, staged, texts_of

ROUNDS = 3
SURE = 0.95      # a view teaches the other one documents it is so sure of
HELD_OUT = 4     # one labelled document in so many is kept for calibration
RIDGE = 1e-3
BINS, REACH = 200, 4.0  # scores are counted in bins from -REACH to REACH

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
ENDINGS, SOURCES, LANGUAGES = 24, 16, 8


def text_features(text: str) -> list[float]:
    data = text.encode()
    size = max(1, len(data))
    byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / size
    words = data.split()
    n = max(1, len(words))
    distinct = len(set(words))
    same = sum(a == b for a, b in zip(words, words[1:]))
    letters = np.frombuffer(data + b" ", np.uint8)
    last = letters[:-1][(letters[:-1] > 32) & (letters[1:] <= 32)]
    endings = np.bincount(last % ENDINGS, minlength=ENDINGS)
    return [1.0, byte[SYMBOLS].sum(), math.sqrt(byte[SYMBOLS].sum()), byte[33], math.sqrt(byte[33]), byte[65:91].sum(),
            byte[48:58].sum(), byte[[44, 46]].sum(), byte[128:].sum(), distinct / n, math.log(n / max(1, distinct)),
            same / n, math.sqrt(same / n), min(size / n, 30) / 10, *(endings / max(1, endings.sum()))]


def page_features(source: str, language: str, size: int, lines: int) -> list[float]:
    one = np.zeros(SOURCES + LANGUAGES)
    one[xxhash.xxh32_intdigest(source) % SOURCES] = 1
    one[SOURCES + xxhash.xxh32_intdigest(language) % LANGUAGES] = 1
    return [1.0, math.log1p(size) / 10, math.log1p(lines) / 5, math.log1p(size / (lines + 1)) / 10, *one]


class View(NamedTuple):
    """A fitted view: its weights, and the slope and offset that turn scores into log odds."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.slope * (x @ self.weights) + self.offset, -12, 12)


def _table(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _summed(features: DataFrame, partial) -> np.ndarray:
    """Add up the arrays that ``partial`` makes of the batches, on the executors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = partial(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "v"])

    rows = features.mapInArrow(run, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).collect()
    out = np.zeros(len(rows))
    for r in rows:
        out[r.i] = r.v
    return out


def _fit(features: DataFrame, views: list[View] | None) -> list[np.ndarray] | None:
    """Weights of both views; None if the documents to learn from are all of one class."""
    def partial(batch: pa.RecordBatch) -> np.ndarray:
        label = batch.column("label").fill_null(-1).to_numpy(zero_copy_only=False)
        held = batch.column("held").to_numpy(zero_copy_only=False)
        x = [_table(batch.column(c)) for c in ("text", "page")]
        sums = []
        for own in (0, 1):
            taught = np.where(held, -1, label)
            if views:
                odds = views[1 - own].odds(x[1 - own])
                sure = (label < 0) & (np.abs(odds) >= math.log(SURE / (1 - SURE)))
                taught = np.where(sure, odds > 0, taught)
            for c in (0, 1):
                mine = x[own][taught == c]
                sums += [(mine.T @ mine).ravel(), mine.sum(axis=0)]
        return np.concatenate(sums)

    total, at, weights = _summed(features, partial), 0, []
    if not len(total):
        return None
    for d in (14 + ENDINGS, 4 + SOURCES + LANGUAGES):
        square, target = RIDGE * np.eye(d), np.zeros(d)
        for sign in (-1, 1):
            products, mean = total[at:at + d * d].reshape(d, d), total[at + d * d:at + d * d + d]
            at += d * d + d
            if not mean[0]:
                return None
            square = square + products / mean[0]  # both classes weigh the same
            target = target + sign * mean / mean[0]
        weights.append(np.linalg.solve(square, target))
    return weights


def _calibrated(features: DataFrame, weights: list[np.ndarray]) -> list[View]:
    """Logistic curves through the scores of the labelled documents kept apart, counted in bins."""
    def partial(batch: pa.RecordBatch) -> np.ndarray:
        label = batch.column("label").fill_null(-1).to_numpy(zero_copy_only=False)
        held = batch.column("held").to_numpy(zero_copy_only=False) & (label >= 0)
        counts = []
        for w, c in zip(weights, ("text", "page")):
            score = _table(batch.column(c)) @ w
            bins = np.clip((score + REACH) / (2 * REACH) * BINS, 0, BINS - 1).astype(np.int64)
            counts += [np.bincount(bins[held & (label == k)], minlength=BINS) for k in (0, 1)]
        return np.concatenate(counts).astype(np.float64)

    counts = _summed(features, partial).reshape(2, 2, BINS)
    x = np.stack([(np.arange(BINS) + 0.5) / BINS * 2 * REACH - REACH, np.ones(BINS)], axis=1)
    views = []
    for w, (bad, good) in zip(weights, counts):
        beta = np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            n = bad + good
            slope = x.T @ (good - n * p) - 0.1 * (beta - [1.0, 0.0])
            step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
            beta = beta + np.clip(step, -2, 2)
        views.append(View(w, float(beta[0]), float(beta[1])))
    return views


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", language_col: str = "lang", label_col: str = "quality",
                  rounds: int = ROUNDS) -> DataFrame:
    """One row per input row: id, text_score, page_score and score, the chance that it is good.

    ``labels`` gives some ids a label of 1 (good) or 0; an id labelled twice
    counts as good if one label says so. Null texts are empty, null sources and
    languages are values of their own. Without labels of both classes every
    score is null. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = docs.select(
        F.col(id_col).cast("long").alias("id"), text.alias("text"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((source_col, "source"), (language_col, "lang"))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = pa.list_(pa.float32())
        for batch in batches:
            for part in slices(batch, "text"):
                texts = texts_of(part, "text")
                page = [page_features(s, lang, len(t), t.count("\n")) for s, lang, t in
                        zip(part.column("source").to_pylist(), part.column("lang").to_pylist(), texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([text_features(t) for t in texts], vector), pa.array(page, vector)],
                    ["id", "text", "page"])

    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).cast("long").alias("id")).agg(F.max(label_col).cast("long").alias("label"))
    measured = plain.mapInArrow(measure, "id long, text array<float>, page array<float>")
    features = staged(measured.join(known, "id", "left").withColumn(
        "held", F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0), "cotraining")
    views = None
    for _ in range(rounds):
        weights = _fit(features, views)
        if weights is None:
            empty = F.lit(None).cast("double")
            return features.select("id", empty.alias("text_score"), empty.alias("page_score"), empty.alias("score"))
        views = _calibrated(features, weights)
    good = features.where("held and label = 1").count()
    bad = features.where("held and label = 0").count()
    prior = math.log((good + 1) / (bad + 1))  # both views hold it, it counts once

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = lambda odds: pa.array(1 / (1 + np.exp(-odds)))
        for batch in batches:
            if len(batch):
                a, b = (v.odds(_table(batch.column(c))) for v, c in zip(views, ("text", "page")))
                yield pa.RecordBatch.from_arrays([batch.column("id"), chance(a), chance(b), chance(a + b - prior)],
                                                 ["id", "text_score", "page_score", "score"])

    return features.mapInArrow(score, "id long, text_score double, page_score double, score double")
