"""Document quality by Bradley-Terry pairwise ranking.

Every labelled good document is preferred to every labelled bad one.  The chance
of a preference is a logistic function of the difference between the documents'
scores, and a score is a weighted sum of features of the text, so the weights
are learnt by logistic loss on feature differences.  The threshold is the
quantile of the scores that cuts off the share of bad documents among the
labelled ones.

Features describe the whole text and hold in any language: shares of kinds of
characters, and how often words and lines repeat.  Training uses all labelled
documents.  Their pairs aren't made: documents of nearly equal scores are summed
up first, and each step compares the sums.  Scoring runs in one pass over the
documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemoflow.session import work_dir

#: Documents whose scores differ by less than one part of this are summed up together.
STEPS_PER_UNIT = 16
#: Scores further out than this are summed up together.
FURTHEST = 40
#: The threshold's rank among the scores is off by one part of this at most.
RANKS = 100_000
#: The score of a document at the quantile threshold.
ACCEPT = 0.7

_KINDS = np.zeros((256, 6), np.float64)
for _column, _bytes in enumerate((
        b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"0123456789", b".,;:'\"()-?", b"!#$%&*+/<=>@[\\]^_`{|}~", b" \t\r\n\v\f")):
    _KINDS[list(_bytes), _column] = 1


def features(text: str | None) -> np.ndarray:
    """Feature vector of one text; all zeros but the length for an empty one."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words, lines = text.split(), [x for x in text.split("\n") if x]
    size, count = max(len(raw), 1), max(len(words), 1)
    shares = np.bincount(raw, minlength=256) @ _KINDS / size
    distinct = len(set(words)) / count
    return np.array([
        *np.sqrt(shares), distinct, distinct * np.log1p(count) / 5,
        len(set(lines)) / max(len(lines), 1),
        len(set(zip(words, words[1:], words[2:]))) / max(len(words) - 2, 1),
        min(len(raw) / count, 40) / 10, np.log1p(count) / 5])


@dataclass(frozen=True)
class QualityModel:
    """``weights`` and standard scale of the features, and the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def rank(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) / self.scale @ self.weights

    def score(self, text: Column | str) -> Column:
        """Score of a text column between 0 and 1, ``ACCEPT`` at the threshold.
        Null counts as an empty text, which has a score like any other."""
        shift = np.log(ACCEPT / (1 - ACCEPT))

        @F.pandas_udf("double")
        def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                rows = np.array([features(t) for t in texts]).reshape(len(texts), -1)
                rank = self.rank(rows) - self.threshold if len(rows) else np.empty(0)
                yield pd.Series(1 / (1 + np.exp(-np.clip(rank + shift, -30, 30))))
        return apply(text)


def newton_step(good: np.ndarray, bad: np.ndarray, weights: np.ndarray, ridge: float) -> np.ndarray:
    """Change of ``weights`` that lowers the logistic loss over all pairs of a good
    and a bad document.  Each row sums up documents of nearly equal scores: their
    number, the sum of their features and the sum of the products of these."""
    width = len(weights)
    (n, x, xx), (m, y, yy) = [(r[:, 0], r[:, 1:width + 1], r[:, width + 1:].reshape(-1, width, width))
                              for r in (good, bad)]
    gap = (x @ weights / n)[:, None] - (y @ weights / m)
    p = 1 / (1 + np.exp(-np.clip(gap, -30, 30)))
    miss, curve = 1 - p, p * (1 - p)
    # every document weighs as much as if it had one opponent
    share = (n.sum() + m.sum()) / (n.sum() * m.sum())
    gradient = ridge * weights - share * ((miss @ m) @ x - (n @ miss) @ y)
    cross = x.T @ curve @ y
    hessian = ridge * np.eye(width) + share * (
        np.tensordot(curve @ m, xx, 1) + np.tensordot(n @ curve, yy, 1) - cross - cross.T)
    return -np.linalg.solve(hessian, gradient)


def fit(docs: DataFrame, labels: DataFrame, ridge: float = 1.0, steps: int = 30) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 1 or 0; other labels are ignored)
    and the texts of ``docs``.  Without labels of both kinds every document is
    accepted."""
    @F.pandas_udf("array<double>")
    def vector(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    work_dir(docs.sparkSession)
    width = len(features(""))
    known = labels.where("quality in (0, 1)").select("doc_id", (F.col("quality") == 1).alias("good"))
    # features are far smaller than texts, so they are what meets the labels
    rows = (docs.select("doc_id", vector("text").alias("x")).join(known, "doc_id")
            .select("good", *[F.col("x")[k].alias(f"x{k}") for k in range(width)]).checkpoint())
    columns = [F.col(f"x{k}") for k in range(width)]
    found = rows.agg(F.count(F.lit(1)), F.count_if("good"), *[F.avg(c) for c in columns],
                     *[F.stddev_pop(c) for c in columns]).first()
    total, good = found[:2]
    if good in (0, total):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    mean, scale = np.array(found[2:width + 2]), np.array(found[width + 2:]) + 1e-3
    z = [(c - float(m)) / float(s) for c, m, s in zip(columns, mean, scale)]

    def rank(weights: np.ndarray) -> Column:
        return sum((c * float(w) for c, w in zip(z, weights)), F.lit(0.0))

    weights = np.zeros(width)
    upper = [(j, k) for j in range(width) for k in range(j, width)]
    place = np.zeros((width, width), int)
    for at, (j, k) in enumerate(upper):
        place[j, k] = place[k, j] = at
    for _ in range(steps):
        near = F.floor(F.greatest(F.lit(-FURTHEST), F.least(F.lit(FURTHEST), rank(weights))) * STEPS_PER_UNIT)
        scaled = rows.select("good", near.alias("near"), *[c.alias(f"z{k}") for k, c in enumerate(z)])
        sums = scaled.groupBy("good", "near").agg(
            F.count(F.lit(1)).cast("double").alias("n"), *[F.sum(f"z{k}").alias(f"s{k}") for k in range(width)],
            *[F.sum(F.col(f"z{j}") * F.col(f"z{k}")).alias(f"p{j}_{k}") for j, k in upper]).toPandas()
        table = sums.sort_values(["good", "near"]).drop(columns="near").to_numpy(np.float64)
        is_good, table = table[:, 0] == 1, table[:, 1:]
        table = np.hstack([table[:, :width + 1], table[:, width + 1:][:, place.ravel()]])
        step = newton_step(table[is_good], table[~is_good], weights, ridge)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    # the threshold lies between the last score that is cut off and the next one
    last = rows.agg(F.percentile_approx(rank(weights), (total - good - 0.5) / total, RANKS)).first()[0]
    following = rows.agg(F.min(F.when(rank(weights) > last, rank(weights)))).first()[0]
    gap = 0.0 if following is None else following - last
    return QualityModel(mean, scale, weights, last + gap * good / total)
