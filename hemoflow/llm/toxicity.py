"""Toxicity from class-conditional Kneser-Ney language models.

Two models of how words are spelt are counted, one over toxic and one over
ordinary labelled documents.  As is usual for these models, an n-gram counts by
the number of contexts that it is found in, here documents.  Both models
discount what they have seen and give the rest to one shared backoff: the share
of different contexts, in either class, that a character follows after the last
few.  So an expression that neither class knows says nothing, one that is rare
in a class is smoothed, and variants of a toxic word are recognised by the
parts they share.

Every character is predicted twice: from its own word so far, and from the last
characters whatever words they belong to, which also knows phrases.  The
difference of the two log-likelihoods is summed for each word.  A text's evidence
is the mean of its ``STRONGEST`` words, by themselves and as part of phrases; the
sum of what exceeds ``CLEAR`` over the square root of the number of words, by which
chance grows; and the log-likelihood ratio of the whole text over its length, for
what is spread over many mild words.  A logistic curve through labelled documents
that were not counted turns these into a probability.

Counting covers every labelled document.  Equal n-grams are combined and packed
before they are dealt once, by ranges of contexts.  An n-gram that no class has in more than ``DISCOUNT``
documents is discounted whole, so its ratio is that of the context's backoff weights,
whatever its last byte.  One ratio per context thus stands for all its rare and all
its unseen n-grams, and only the others keep one of their own.  The tasks receive
the most common ratios, ``MAX_TABLE`` at most; documents meet the others in a join by
shuffle, so the size of the corpus changes neither the result nor the memory of a task.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemoflow.llm.groups import map_groups
from hemoflow.llm.text import broadcast_within
from hemoflow.session import work_dir

#: Bytes of an n-gram, as many as an integer holds; the last one is predicted
#: from those before it.
ORDER = 8
#: Bytes of the shorter n-gram that both classes back off to.
BACKOFF = 4
#: Documents taken off each n-gram's count.
DISCOUNT = 4.0
#: Documents for which the backoff of both classes together counts in each class.
POOLED = 100.0
STRONGEST = 3
CLEAR = 2.0
#: N-grams, at most, whose ratios every task receives.
MAX_TABLE = 10_000_000
#: Labelled documents, at most, that are set aside to fit the logistic curve.
MAX_CALIBRATION = 8_000
#: How much worse it is to miss a toxic document than to suspect an ordinary one.
MISSED = 3.0
MAX_BROADCAST_LABELS = 5_000_000
#: Characters of text counted at once.
COUNTED_CHARS = 4_000_000
#: N-grams of the texts, repeats included, in a range of contexts, about.
RANGE_GRAMS = 10_000_000
#: Labelled texts whose n-grams set where ranges begin; this only balances tasks.
RANGE_SAMPLE = 500
#: First byte of a context's key, which no UTF-8 text contains.
CONTEXT = 0xFF << 56
_ODD = np.uint64(0x9E3779B97F4A7C15)


def grams(text: str | None) -> np.ndarray:
    """For every UTF-8 byte of the lower-cased text, the run of up to ``ORDER``
    bytes that ends there and reaches back to the space before its word, and the
    run of ``ORDER`` bytes across words, packed into integers: an array of two
    rows.  Each word ends with a space of its own."""
    words = (text or "").lower().split()
    if not words:
        return np.empty((2, 0), np.int64)
    raw = np.frombuffer((" " * ORDER + " ".join(words) + " ").encode("utf-8", "replace"), np.uint8)
    out = raw.astype(np.uint64)
    for width in (1, 2, 4):
        out = out[:-width] << np.uint64(8 * width) | out[width:]
    at = np.arange(len(raw))
    space = np.maximum.accumulate(np.where(raw == 32, at, 0))
    size = np.minimum(at[ORDER - 1:] - space[ORDER - 2:-1] + 1, ORDER)
    inside = out & (~np.uint64(0) >> (8 * (ORDER - size)).astype(np.uint64))
    return np.stack([inside, out]).view(np.int64)


def context_keys(packed: np.ndarray) -> np.ndarray:
    """The keys under which the ratios of the n-grams' contexts are kept."""
    return (packed.view(np.uint64) >> np.uint64(8) | np.uint64(CONTEXT)).view(np.int64)


class Ratios(NamedTuple):
    """Log ratios by key.  ``hashes`` of the keys are sorted, and those that begin with
    the same bits lie between two of ``starts``, so a key is found at once."""

    hashes: np.ndarray
    ratios: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, ratios: np.ndarray) -> Ratios:
        hashes = keys.view(np.uint64) * _ODD
        order, bits = np.argsort(hashes), max(len(keys).bit_length(), 1)
        hashes, ratios = hashes[order], ratios[order]
        del order
        # some at a time: the driver builds this for millions of keys
        starts, step = np.full(2**bits + 1, len(hashes), np.int32), 1 << 18
        for k in range(0, 2**bits, step):
            first = np.arange(k, min(k + step, 2**bits), dtype=np.uint64) << np.uint64(64 - bits)
            starts[k:k + len(first)] = np.searchsorted(hashes, first)
        return cls(hashes, ratios, starts)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, or -1."""
        hashes = keys.view(np.uint64) * _ODD
        first = (hashes >> np.uint64(65 - len(self.starts).bit_length())).view(np.int64)
        at, end, out = self.starts.take(first), self.starts.take(first + 1), np.full(len(keys), -1)
        left = np.flatnonzero(at < end)
        at, end, hashes = at.take(left), end.take(left), hashes.take(left)
        while len(left):
            hit = self.hashes.take(at) == hashes
            out[left[hit]] = at[hit]
            at += 1
            more = np.flatnonzero(~hit & (at < end))
            left, at, end, hashes = left.take(more), at.take(more), end.take(more), hashes.take(more)
        return out


def look_up(packed: np.ndarray, *tables: Ratios) -> np.ndarray:
    """The log ratio of each n-gram in ``tables``: its own or else that of its
    context; 0 where the context is unknown, too."""
    out, missing = np.zeros(len(packed)), np.arange(len(packed))
    for key_of in (lambda grams: grams, context_keys):
        for table in tables:
            at = table.find(key_of(packed[missing]))
            hit = at >= 0
            out[missing[hit]] = table.ratios[at[hit]]
            missing = missing[~hit]
    return out


def evidence(text: str | None, *tables: Ratios) -> tuple[float, ...]:
    """Mean log-likelihood ratio of the most toxic words, the clear excess of all
    words over the square root of their number, the mean of the most toxic words
    as part of phrases, and the ratio of the whole text over its length."""
    packed = grams(text)
    if not packed.size:
        return 0.0, 0.0, 0.0, 0.0
    ratios = look_up(packed.ravel(), *tables).reshape(packed.shape)
    total = np.cumsum(ratios, axis=1)
    words, phrases = np.diff(total[:, (packed[0] & 255) == 32], prepend=0.0, axis=1)

    def strongest(sums: np.ndarray) -> float:
        return float(np.partition(sums, -min(STRONGEST, len(sums)))[-STRONGEST:].sum() / STRONGEST)
    return (strongest(words), float(np.maximum(words - CLEAR, 0).sum() / np.sqrt(len(words))),
            strongest(phrases), float(total[1, -1] / packed.shape[1]))


def pack(values: np.ndarray) -> bytes:
    """Integers in little space: equal places of all values come together."""
    return zlib.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def range_starts(docs: DataFrame) -> np.ndarray:
    """First n-grams of ranges of whole contexts that hold about equally many."""
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    some = [np.unique(grams(r["text"][:COUNTED_CHARS // RANGE_SAMPLE])) for r in
            docs.where("text is not null").select("text").limit(RANGE_SAMPLE).toLocalIterator()]
    found = np.sort(np.concatenate([np.empty(0, np.int64), *some]).view(np.uint64))
    ranges = int(2 * chars // RANGE_GRAMS) + 1
    cuts = found[np.arange(1, ranges) * len(found) // ranges] if len(found) else found
    return np.unique(cuts >> np.uint64(8) << np.uint64(8))


def count_grams(docs: DataFrame, label: str = "toxic") -> DataFrame:
    """In how many documents of either class each n-gram occurs, packed: rows of
    range, toxic (the class), the steps between sorted n-grams and their counts.
    An n-gram may be in several rows."""
    starts = range_starts(docs)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for kind in (0, 1):
                texts = rows["text"][rows[label] == kind]
                # some text at a time, which bounds the memory
                for _, part in texts.groupby(texts.str.len().fillna(0).cumsum() // COUNTED_CHARS):
                    found, times = np.unique(np.concatenate([np.unique(grams(t)) for t in part]).view(np.uint64),
                                             return_counts=True)
                    cuts = [0, *np.searchsorted(found, starts), len(found)]
                    out = [(k, kind, pack(np.diff(found[a:b], prepend=np.uint64(0))), pack(times[a:b].astype(np.uint32)))
                           for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                    if out:
                        yield pd.DataFrame(out, columns=["range", "toxic", "steps", "times"])
    return (docs.select("text", F.col(label).cast("int").alias(label))
            .mapInPandas(count, "range int, toxic int, steps binary, times binary"))


_WEIGHTS = ("toxic_own", "toxic_rest", "ordinary_own", "ordinary_rest")


def _weigh(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    return pd.concat([_weigh_range(rows.iloc[a:b]) for a, b in zip(starts, starts[1:])])


def _weigh_range(rows: pd.DataFrame) -> pd.DataFrame:
    """For whole contexts: the n-grams that are not discounted whole, with what
    either class gives to them and to the backoff; the log ratio of the backoff
    weights of their contexts; and how many n-grams end in each tail."""
    parts = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in rows["steps"]]
    times = np.concatenate([unpack(x, np.uint32) for x in rows["times"]]).astype(np.int64)
    toxic = np.repeat(rows["toxic"].to_numpy() == 1, [len(p) for p in parts])
    packed = np.concatenate(parts)
    order = np.argsort(packed, kind="stable")
    packed, times, toxic = packed[order].view(np.int64), times[order], toxic[order]
    first = np.flatnonzero(np.append(True, packed[1:] != packed[:-1]))
    packed, context = packed[first], packed[first].view(np.uint64) >> np.uint64(8)
    begins = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
    of = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(packed))))
    own, rest, counts, seen = [], [], [], np.zeros(len(packed), np.int64)
    for kind in (toxic, ~toxic):
        n = np.add.reduceat(times * kind, first)
        total = np.maximum(np.add.reduceat(n, begins), 1)
        taken = np.add.reduceat(np.minimum(n, DISCOUNT), begins)
        own.append(np.maximum(n - DISCOUNT, 0) / total[of])
        rest.append(np.where(taken > 0, taken / total, 1.0))
        counts.append((taken, np.add.reduceat(n, begins)))
        seen += n
    # a class that hardly knows a context backs off about as often as both together
    pooled = (counts[0][0] + counts[1][0]) / (counts[0][1] + counts[1][1])
    backoff = [(taken + POOLED * pooled) / (total + POOLED) for taken, total in counts]
    kept = (own[0] > 0) | (own[1] > 0)
    contexts = np.unique(of[kept])
    tails, follows = np.unique(packed & (1 << 8 * BACKOFF) - 1, return_counts=True)
    return pd.concat([
        pd.DataFrame({"kind": 0, "key": tails, "n": follows}),
        pd.DataFrame({"kind": 1, "key": context_keys(packed[begins[contexts]]), "n": np.add.reduceat(seen, begins)[contexts],
                      "toxic_own": np.log(backoff[0] / backoff[1])[contexts]}),
        pd.DataFrame({"kind": 2, "key": packed[kept], "n": seen[kept], "toxic_own": own[0][kept],
                      "toxic_rest": rest[0][of[kept]], "ordinary_own": own[1][kept], "ordinary_rest": rest[1][of[kept]]}),
    ]).reindex(columns=["kind", "key", "n", *_WEIGHTS])


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the session's shared folder and read again."""
    path = f"{work_dir(df.sparkSession)}/toxicity-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def log_ratios(counts: DataFrame) -> DataFrame:
    """(gram, ratio, weight): the logarithm of the toxic over the ordinary
    probability of the n-gram's last byte after the others, and under its key the
    one of each context's backoff weights."""
    schema = "kind byte, key long, n long, " + ", ".join(f"{c} float" for c in _WEIGHTS)
    found = stored(map_groups(counts, ["range"], _weigh, schema).groupBy("kind", "key")
                   .agg(F.sum("n").alias("n"), *[F.max(c).alias(c) for c in _WEIGHTS]))
    tails = found.where("kind = 0").select(F.col("key").alias("tail"), F.shiftright("key", 8).alias("_around"), "n")
    tails = (tails.join(tails.groupBy("_around").agg(F.sum("n").alias("_all")), "_around")
             .select("tail", (F.col("n") / F.col("_all")).alias("shared")))

    def probability(c: str) -> Column:
        return F.col(f"{c}_own") + F.col(f"{c}_rest") * F.col("shared")

    own = (found.where("kind = 2").withColumn("tail", F.col("key").bitwiseAND((1 << 8 * BACKOFF) - 1)).join(tails, "tail")
           .select(F.col("key").alias("gram"), F.log(probability("toxic") / probability("ordinary")).alias("ratio"),
                   F.col("n").alias("weight")))
    return own.unionByName(found.where("kind = 1").select(
        F.col("key").alias("gram"), F.col("toxic_own").cast("double").alias("ratio"), F.col("n").alias("weight")))


def split_table(table: DataFrame, max_table: int) -> tuple[Broadcast, DataFrame | None]:
    """The ratios of the n-grams found in most documents, for every task, and
    those of the others, if there are more than ``max_table``."""
    rare = None
    if table.count() > max_table:
        sizes = table.groupBy("weight").count().toPandas().sort_values("weight", ascending=False)
        below = sizes["weight"][sizes["count"].cumsum() > max_table].max()
        rare = table.where(F.col("weight") <= int(below)).select("gram", "ratio")
        table = table.where(F.col("weight") > int(below))
    rows = table.select("gram", F.col("ratio").cast("float")).toArrow()
    known, ratios = (rows[c].to_numpy() for c in ("gram", "ratio"))
    del rows
    return table.sparkSession.sparkContext.broadcast(Ratios.of(known, ratios)), rare


def with_rare(docs: DataFrame, common: Broadcast, rare: DataFrame | None) -> DataFrame:
    """``docs`` with the rare n-grams of each text, sorted, and their ratios, in
    the columns _grams and _ratios."""
    if rare is None:
        return docs.withColumns({"_grams": F.array().cast("array<long>"),
                                 "_ratios": F.array().cast("array<float>")})

    @F.pandas_udf("array<long>")
    def others(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            unknown = lambda keys: keys[common.value.find(keys) < 0]
            packed = [unknown(np.unique(grams(t))) for t in texts]
            yield pd.Series([np.union1d(g, unknown(context_keys(g))) for g in packed], dtype=object)

    key = F.unhex(F.md5(F.col("text").cast("binary")))
    found = (docs.select(key.alias("_key"), "text").dropDuplicates(["_key"])
             .select("_key", F.explode(others("text")).alias("gram")).join(rare, "gram")
             .groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("gram", "ratio"))).alias("_rare")))
    return (docs.withColumn("_text_key", key).join(found, F.col("_text_key") == F.col("_key"), "left")
            .withColumns({"_grams": F.coalesce("_rare.gram", F.array().cast("array<long>")),
                          "_ratios": F.coalesce("_rare.ratio", F.array().cast("array<double>"))
                          .cast("array<float>")})
            .drop("_text_key", "_key", "_rare"))


def _evidence_column(common: Broadcast, text: Column | str, found: Column, ratios: Column,
                     curve: np.ndarray | None = None) -> Column:
    """The evidence of each text or, with a curve, its probability."""
    @F.pandas_udf("array<double>" if curve is None else "double")
    def apply(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, *rare in batches:
            x = [evidence(t, common.value, *([Ratios.of(*own)] if len(own[0]) else []))
                 for t, *own in zip(texts, *rare)]
            if curve is None:
                yield pd.Series([list(row) for row in x], dtype=object)
            else:
                z = curve[0] + np.array(x).reshape(-1, len(curve) - 1) @ curve[1:]
                yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))
    return apply(text, found, ratios)


@dataclass(frozen=True)
class ToxicityModel:
    """The log ratios of common and of rare n-grams and the logistic curve's weights."""

    common: Broadcast
    rare: DataFrame | None
    curve: np.ndarray

    def with_score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the probability that its text is toxic in the column
        score; null counts as an empty text."""
        scored = with_rare(docs, self.common, self.rare).withColumn("score", _evidence_column(
            self.common, "text", F.col("_grams"), F.col("_ratios"), self.curve))
        return scored.drop("_grams", "_ratios")

    def score(self, text: Column | str) -> Column:
        """The same as a column, for a model whose n-grams are all common."""
        if self.rare is not None:
            raise ValueError("this model needs a join with its rare n-grams: use with_score")
        return _evidence_column(self.common, text, F.array().cast("array<long>"),
                                F.array().cast("array<float>"), self.curve)


def fit(docs: DataFrame, labels: DataFrame, max_calibration: int = MAX_CALIBRATION,
        max_table: int = MAX_TABLE) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 1 or 0; other labels are ignored)
    and the texts of ``docs``.  A quarter of the labelled documents, at most
    ``max_calibration``, fits the curve and all others are counted.  Without
    labels of both kinds no document is toxic."""
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    share = min(0.25, max_calibration / max(known.count(), 1))
    aside = (F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30))
             < int(share * (1 << 30)))
    texts = docs.select("doc_id", "text")
    counted = texts.join(broadcast_within(known.where(~aside), MAX_BROADCAST_LABELS), "doc_id")
    common, rare = split_table(stored(log_ratios(count_grams(counted))), max_table)
    rows = (with_rare(texts.join(F.broadcast(known.where(aside)), "doc_id"), common, rare)
            .select("doc_id", "toxic", _evidence_column(common, "text", F.col("_grams"), F.col("_ratios"))
                    .alias("x")).toArrow().to_pandas().sort_values("doc_id"))
    if rows["toxic"].nunique() < 2:
        return ToxicityModel(common, rare, np.array([-30.0, 0.0, 0.0, 0.0, 0.0]))
    return ToxicityModel(common, rare, fit_curve(np.stack(rows["x"]), rows["toxic"].to_numpy()))


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4) -> np.ndarray:
    """Bias and weights of a logistic regression, by damped Newton steps on
    standardised columns.  A toxic document weighs as much as ``MISSED`` others."""
    mean, scale = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    w, weight = np.zeros(z.shape[1]), np.where(y == 1, MISSED, 1.0)
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        hessian = (z * (weight * p * (1 - p))[:, None]).T @ z + ridge * len(x) * np.eye(len(w))
        step = np.linalg.solve(hessian, z.T @ (weight * (p - y)) + ridge * len(x) * w)
        w -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    slopes = w[1:] / scale
    return np.concatenate([[w[0] - slopes @ mean], slopes])
