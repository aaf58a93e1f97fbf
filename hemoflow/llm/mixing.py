"""Mixing of sources to target weights by repeating documents.

Words are summed per source, the token budget is shared among the sources by
weight, and the ratio of a source's target to its words is its repetition
rate.  Every document is taken floor(rate) times, and once more with a
probability equal to the fraction.

That last draw compares a hash of the document with a cut-off.  Independent
draws would miss the target of a small source by far when its documents
differ in length, so the cut-off isn't the fraction itself: the words of each
source are summed by hash bucket, for several hash seeds, and the seed and
cut-off are taken whose documents come nearest to the missing words.  A
document's chance is still the fraction, and it depends on its id and its
source's totals only, so reruns agree.

Only one row per source, seed and bucket is shuffled, combined before the
shuffle, so a source that holds most documents costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.llm.text import broadcast_within

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEATS = 2
SEEDS = 8
BUCKETS = 4096
MAX_BROADCAST_SOURCES = 100_000


def words_of(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _bucket(seed: Column, row: str = "") -> Column:
    key = F.coalesce(F.col(f"{row}doc_id").cast("string"), F.col(f"{row}text"))
    return F.pmod(F.xxhash64(key, seed), F.lit(BUCKETS))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) for one row per source with its size.

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``budget`` times all words by weight.  None gets more than ``max_repeats``
    times its own words; what it can't take is shared among the others.
    """
    # A source is full when the level at which all are filled exceeds its own
    # limit over its weight, so the full ones come first in that order.
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    ranked = (sizes.withColumn("_weight", F.array(*[F.lit(float(w)) for w in weights])[turn])
              .withColumn("_limit", F.col("source_size") * float(max_repeats))
              .withColumn("_fills_at", F.col("_limit") / F.col("_weight")))
    order = Window.orderBy("_fills_at", F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * float(budget)
              - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / F.sum("_weight").over(onwards))
    return (ranked.withColumn("_level", level)
            .withColumn("_final", F.max(F.when(F.col("_level") <= F.col("_fills_at"),
                                               F.col("_level"))).over(everything))
            .select("source", "source_size",
                    F.least("_limit", F.coalesce(F.col("_final") * F.col("_weight"), "_limit"))
                    .alias("target")))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
             max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per source: source, source_size, target, _whole (times that every
    document is taken), _seed and _cut (which documents are taken once more)."""
    words = (docs.select("source", "doc_id", "text", words_of(F.col("text")).alias("_size"))
             .select("source", "_size", F.array(*[_bucket(F.lit(k)) for k in range(SEEDS)])
                     .alias("_buckets"))
             .select("source", "_size", F.posexplode("_buckets").alias("_seed", "_bucket"))
             .groupBy("source", "_seed", "_bucket").agg(F.sum("_size").alias("_words"))
             .checkpoint())
    sizes = words.where("_seed = 0").groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = (source_targets(sizes, weights, budget, max_repeats)
               .withColumn("_rate", F.when(F.col("source_size") > 0,
                                           F.col("target") / F.col("source_size")).otherwise(0.0))
               .withColumn("_whole", F.floor("_rate"))
               .withColumn("_missing", F.col("target") - F.col("_whole") * F.col("source_size")))
    so_far = Window.partitionBy("source", "_seed").orderBy("_bucket")
    cuts = (words.withColumn("_sum", F.sum("_words").over(so_far))
            .select("source", "_seed", (F.col("_bucket") + 1).alias("_cut"), "_sum"))
    none = words.select("source").distinct().select(
        "source", F.lit(0).alias("_seed"), F.lit(0).cast("long").alias("_cut"),
        F.lit(0).cast("long").alias("_sum"))
    right = targets.withColumnRenamed("source", "_source")
    best = (cuts.unionByName(none).join(right, F.col("source").eqNullSafe(F.col("_source")))
            .groupBy("source").agg(F.min_by(
                F.struct("source_size", "target", "_whole", "_seed", "_cut"),
                F.struct(F.abs(F.col("_sum") - F.col("_missing")), "_seed", "_cut")).alias("_best")))
    return best.select("source", "_best.*")


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """doc_id, source, text, size, source_size, target and copies (how often the
    mix takes the document) for every row of ``docs``."""
    plan = broadcast_within(plan.withColumnRenamed("source", "_source"), MAX_BROADCAST_SOURCES)
    extra = (_bucket(F.col("_seed")) < F.col("_cut")).cast("long")
    return (docs.select("doc_id", "source", "text", words_of(F.col("text")).alias("size"))
            .join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "text", "size", "source_size", "target",
                    (F.col("_whole") + extra).alias("copies")))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
        max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: each row of ``docs``, all columns, as often as the mix
    takes it.  Null texts have no words and follow their source's rate; a source
    without words is left out; an empty table stays empty."""
    plan = broadcast_within(plan_mix(docs, weights, budget, max_repeats), MAX_BROADCAST_SOURCES)
    copies = F.col("_whole") + (_bucket(F.col("_seed"), "_doc.") < F.col("_cut")).cast("long")
    return (docs.select(F.struct("*").alias("_doc"))
            .join(plan, F.col("_doc.source").eqNullSafe(F.col("source")))
            .select("_doc", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
            .select("_doc.*"))
