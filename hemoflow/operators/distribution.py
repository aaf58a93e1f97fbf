"""Population distributions of numeric results per type and unit.

Exact order statistics come from a value histogram: results are first
counted per distinct value (a map-side combined aggregate), then a window
over each group's sorted distinct values gives cumulative counts, from which
any rank is read off.  No group's raw values are ever gathered in one place;
a group costs one row per distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.operators.results import enriched_results
from hemoflow.schema import HIGH_FLAGS, LOW_FLAGS
from hemoflow.session import work_dir
from hemoflow.sources.tables import Tables

GROUP = ("biomarker_type_id", "unit")
QUANTILES = {"p025": 0.025, "p500": 0.5, "p975": 0.975}


def exact_quantiles(values: DataFrame, group: tuple[str, ...], value: str,
                    quantiles: dict[str, float], hist: DataFrame | None = None) -> DataFrame:
    """Linearly interpolated quantiles (position 1 + q(n - 1) among the sorted
    values) per group, plus ``n``.  ``values`` has one row per observation;
    ``hist`` may instead give the per-value counts (column ``_c``)."""
    if hist is None:
        hist = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    part = Window.partitionBy(*group)
    running = part.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("_upto", F.sum("_c").over(running))
            .withColumn("n", F.sum("_c").over(part)))
    hist = hist.withColumn("_from", F.col("_upto") - F.col("_c") + 1)
    aggs, keep = [], F.lit(False)
    for name, q in quantiles.items():
        pos = F.lit(1.0) + F.lit(q) * (F.col("n") - 1).cast("double")
        lo = F.floor(pos).cast("long")
        hist = hist.withColumn(f"_{name}_pos", pos)
        holds_lo = (F.col("_from") <= lo) & (lo <= F.col("_upto"))
        holds_hi = (F.col("_from") <= lo + 1) & (lo + 1 <= F.col("_upto"))
        keep = keep | holds_lo | holds_hi
        aggs += [F.min(F.when(holds_lo, F.col(value))).alias(f"_{name}_lo"),
                 F.min(F.when(holds_hi, F.col(value))).alias(f"_{name}_hi"),
                 F.first(f"_{name}_pos").alias(f"_{name}_p")]
    picked = hist.where(keep).groupBy(*group, "n").agg(*aggs)
    out = [F.col(c) for c in group] + [F.col("n")]
    for name in quantiles:
        lo_v = F.col(f"_{name}_lo").cast("double")
        hi_v = F.coalesce(F.col(f"_{name}_hi").cast("double"), lo_v)
        frac = F.col(f"_{name}_p") - F.floor(F.col(f"_{name}_p"))
        out.append((lo_v + frac * (hi_v - lo_v)).alias(name))
    return picked.select(*out)


def reference_intervals(t: Tables, min_rows: int = 120) -> DataFrame:
    """Exact 2.5th, 50th and 97.5th percentiles of numeric visible results
    per type and unit, for groups with at least ``min_rows`` results."""
    numeric = enriched_results(t, numeric_only=True).select(*GROUP, "value_numeric", "user_id")
    # one pass over the joined results feeds both the value histogram and the
    # (group, user) pairs: grouping sets expand each row once per set
    # the aggregate is checkpointed (it holds one row per distinct value and
    # per distinct user of a group, far fewer than the results) so the two
    # uses below do not each repeat the join
    work_dir(t.spark)
    sets = (numeric.groupingSets([[*GROUP, "value_numeric"], [*GROUP, "user_id"]],
                                 *GROUP, "value_numeric", "user_id")
            .agg(F.count(F.lit(1)).alias("_c"), F.grouping_id().alias("_set"))
            .checkpoint())
    by_value = F.col("_set") == 1
    hist = sets.where(by_value).select(*GROUP, "value_numeric", "_c")
    users = (sets.where(~by_value).groupBy(*GROUP)
             .agg(F.count(F.lit(1)).alias("users")))
    q = exact_quantiles(None, GROUP, "value_numeric", QUANTILES, hist=hist)
    return (q.where(F.col("n") >= min_rows)
            .join(users, [q[c].eqNullSafe(users[c]) for c in GROUP])
            .select(*[q[c] for c in GROUP], "n", "users", "p025", "p500", "p975"))


def rank_window_quantiles(values: DataFrame, group: tuple[str, ...], value: str,
                          quantiles: dict[str, float], slack: float = 0.01) -> DataFrame:
    """Per group, for each quantile q a data value v whose count of values
    at or below it lies within [(q - slack) n, (q + slack) n + 1], the one
    nearest q n; when ties leave no such value, the smallest value reaching
    q n (the inverse distribution function).  Also ``n``.

    Works on the per-value histogram like :func:`exact_quantiles`."""
    hist = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    part = Window.partitionBy(*group)
    running = part.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("_upto", F.sum("_c").over(running))
            .withColumn("n", F.sum("_c").over(part)))
    aggs = []
    for name, q in quantiles.items():
        target = F.lit(q) * F.col("n")
        inside = ((F.col("_upto") >= F.lit(q - slack) * F.col("n"))
                  & (F.col("_upto") <= F.lit(q + slack) * F.col("n") + 1))
        aggs += [F.min(F.when(inside, F.struct(F.abs(F.col("_upto") - target).alias("d"),
                                               F.col(value).alias("v")))).alias(f"_{name}_in"),
                 F.min(F.when(F.col("_upto") >= target, F.col(value))).alias(f"_{name}_cdf")]
    picked = hist.groupBy(*group, "n").agg(*aggs)
    return picked.select(*group, "n", *[
        F.coalesce(F.col(f"_{name}_in.v"), F.col(f"_{name}_cdf")).cast("double").alias(name)
        for name in quantiles])


def approx_reference_intervals(t: Tables, min_rows: int = 20,
                               method: str = "histogram", accuracy: int = 10_000) -> DataFrame:
    """Estimated 2.5th, 50th and 97.5th percentiles of numeric visible results
    per type and unit, for groups of ``min_rows`` or more, with rank error
    within 1% of n.

    ``histogram`` (the default) picks from each group's per-value histogram
    a value whose rank lies in the allowed window, which also holds when
    many values tie; ``sketch`` uses Spark's mergeable quantile sketch
    (rank error about n / ``accuracy``; a tie block straddling the window
    can push it outside).
    """
    numeric = enriched_results(t, numeric_only=True)
    if method == "histogram":
        q = rank_window_quantiles(numeric.select(*GROUP, "value_numeric"), GROUP,
                                  "value_numeric", QUANTILES)
        return q.where(F.col("n") >= min_rows).select(*GROUP, "n", *QUANTILES)
    probs = F.array(*[F.lit(q) for q in QUANTILES.values()])
    g = (numeric.groupBy(*GROUP)
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx(F.col("value_numeric").cast("double"), probs, accuracy)
              .alias("_q")))
    return (g.where(F.col("n") >= min_rows)
            .select(*GROUP, "n", *[F.col("_q")[i].alias(name)
                                   for i, name in enumerate(QUANTILES)]))


def learned_flag_thresholds(t: Tables, min_labeled: int = 50) -> DataFrame:
    """Per type and unit, the low and high cutoffs that best reproduce the
    labs' own flags, with the agreement they achieve.

    A value below ``learned_low`` predicts below normal, above
    ``learned_high`` above normal, anything else normal.  Over a group's
    sorted distinct values, cutting after value a (below) and after value b
    (normal) with a <= b scores f(a) + g(b), where f(a) = below - normal
    labels up to a and g(b) = normal labels up to b + above labels after b.
    Running sums give f and g, a running maximum gives the best a for each b,
    and a final maximum gives the best pair: an exact optimum found with
    windows over the per-value histogram.
    """
    numeric = enriched_results(t, numeric_only=True)
    label = (F.when(F.col("flag").isin(*LOW_FLAGS), "below")
             .when(F.col("flag").isin(*HIGH_FLAGS), "above")
             .when(F.col("flag") == "Normal", "normal"))
    labeled = numeric.withColumn("_label", label).where(F.col("_label").isNotNull())
    hist = (labeled.groupBy(*GROUP, F.col("value_numeric").cast("double").alias("v"))
            .agg(F.count(F.when(F.col("_label") == "below", True)).alias("_b"),
                 F.count(F.when(F.col("_label") == "normal", True)).alias("_n"),
                 F.count(F.when(F.col("_label") == "above", True)).alias("_a")))
    part = Window.partitionBy(*GROUP)
    ordered = part.orderBy("v")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = hist.select(
        *GROUP, "v",
        F.sum("_b").over(running).alias("cb"), F.sum("_n").over(running).alias("cn"),
        F.sum("_a").over(running).alias("ca"), F.sum("_a").over(part).alias("ta"),
        F.sum(F.col("_b") + F.col("_n") + F.col("_a")).over(part).alias("total"),
        F.lead("v").over(ordered).alias("next_v"), F.min("v").over(part).alias("first_v"))
    h = h.where(F.col("total") >= min_labeled)
    h = (h.withColumn("f", F.col("cb") - F.col("cn"))
         .withColumn("g", F.col("cn") + F.col("ta") - F.col("ca")))
    h = h.withColumn("best_a", F.max(F.struct("f", "v", "next_v")).over(running))
    a_zero = F.col("best_a.f") < 0
    h = h.select(
        *GROUP, "v", "next_v", "first_v", "total", "ta",
        (F.when(a_zero, F.lit(0)).otherwise(F.col("best_a.f")) + F.col("g")).alias("score"),
        F.when(a_zero, F.lit(None)).otherwise(F.col("best_a.v")).alias("a_v"),
        F.when(a_zero, F.col("first_v")).otherwise(F.col("best_a.next_v")).alias("a_next"))
    best = (h.groupBy(*GROUP)
            .agg(F.max(F.struct("score", "v", "next_v", "a_v", "a_next")).alias("b"),
                 F.first("first_v").alias("first_v"), F.first("total").alias("total"),
                 F.first("ta").alias("ta")))
    all_above = F.col("b.score") < F.col("ta")
    same_cut = F.col("b.a_v").isNotNull() & (F.col("b.a_v") == F.col("b.v"))
    between = F.when(F.col("b.next_v").isNull(), F.col("b.v") + 1).otherwise(
        (F.col("b.v") + F.col("b.next_v")) / 2)
    low = (F.when(all_above, F.col("first_v") - 1).when(same_cut, between)
           .otherwise(F.col("b.a_next")))
    high = (F.when(all_above, F.col("first_v") - 1).when(same_cut, between)
            .otherwise(F.col("b.v")))
    score = F.when(all_above, F.col("ta")).otherwise(F.col("b.score"))
    return best.select(*GROUP, F.col("total").alias("labeled_rows"),
                       low.alias("learned_low"), high.alias("learned_high"),
                       (score / F.col("total")).alias("agreement"))
