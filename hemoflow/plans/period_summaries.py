"""Statistics over any span of months from stored monthly summaries.

A summary holds exact sums and two sketches, all of which can be combined, so a
span is answered from one small row per type, unit and month, whatever the number
of results.  ``HLL_BITS`` gives counts of accounts a standard error of 0.8%;
``KLL_SIZE`` gives percentiles an error in rank of about 0.3%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.functions.stats import exact_mean, exact_moment_aggs
from hemoflow.operators.results import enriched_results
from hemoflow.sources.store import TableStore
from hemoflow.sources.tables import Tables

HLL_BITS = 14
KLL_SIZE = 1000
QUANTILES = {"p025": 0.025, "p500": 0.5, "p975": 0.975}


def monthly_summaries(t: Tables) -> DataFrame:
    """One row per type, exact unit and month of the draw with numeric results."""
    value = F.col("value_numeric")
    return (enriched_results(t, numeric_only=True)
            .groupBy("biomarker_type_id", "unit", F.trunc("test_date", "month").alias("month"))
            .agg(*exact_moment_aggs("value_numeric"), F.min(value).alias("min_value"),
                 F.max(value).alias("max_value"), F.hll_sketch_agg("user_id", HLL_BITS).alias("users"),
                 F.kll_sketch_agg_double(value.cast("double"), KLL_SIZE).alias("values")))


def statistics_of_spans(summaries: DataFrame, spans: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Statistics per type and unit for each span, given by the first days of its
    first and last months."""
    asked = F.array(*[F.struct(F.lit(a).alias("first_month"), F.lit(b).alias("last_month")) for a, b in spans])
    held = F.filter(asked, lambda s: F.col("month").between(s["first_month"], s["last_month"]))
    combined = (summaries.withColumn("_span", F.explode(held))
                .groupBy("_span.first_month", "_span.last_month", "biomarker_type_id", "unit")
                .agg(F.sum("_m_n").alias("_m_n"), F.sum("_m_s").alias("_m_s"),
                     F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
                     F.hll_union_agg("users").alias("users"),
                     F.kll_merge_agg_double("values", KLL_SIZE).alias("values")))
    return combined.select(
        "first_month", "last_month", "biomarker_type_id", "unit", F.col("_m_n").alias("result_count"),
        "min_value", "max_value", exact_mean().alias("avg_value"),
        F.hll_sketch_estimate("users").cast("double").alias("users_estimate"),
        *[F.kll_sketch_get_quantile_double("values", F.lit(q)).alias(c) for c, q in QUANTILES.items()])


def statistics_over_any_period(t: Tables, store: TableStore,
                               spans: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Store the monthly summaries and answer ``spans`` from them alone."""
    return statistics_of_spans(store.write("monthly_summaries", monthly_summaries(t)), spans)
