"""The three analytics marts and the latest-value view built on them.

Series are keyed by (user, type) and ordered by draw date, report id and
result id, so same-day readings have a fixed order.  Every window and
grouping here includes ``user_id``; when the joined input arrives clustered
by ``user_id`` (the account join shuffles on it) none of them shuffles again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.functions.expressions import is_flagged
from hemoflow.functions.stats import exact_mean, exact_moment_aggs, exact_stddev
from hemoflow.operators.results import enriched_results
from hemoflow.operators.staging import live_users
from hemoflow.sources.tables import Tables

TRENDS_COLUMNS = ["user_id", "biomarker_type_id", "biomarker_name", "loinc_code", "category",
                  "test_date", "value_numeric", "unit", "flag", "result_status",
                  "previous_value", "change_from_previous", "test_sequence"]
STATISTICS_COLUMNS = ["user_id", "biomarker_type_id", "biomarker_name", "loinc_code",
                      "category", "unit", "measurement_count", "min_value", "max_value",
                      "avg_value", "std_deviation", "first_measurement_date",
                      "latest_measurement_date"]
SUMMARY_COLUMNS = ["user_id", "first_name", "last_name", "email", "total_tests",
                   "latest_test_date", "unique_biomarkers_tracked", "abnormal_results_count"]

SERIES = ("user_id", "biomarker_type_id")


def newest_first(*partition: str) -> Window:
    """Series order, newest reading first."""
    return (Window.partitionBy(*(partition or SERIES))
            .orderBy(F.col("test_date").desc(), F.col("test_id").desc(),
                     F.col("biomarker_id").desc()))


def with_trend_columns(numeric: DataFrame) -> DataFrame:
    """Add previous value, change and sequence (1 = newest) to numeric results
    (one row per result).

    Looking one row ahead in newest-first order is looking back in date
    order, so both columns come from a single sort.
    """
    w = newest_first()
    previous = F.lead("value_numeric").over(w)
    return (numeric
            .withColumn("previous_value", previous)
            .withColumn("change_from_previous", F.col("value_numeric") - F.col("previous_value"))
            .withColumn("test_sequence", F.row_number().over(w).cast("long")))


def trends_frame(t: Tables, results: DataFrame | None = None,
                 tests: DataFrame | None = None) -> DataFrame:
    """Trend rows carrying the internal ids (test_id, biomarker_id)."""
    numeric = enriched_results(t, numeric_only=True, results=results, tests=tests)
    return with_trend_columns(numeric)


def mart_biomarker_trends(t: Tables) -> DataFrame:
    """Each numeric visible result with the previous reading of its series,
    the change since then and its position counted from the newest."""
    return trends_frame(t).select(*TRENDS_COLUMNS)


def statistics_of(numeric: DataFrame) -> DataFrame:
    keys = ["user_id", "biomarker_type_id", "biomarker_name", "loinc_code", "category", "unit"]
    return (numeric.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("measurement_count"),
                 F.min("value_numeric").alias("min_value"),
                 F.max("value_numeric").alias("max_value"),
                 *exact_moment_aggs("value_numeric"),
                 F.min("test_date").alias("first_measurement_date"),
                 F.max("test_date").alias("latest_measurement_date"))
            .withColumn("avg_value", exact_mean())
            .withColumn("std_deviation", exact_stddev())
            .select(*STATISTICS_COLUMNS))


def mart_biomarker_statistics(t: Tables) -> DataFrame:
    """Per user, type and unit: count, range, exact mean, sample deviation
    and date span of numeric visible results.  A NULL unit is its own group.

    Results are combined before they meet their account, so one with a large
    share of all results ships a row per type, unit and task."""
    combined = statistics_of(enriched_results(t, numeric_only=True, with_accounts=False))
    return combined.join(live_users(t.users).select("user_id"), "user_id").select(*STATISTICS_COLUMNS)


ACCOUNT = ("user_id", "first_name", "last_name", "email")


def summary_of(enriched: DataFrame, keys: tuple[str, ...] = ACCOUNT, flagged: Column | None = None) -> DataFrame:
    """Per-user summary of visible results, in one pass without sorts.

    Results are first combined per (user, report) with the report's set of
    types; the sets are exploded with a marker on one row per report, and a
    per-user aggregate counts the markers (distinct reports) and collects
    the distinct types.  A type set is bounded by the catalog's size, so no
    aggregate holds more than the catalog per user.  Every step groups by
    ``user_id`` and combines map-side, and the input is computed once
    (``count_distinct`` would expand its rows).  ``keys`` are the account columns;
    ``flagged`` counts a row's flagged results, if rows stand for several.
    """
    per_test = (enriched.groupBy(*keys, "test_id")
                .agg(F.max("test_date").alias("_date"),
                     F.sum(is_flagged().cast("long") if flagged is None else flagged).alias("_flagged"),
                     F.collect_set("biomarker_type_id").alias("_types")))
    rows = per_test.select(*keys, "_date", "_flagged",
                           F.posexplode("_types").alias("_pos", "_type"))
    first = (F.col("_pos") == 0).cast("long")
    return (rows.groupBy(*keys)
            .agg(F.sum(first).alias("total_tests"),
                 F.max("_date").alias("latest_test_date"),
                 F.size(F.collect_set("_type")).cast("long").alias("unique_biomarkers_tracked"),
                 F.sum(first * F.col("_flagged")).alias("abnormal_results_count")))


def mart_user_health_summary(t: Tables) -> DataFrame:
    """Per visible user: reports and types with results, latest draw date and
    results flagged exactly High, H, Low or L.  Results are combined before they
    meet their account, as for the statistics."""
    combined = summary_of(enriched_results(t, with_accounts=False), ("user_id",))
    return combined.join(live_users(t.users).select(*ACCOUNT), "user_id").select(*SUMMARY_COLUMNS)


def latest_biomarker_values(t: Tables) -> DataFrame:
    """Each series' newest reading with its previous value, change and the
    series length."""
    trends = trends_frame(t)
    readings = F.count(F.lit(1)).over(Window.partitionBy(*SERIES))
    return (trends.withColumn("readings", readings.cast("long"))
            .where(F.col("test_sequence") == 1)
            .select("user_id", "biomarker_type_id", "biomarker_name", "test_date",
                    "value_numeric", "unit", "result_status", "previous_value",
                    "change_from_previous", "readings"))


def trends_as_of(t: Tables, cutoff: str) -> DataFrame:
    """The trends mart as it stood with only the reports uploaded and the
    results created at or before ``cutoff`` (a timestamp literal).

    Accounts, statuses and deletions are taken as they are now.  Both
    filters reach the Parquet scans.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")
    tests = t.blood_tests.where(F.col("uploaded_at") <= at)
    results = t.biomarkers.where(F.col("created_at") <= at)
    return trends_frame(t, results=results, tests=tests).select(*TRENDS_COLUMNS)
