"""Population, lab and series analytics over the visible results.

Population groupings (by type, unit, lab or month) aggregate partially on
the map side before their shuffle, so a type holding a large share of all
results does not concentrate raw rows in one task.  Series analytics reuse
the trends windows, partitioned by (user, type).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.functions.expressions import is_flagged, normalize_text
from hemoflow.functions.stats import exact_mean, exact_moment_aggs, exact_stddev
from hemoflow.operators.marts import SERIES, trends_frame
from hemoflow.operators.results import enriched_results
from hemoflow.operators.staging import distinct_results, live_users, visible_tests
from hemoflow.schema import FLAGS
from hemoflow.sources.tables import Tables

ABOVE, BELOW = "Above Normal", "Below Normal"


def lab_biomarker_statistics(t: Tables) -> DataFrame:
    """Per lab, type and unit (all exact, NULL its own group): counts, mean,
    range and the share of results flagged exactly high or low."""
    numeric = enriched_results(t, numeric_only=True)
    return (numeric.groupBy("lab_name", "biomarker_type_id", "unit")
            .agg(F.count(F.lit(1)).alias("result_count"),
                 F.count_distinct("user_id").alias("user_count"),
                 *exact_moment_aggs("value_numeric"),
                 F.min("value_numeric").alias("min_value"),
                 F.max("value_numeric").alias("max_value"),
                 F.sum(is_flagged().cast("long")).alias("_flagged"))
            .select("lab_name", "biomarker_type_id", "unit", "result_count", "user_count",
                    exact_mean().alias("avg_value"), "min_value", "max_value",
                    (F.col("_flagged") / F.col("result_count")).alias("flagged_share")))


def monthly_biomarker_statistics(t: Tables) -> DataFrame:
    """Per type, unit and calendar month of the draw: counts, distinct users,
    exact mean and sample deviation."""
    numeric = enriched_results(t, numeric_only=True).withColumn(
        "month", F.trunc("test_date", "month"))
    return (numeric.groupBy("biomarker_type_id", "unit", "month")
            .agg(F.count(F.lit(1)).alias("result_count"),
                 F.count_distinct("user_id").alias("user_count"),
                 *exact_moment_aggs("value_numeric"))
            .select("biomarker_type_id", "unit", "month", "result_count", "user_count",
                    exact_mean().alias("avg_value"), exact_stddev().alias("std_deviation")))


def unit_variants_by_type(t: Tables) -> DataFrame:
    """Per type, each unit spelling used by any result, how often, and
    whether it is exactly the catalog's unit."""
    counts = (distinct_results(t.biomarkers.select("biomarker_id", "biomarker_type_id", "unit",
                                                   "value_numeric"))
              .groupBy("biomarker_type_id", "unit")
              .agg(F.count(F.lit(1)).alias("result_count"),
                   F.count("value_numeric").alias("numeric_count")))
    per_type = F.sum("result_count").over(Window.partitionBy("biomarker_type_id"))
    catalog = t.catalog("biomarker_type_id", "typical_unit")
    return (counts.join(catalog, "biomarker_type_id", "left")
            .select("biomarker_type_id", "unit", "result_count", "numeric_count",
                    (F.col("result_count") / per_type).alias("share"),
                    F.coalesce(F.col("unit") == F.col("typical_unit"), F.lit(False))
                    .alias("matches_typical")))


def abnormal_rate_by_type(t: Tables) -> DataFrame:
    """Per type, visible results flagged below and above normal."""
    enriched = enriched_results(t)
    return (enriched.groupBy("biomarker_type_id", "biomarker_name")
            .agg(F.count(F.lit(1)).alias("result_count"),
                 F.sum((F.col("result_status") == BELOW).cast("long")).alias("below_count"),
                 F.sum((F.col("result_status") == ABOVE).cast("long")).alias("above_count"))
            .withColumn("abnormal_share",
                        (F.col("below_count") + F.col("above_count")) / F.col("result_count")))


def consecutive_abnormal_runs(t: Tables, min_length: int = 3) -> DataFrame:
    """Maximal stretches of consecutive readings in a series flagged on the
    same side of normal, at least ``min_length`` long.

    Gaps and islands: within one status, readings of a run have consecutive
    sequence numbers, so sequence minus rank within the status is constant
    along a run.
    """
    trends = trends_frame(t).where(F.col("result_status").isin(ABOVE, BELOW))
    by_status = Window.partitionBy(*SERIES, "result_status").orderBy("test_sequence")
    islands = trends.withColumn("_island",
                                F.col("test_sequence") - F.row_number().over(by_status))
    return (islands.groupBy(*SERIES, "result_status", "_island")
            .agg(F.count(F.lit(1)).alias("run_length"),
                 F.max("test_sequence").alias("first_sequence"),
                 F.min("test_date").alias("start_date"),
                 F.max("test_date").alias("end_date"))
            .where(F.col("run_length") >= min_length)
            .select(*SERIES, "first_sequence", "result_status", "run_length", "start_date",
                    "end_date"))


def test_interval_statistics(t: Tables) -> DataFrame:
    """Per active user with two or more distinct draw days: the number of
    days and the gaps between consecutive ones.

    Gaps come from one window over the user's reports; repeated days give a
    zero gap, so distinct days are one plus the positive gaps.
    """
    tests = (visible_tests(t.blood_tests).select("user_id", "test_date")
             .join(live_users(t.users).select("user_id"), "user_id", "left_semi"))
    w = Window.partitionBy("user_id").orderBy("test_date")
    gaps = tests.withColumn("_gap", F.datediff("test_date", F.lag("test_date").over(w)))
    per_user = (gaps.groupBy("user_id")
                .agg((F.count(F.when(F.col("_gap") > 0, True)) + 1).alias("draw_days"),
                     F.max("_gap").alias("max_gap_days"),
                     F.min("test_date").alias("first_test_date"),
                     F.max("test_date").alias("last_test_date")))
    return (per_user.where(F.col("draw_days") >= 2)
            .select("user_id", "draw_days",
                    (F.datediff("last_test_date", "first_test_date")
                     / (F.col("draw_days") - 1)).alias("mean_gap_days"),
                    F.col("max_gap_days").cast("int").alias("max_gap_days"),
                    "first_test_date", "last_test_date"))


def upload_delay_by_lab(t: Tables, late_days: int = 30) -> DataFrame:
    """Per lab: time from draw (00:00 of the draw day) to upload, in days."""
    live = t.blood_tests.where(F.col("deleted_at").isNull() & F.col("uploaded_at").isNotNull())
    delay = (F.expr("timestampdiff(MICROSECOND, CAST(test_date AS TIMESTAMP_NTZ), uploaded_at)")
             / F.lit(86_400_000_000.0))
    return (live.withColumn("_delay", delay)
            .groupBy("lab_name")
            .agg(F.count(F.lit(1)).alias("test_count"),
                 F.avg("_delay").alias("mean_delay_days"),
                 F.max("_delay").alias("max_delay_days"),
                 F.count(F.when(F.col("_delay") > late_days, True)).alias("late_count")))


def status_backlog_by_lab(t: Tables) -> DataFrame:
    """Per lab and status of live reports: count, oldest and newest upload,
    oldest draw."""
    live = t.blood_tests.where(F.col("deleted_at").isNull())
    return (live.groupBy("lab_name", "status")
            .agg(F.count(F.lit(1)).alias("test_count"),
                 F.min("uploaded_at").alias("oldest_upload"),
                 F.max("uploaded_at").alias("newest_upload"),
                 F.min("test_date").alias("oldest_draw")))


DUPLICATE_KEYS = ["test_id", "biomarker_type_id", "value_numeric", "value_operator",
                  "value_text", "unit"]


def duplicate_results(t: Tables) -> DataFrame:
    """Results recorded more than once on one report under different ids
    with the same value (NULL equal to NULL).

    Copies of one result collapse map-side first; the grouping then combines
    map-side too, so neither step gathers a large group in one task.
    """
    res = t.biomarkers.select("biomarker_id", *DUPLICATE_KEYS)
    return (res.distinct().groupBy(*DUPLICATE_KEYS)
            .agg(F.count(F.lit(1)).alias("result_ids"),
                 F.min("biomarker_id").alias("first_biomarker_id"))
            .where(F.col("result_ids") >= 2))


def catalog_usage(t: Tables) -> DataFrame:
    """Per catalog type, used or not: results, users, mappings and the last
    draw date of its results (no visibility filter)."""
    res = t.biomarkers.select("biomarker_id", "test_id", "biomarker_type_id").distinct()
    tests = t.blood_tests.select("test_id", "user_id", "test_date")
    used = (res.join(tests, "test_id", "left")
            .groupBy("biomarker_type_id")
            .agg(F.count(F.lit(1)).alias("result_count"),
                 F.count_distinct("user_id").alias("user_count"),
                 F.max("test_date").alias("last_test_date")))
    mapped = (t.biomarker_mappings.groupBy("biomarker_type_id")
              .agg(F.count(F.lit(1)).alias("mapping_count")))
    catalog = t.biomarker_types.select("biomarker_type_id", "display_name", "category")
    return (catalog.join(used, "biomarker_type_id", "left")
            .join(mapped, "biomarker_type_id", "left")
            .select("biomarker_type_id", "display_name", "category",
                    F.coalesce("result_count", F.lit(0)).alias("result_count"),
                    F.coalesce("user_count", F.lit(0)).alias("user_count"),
                    F.coalesce("mapping_count", F.lit(0)).alias("mapping_count"),
                    "last_test_date"))


def rolling_90_day_mean(t: Tables, days: int = 90) -> DataFrame:
    """For each numeric reading, the count and mean of its series' readings
    drawn in the ``days`` days up to and including its draw day."""
    trends = trends_frame(t).withColumn("_day", F.unix_date("test_date"))
    w = Window.partitionBy(*SERIES).orderBy("_day").rangeBetween(-(days - 1), 0)
    return trends.select(
        *SERIES, "test_sequence", "test_date", "value_numeric",
        F.count(F.lit(1)).over(w).alias("rolling_count"),
        (F.sum("value_numeric").over(w).cast("double") / F.count(F.lit(1)).over(w))
        .alias("rolling_mean"))


def series_linear_trend(t: Tables, min_rows: int = 3) -> DataFrame:
    """Least-squares slope of value on draw day per user, type and unit, in
    units per year, with the fitted value at the first draw day.

    Sums are exact decimals, so the result does not depend on how rows are
    split across tasks.
    """
    numeric = enriched_results(t, numeric_only=True)
    x = F.unix_date("test_date").cast("decimal(12,0)")
    y = F.col("value_numeric")
    g = (numeric.groupBy("user_id", "biomarker_type_id", "unit")
         .agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"),
              F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"),
              F.min("test_date").alias("first_test_date"),
              F.max("test_date").alias("last_test_date")))
    n = F.col("n").cast("decimal(20,0)")
    var_x = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    cov_xy = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    slope = cov_xy / var_x
    x0 = F.unix_date("first_test_date").cast("double")
    mean_x = F.col("sx").cast("double") / F.col("n")
    mean_y = F.col("sy").cast("double") / F.col("n")
    return (g.where((F.col("n") >= min_rows) & (F.col("first_test_date") < F.col("last_test_date")))
            .select("user_id", "biomarker_type_id", "unit", "n",
                    (slope * F.lit(365.25)).alias("slope_per_year"),
                    (mean_y + slope * (x0 - mean_x)).alias("intercept_value"),
                    "first_test_date", "last_test_date"))


def lab_name_variants(t: Tables) -> DataFrame:
    """Spellings of each lab's name grouped under a canonical form (trimmed,
    inner white space collapsed, lower-cased)."""
    names = t.blood_tests.where(F.col("lab_name").isNotNull()).select("lab_name")
    spellings = (names.groupBy("lab_name").agg(F.count(F.lit(1)).alias("_rows"))
                 .withColumn("canonical_name", normalize_text("lab_name")))
    return (spellings.groupBy("canonical_name")
            .agg(F.count(F.lit(1)).alias("variant_count"),
                 F.sum("_rows").alias("test_count"),
                 F.min(F.struct((-F.col("_rows")).alias("r"), F.col("lab_name").alias("n")))
                 .alias("_top"))
            .select("canonical_name", "variant_count", "test_count",
                    F.col("_top.n").alias("top_variant")))


def approx_distinct_users_by_type_month(t: Tables, lg_k: int = 14) -> DataFrame:
    """Per type and draw month: exact result count and a HyperLogLog sketch
    estimate of distinct users.

    The sketches (2^lg_k buckets; about 0.8% relative standard error at 14)
    merge map-side, so each group ships one fixed-size sketch per task
    however many rows it has.  Small groups are held as exact hash lists
    inside the sketch, so they are counted without the bias of a plain
    register estimate.
    """
    enriched = enriched_results(t).withColumn("month", F.trunc("test_date", "month"))
    return (enriched.groupBy("biomarker_type_id", "month")
            .agg(F.count(F.lit(1)).alias("results"),
                 F.hll_sketch_agg("user_id", lg_k).alias("_sketch"))
            .select("biomarker_type_id", "month", "results",
                    F.hll_sketch_estimate("_sketch").cast("double").alias("users_estimate")))


def series_unit_conflicts(t: Tables) -> DataFrame:
    """Series (user, type) whose numeric visible readings use more than one
    unit spelling: the trends mart subtracts across them, so their changes
    need review before charting."""
    numeric = enriched_results(t, numeric_only=True)
    per_unit = (numeric.groupBy(*SERIES, "unit")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("test_date").alias("_first"),
                     F.max("test_date").alias("_last")))
    return (per_unit.groupBy(*SERIES)
            .agg(F.count(F.lit(1)).alias("unit_count"),
                 F.array_sort(F.collect_list(F.coalesce("unit", F.lit("(none)"))))
                 .alias("units"),
                 F.sum("_n").alias("readings"),
                 F.min("_first").alias("first_test_date"),
                 F.max("_last").alias("last_test_date"))
            .where(F.col("unit_count") > 1))


def flag_spelling_report(t: Tables) -> DataFrame:
    """Every flag spelling on visible results, how often it occurs, the
    label the marts give it, and whether it is one of the intended codes;
    shows which spellings the exact matching reads as normal."""
    enriched = enriched_results(t)
    return (enriched.groupBy("flag", "result_status")
            .agg(F.count(F.lit(1)).alias("result_count"),
                 F.count_distinct("biomarker_type_id").alias("type_count"))
            .withColumn("intended_code", F.coalesce(F.col("flag").isin(*FLAGS), F.lit(False)))
            .select("flag", "result_status", "intended_code", "result_count", "type_count"))


def reprocessed_results(t: Tables, days: int = 30) -> DataFrame:
    """Distinct results created more than ``days`` days after their report
    was uploaded (re-read or reprocessed), with the delay; these enter
    as-of rebuilds later than their report."""
    res = distinct_results(t.biomarkers.select("biomarker_id", "test_id", "biomarker_type_id",
                                               "created_at"))
    tests = t.blood_tests.where(F.col("uploaded_at").isNotNull()).select(
        "test_id", "user_id", "lab_name", "uploaded_at")
    delay = (F.expr("timestampdiff(MICROSECOND, uploaded_at, created_at)")
             / F.lit(86_400_000_000.0))
    return (res.join(tests, "test_id").withColumn("delay_days", delay)
            .where(F.col("delay_days") > days)
            .select("biomarker_id", "test_id", "user_id", "lab_name", "biomarker_type_id",
                    "uploaded_at", "created_at", "delay_days"))


def current_abnormal_readings(t: Tables) -> DataFrame:
    """Series whose newest numeric reading the lab flagged exactly high or
    low: the abnormal values a user has right now, with the previous
    reading for context."""
    trends = trends_frame(t)
    return (trends.where((F.col("test_sequence") == 1)
                         & F.col("result_status").isin(ABOVE, BELOW))
            .select(*SERIES, "biomarker_name", "test_date", "value_numeric", "unit", "flag",
                    "result_status", "previous_value", "change_from_previous"))


def large_changes(t: Tables, min_relative_change: float = 0.5) -> DataFrame:
    """Readings that moved by at least ``min_relative_change`` of the
    previous value (in either direction) within a series of the same unit,
    for clinical review; readings after a zero or a unit change are left
    out, since a relative change is undefined there."""
    trends = trends_frame(t)
    w = Window.partitionBy(*SERIES).orderBy("test_sequence")
    prev_unit = F.lead("unit").over(w)
    relative = F.col("change_from_previous").cast("double") / F.abs(F.col("previous_value"))
    return (trends.withColumn("_prev_unit", prev_unit)
            .where(F.col("previous_value").isNotNull() & (F.col("previous_value") != 0)
                   & F.col("unit").eqNullSafe(F.col("_prev_unit")))
            .withColumn("relative_change", relative)
            .where(F.abs(F.col("relative_change")) >= min_relative_change)
            .select(*SERIES, "test_sequence", "test_date", "value_numeric", "previous_value",
                    "change_from_previous", "relative_change", "unit"))
