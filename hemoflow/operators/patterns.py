"""Biomarkers that are abnormal together."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.operators.results import enriched_results
from hemoflow.session import work_dir
from hemoflow.sources.tables import Tables

MIN_REPORTS = 5
MIN_SHARE = 0.002


def abnormal_patterns(t: Tables, min_reports: int = MIN_REPORTS, min_share: float = MIN_SHARE) -> DataFrame:
    """Sets of two or more abnormal readings that occur together on at least
    ``min_reports`` reports and on ``min_share`` of the reports with any.

    ``tested_reports`` counts the reports on which all types of a pattern were
    measured.  For that, reports with the same types are combined first, and each
    meets only the patterns that hold one of its types as their rarest.
    """
    work_dir(t.biomarkers.sparkSession)
    abnormal = F.col("result_status").isin("Below Normal", "Above Normal")
    item = F.concat_ws(" ", "biomarker_type_id", "result_status")
    # a report's sets are bounded by the catalog
    reports = (enriched_results(t).groupBy("test_id")
               .agg(F.collect_set(F.when(abnormal, item)).alias("items"),
                    F.sort_array(F.collect_set("biomarker_type_id")).alias("types")).checkpoint())
    flagged = reports.where(F.size("items") > 0).select("items")
    total = flagged.count()
    columns = ("pattern string, items int, reports bigint, tested_reports bigint, share double")
    if not total:
        return reports.sparkSession.createDataFrame([], columns)
    needed = max(min_reports, ceil(min_share * total))
    # half a report less, so that rounding can't lift the count that is needed
    found = FPGrowth(itemsCol="items", minSupport=max(0.0, min(1.0, (needed - 0.5) / total))).fit(flagged)
    patterns = found.freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= needed)).select(
        F.array_join(F.sort_array("items"), " + ").alias("pattern"), F.size("items").alias("items"),
        F.col("freq").alias("reports"),
        F.array_distinct(F.transform("items", lambda i: F.substring_index(i, " ", 1).cast("bigint"))).alias("needs"))

    panels = reports.groupBy("types").agg(F.count(F.lit(1)).alias("n"))
    by_type = panels.select("n", "types", F.explode("types").alias("type"))
    seen = by_type.groupBy("type").agg(F.sum("n").alias("seen"))
    rarest = (patterns.select("pattern", "needs", F.explode("needs").alias("type")).join(seen, "type")
              .groupBy("pattern", "needs").agg(F.min_by("type", F.struct("seen", "type")).alias("type")))
    tested = (by_type.join(rarest, "type").where(F.size(F.array_except("needs", "types")) == 0)
              .groupBy("pattern").agg(F.sum("n").alias("tested_reports")))
    return patterns.join(tested, "pattern").select(
        "pattern", "items", "reports", "tested_reports",
        (F.col("reports") / F.col("tested_reports")).alias("share"))
