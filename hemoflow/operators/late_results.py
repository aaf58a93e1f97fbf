"""What late results change in the monthly refreshes of the trends mart.

A refresh runs at the start of each month.  A reading enters at the first refresh
after both its report's upload and its own creation, and is late if an earlier
refresh already held a newer reading of its series.  A late reading pushes every
older one a place back and may become the previous value of the next newer one.

No mart is rebuilt.  All late readings of a series and refresh act like the newest
of them, the mark: the older readings that it moves are those that entered before.
Marks cut a series into stretches; readings are counted for each stretch and
refresh, and each mark adds up the counts below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.operators.marts import SERIES, newest_first
from hemoflow.operators.results import enriched_results
from hemoflow.sources.tables import Tables


def late_result_impact(t: Tables) -> DataFrame:
    """Per refresh at which late readings enter: those of reports uploaded since the
    refresh before, all other ones, and the earlier readings and series whose
    previous value or position differs from what it would be without them."""
    tests = t.blood_tests.where("uploaded_at is not null")
    readings = enriched_results(t, numeric_only=True, tests=tests, user_cols=(), result_cols=("created_at",),
                                test_cols=("uploaded_at",))
    arrived = F.greatest("uploaded_at", "created_at")
    month = F.date_trunc("month", arrived)
    refresh = F.when(month == arrived, month).otherwise(F.add_months(month, 1)).cast("date")
    entered = readings.select(*SERIES, "test_date", "test_id", "biomarker_id", "value_numeric", "uploaded_at",
                              refresh.alias("refresh"))

    newer = newest_first().rowsBetween(Window.unboundedPreceding, -1)
    marked = (entered.withColumn("late", F.coalesce(F.min("refresh").over(newer) < F.col("refresh"), F.lit(False)))
              .withColumn("mark", F.col("late") & (F.row_number().over(newest_first(*SERIES, "refresh", "late")) == 1)))
    # 0 for the stretch above the newest mark; a mark ends the stretch that it is in
    above = F.sum(F.col("mark").cast("long")).over(newer)
    placed = marked.withColumn("stretch", F.coalesce(above, F.lit(0)))

    since = F.col("uploaded_at") > F.add_months("refresh", -1).cast("timestamp_ntz")
    late = (placed.where("late").groupBy("refresh")
            .agg(F.count(F.when(since, True)).alias("backdated_readings"),
                 F.count(F.when(~since, True)).alias("reprocessed_readings")))
    place = F.struct("test_date", "test_id", "biomarker_id")
    counts = placed.groupBy(*SERIES, "stretch", F.col("refresh").alias("since")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct(place.alias("place"), "value_numeric")).alias("newest"))
    marks = placed.where("mark").select(*SERIES, "refresh", F.col("stretch").alias("at"), "value_numeric")
    # the next newer reading had the newest of the older ones as its previous value
    below = (F.col("stretch") > F.col("at")) & (F.col("since") < F.col("refresh"))
    moved = (marks.join(counts, list(SERIES), "left").groupBy(*SERIES, "refresh", "value_numeric")
             .agg(F.coalesce(F.sum(F.when(below, F.col("n"))), F.lit(0)).alias("older"),
                  F.max(F.when(below, F.col("newest"))).alias("before"))
             .withColumn("changed", F.col("older") + F.when(
                 F.col("before.value_numeric").eqNullSafe(F.col("value_numeric")), 0).otherwise(1)))
    changed = moved.groupBy("refresh").agg(F.sum("changed").alias("changed_rows"),
                                           F.count(F.when(F.col("changed") > 0, True)).alias("changed_series"))
    return (late.join(changed, "refresh")
            .select(F.col("refresh").alias("refresh_date"), "backdated_readings", "reprocessed_readings",
                    "changed_rows", "changed_series"))
