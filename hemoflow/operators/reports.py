"""Report-timing analyses that need more than one pass over a user's reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.operators.as_of import as_of_join
from hemoflow.sources.tables import Tables

# microseconds since 1970 on the clock of the upload, whatever the session's zone
_MICROS = ("unix_date(to_date(uploaded_at)) * 86400000000L + hour(uploaded_at) * 3600000000L"
           " + minute(uploaded_at) * 60000000L"
           " + cast(extract(SECOND FROM uploaded_at) * 1000000 AS bigint)")


def backdated_uploads(t: Tables) -> DataFrame:
    """Live reports uploaded after a newer draw of the same user had already
    been uploaded, with ``newer_before``, how many such newer reports exist.

    For a report r this counts reports s of the same user with a later draw
    date and an earlier upload: a two-dimensional dominance count.  It is
    computed exactly without pairing reports.  Each report gets the rank k of
    its draw date among the user's distinct draw dates (at most one per
    calendar day, so a bounded window).  For every bit level l, reports whose
    ranks agree above bit l form a block; within a block the ranks with bit
    l set are exactly the later draws of those with it clear.  One running
    count per block, ordered by upload time, counts the earlier uploads among
    the later draws; every qualifying pair is counted at exactly one level
    (the highest bit where the two ranks differ).  Rows grow by the number of
    levels, about log2 of the distinct draw days.
    """
    tests = (t.blood_tests
             .where(F.col("deleted_at").isNull() & F.col("uploaded_at").isNotNull())
             .select("test_id", "user_id", "test_date", "uploaded_at"))
    days = tests.select("user_id", "test_date").distinct()
    by_day = Window.partitionBy("user_id").orderBy("test_date")
    days = (days.withColumn("_k", F.row_number().over(by_day) - 1)
            .withColumn("_levels", F.count(F.lit(1)).over(Window.partitionBy("user_id"))))
    days = days.withColumn(
        "_levels", F.when(F.col("_levels") > 1,
                          F.ceil(F.log2(F.col("_levels").cast("double"))).cast("int"))
        .otherwise(F.lit(0)))
    ranked = tests.join(days, ["user_id", "test_date"])
    leveled = (ranked.where(F.col("_levels") > 0)
               .withColumn("_level", F.explode(F.sequence(F.lit(0), F.col("_levels") - 1)))
               .withColumn("_block", F.expr("shiftright(_k, _level + 1)"))
               .withColumn("_upper", F.expr("shiftright(_k, _level) & 1"))
               .withColumn("_up", F.expr(_MICROS)))
    w = (Window.partitionBy("user_id", "_level", "_block").orderBy("_up")
         .rangeBetween(Window.unboundedPreceding, -1))
    counted = leveled.withColumn("_earlier_later", F.sum("_upper").over(w))
    per_test = (counted.where(F.col("_upper") == 0)
                .groupBy("test_id", "user_id", "test_date", "uploaded_at")
                .agg(F.sum(F.coalesce("_earlier_later", F.lit(0))).alias("newer_before")))
    return per_test.where(F.col("newer_before") > 0)


def report_version_history(t: Tables) -> DataFrame:
    """Every state (status, lab and deletion time) that a report has had.

    Version 1 is the report as exported; each change from the feed that alters
    a value starts another, in the order in which changes were made.  Of changes
    made at one time the one with the highest id counts, chosen before rows meet
    by report.  ``valid_to`` is NULL for the state that holds now.
    """
    state = ["status", "lab_name", "deleted_at"]
    exported = t.blood_tests.select("test_id", *state).distinct()
    changes = (t.test_updates.groupBy("test_id", "changed_at")
               .agg(F.max_by(F.struct(*state), "update_id").alias("_state"))
               .join(exported.select("test_id").distinct(), "test_id", "left_semi"))
    steps = (exported.withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))
             .withColumn("_change", F.lit(0))
             .unionByName(changes.select("test_id", "_state.*", F.col("changed_at").alias("valid_from"),
                                         F.lit(1).alias("_change"))))
    in_time = Window.partitionBy("test_id").orderBy("_change", "valid_from")
    same = F.lit(True)
    for c in state:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(in_time))
    return (steps.withColumn("_same", same & (F.col("_change") == 1)).where(~F.col("_same"))
            .select("test_id", F.row_number().over(in_time).cast("long").alias("version"), *state,
                    "valid_from", F.lead("valid_from").over(in_time).alias("valid_to")))


def results_as_first_reported(t: Tables) -> DataFrame:
    """Every result with the state of its report at the time the result was stored.

    ``visible_then`` and ``visible_now`` tell whether the report showed its results
    then and whether it does now, so results that have appeared or vanished since
    stand out.  Results of unknown reports are left out.
    """
    visible = F.coalesce((F.col("status") == "processed") & F.col("deleted_at").isNull(), F.lit(False))
    every = (Window.partitionBy("test_id").orderBy("version")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    states = report_version_history(t).select(
        "test_id", "version", "status", "lab_name", "valid_from", visible.alias("visible_then"),
        F.last(visible).over(every).alias("visible_now"))
    stored = t.biomarkers.select("biomarker_id", "test_id", "created_at").distinct()
    return as_of_join(stored, states, "test_id", "created_at", "valid_from").select(
        "biomarker_id", "test_id", "created_at",
        *[f"state.{c}" for c in ("version", "status", "lab_name", "visible_then", "visible_now")])
