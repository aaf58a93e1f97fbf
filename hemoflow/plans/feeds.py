"""Jobs that apply incoming feeds to the tables and keep what they did.

Each job reads the current table state (the latest committed version in the
store, or the raw table when the store has none), computes the new state
set-wise, writes it as a new version, and records enough to make a rerun
harmless: the change feed remembers each report's applied change, erasure
requests keep their outcomes, and ingestion keeps every committed run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

from hemoflow.functions.expressions import strip_ws
from hemoflow.operators.changes import ConstraintViolation, assign_ids, cascade_delete, restrict_delete
from hemoflow.operators.ingest import standardize_lines
from hemoflow.schema import BIOMARKERS, BLOOD_TESTS
from hemoflow.session import work_dir
from hemoflow.sources.store import TableStore
from hemoflow.sources.tables import Tables

APPLIED_SCHEMA = StructType([StructField("test_id", LongType()),
                             StructField("changed_at", TimestampNTZType()),
                             StructField("update_id", LongType()),
                             StructField("status", StringType()),
                             StructField("lab_name", StringType()),
                             StructField("deleted_at", TimestampNTZType()),
                             StructField("applied_at", TimestampNTZType())])


def apply_test_updates(t: Tables, store: TableStore, now: str) -> DataFrame:
    """Merge the report change feed into ``blood_tests``.

    Per report the change with the latest ``changed_at`` (ties to the higher
    ``update_id``) wins, chosen with a map-side combined aggregate so busy
    reports do not concentrate rows.  It sets status, lab and deletion time
    (NULL included) and stamps ``updated_at`` with the time it was first
    applied.  The changes applied so far are kept and laid over the reports as
    they are now, so batches in any order converge, a rerun changes nothing
    and new or replaced reports are never lost.  Changes for unknown reports
    are quarantined.  Returns the new state of every report.
    """
    applied = store.read_or("applied_updates", t.spark.createDataFrame([], APPLIED_SCHEMA))
    feed = t.test_updates.distinct()
    known = t.blood_tests.select("test_id")
    store.write("quarantined_updates", feed.join(known, "test_id", "left_anti"))
    values = ["changed_at", "update_id", "status", "lab_name", "deleted_at"]
    offered = (feed.join(known, "test_id", "left_semi").select("test_id", *values)
               .withColumn("applied_at", F.lit(now).cast("timestamp_ntz")))
    # of equal changes, the one applied first stays
    order = F.struct("changed_at", "update_id", -F.unix_micros(F.col("applied_at").cast("timestamp")))
    ledger = store.write("applied_updates", applied.unionByName(offered).groupBy("test_id").agg(
        F.max_by(F.struct(*values, "applied_at"), order).alias("_w")).select("test_id", "_w.*"))
    change = ledger.select("test_id", F.struct(
        "status", "lab_name", "deleted_at", F.col("applied_at").alias("updated_at")).alias("_new"))
    merged = t.blood_tests.join(change, "test_id", "left").select(*[
        F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
        if c in ("status", "lab_name", "deleted_at", "updated_at") else F.col(c)
        for c in BLOOD_TESTS.columns])
    return store.write("blood_tests", merged, ["test_id"])


OUTCOME_SCHEMA = StructType([StructField("request_id", LongType()),
                             StructField("user_id", LongType()),
                             StructField("outcome", StringType()),
                             StructField("tests_removed", LongType()),
                             StructField("results_removed", LongType())])
ERASED = "array<struct<user_id:bigint,email_sha256:string>>"


def apply_erasure_requests(t: Tables, store: TableStore) -> DataFrame:
    """Remove the accounts named by erasure requests with all their reports
    and results, and report each request's outcome.

    A request matches accounts whose email equals the request's email with
    surrounding white space removed (otherwise exact).  Requests are taken in
    ``requested_at`` order, ties by id: the first one matching an account
    erases it; later ones are ``already_erased``.

    Outcomes, counts and the erased accounts (with a hash of their email) are
    recorded in one write before anything is removed, and what to remove is
    read from that record.  So a run stopped at any point is finished by the
    next one with the same outcomes, nothing is erased twice, and an account
    that comes back with replaced input is removed again.
    """
    work_dir(t.spark)
    ledger = store.read_or("erasure_outcomes", t.spark.createDataFrame([], OUTCOME_SCHEMA)
                           .withColumn("erased", F.lit(None).cast(ERASED)))
    erased_before = ledger.select(F.explode("erased").alias("e")).select("e.*")
    users = t.users.join(erased_before.select("user_id"), "user_id", "left_anti")
    requests = (t.erasure_requests.join(ledger.select("request_id"), "request_id", "left_anti")
                .select("request_id", "requested_at", strip_ws("email").alias("_key")).checkpoint())
    live = requests.join(users.select("user_id", "email"),
                         F.col("_key") == F.col("email")).checkpoint()
    gone = requests.join(erased_before, F.sha2(F.col("_key"), 256) == F.col("email_sha256"))
    first = (live.groupBy("user_id").agg(
        F.min(F.struct("requested_at", "request_id")).alias("_first"), F.first("email").alias("_email"))
             .select("user_id", F.col("_first.request_id").alias("_eraser"),
                     F.sha2("_email", 256).alias("email_sha256")).checkpoint())
    leaving = first.select("user_id").unionByName(erased_before.select("user_id"))
    reports = store.write("erased_reports", t.blood_tests.select("test_id", "user_id")
                          .join(leaving, "user_id", "left_semi"))
    tests = reports.join(first.select("user_id"), "user_id", "left_semi")
    test_counts = tests.groupBy("user_id").agg(F.count(F.lit(1)).alias("_tests"))
    result_counts = (t.biomarkers.select("biomarker_id", "test_id").join(tests, "test_id")
                     .distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("_results")))
    erasing = (first.join(test_counts, "user_id", "left").join(result_counts, "user_id", "left")
               .groupBy(F.col("_eraser").alias("request_id"))
               .agg(F.min("user_id").alias("_erased_user"),
                    F.sum(F.coalesce("_tests", F.lit(0))).alias("tests_removed"),
                    F.sum(F.coalesce("_results", F.lit(0))).alias("results_removed"),
                    F.collect_list(F.struct("user_id", "email_sha256")).alias("erased")))
    matched = (live.select("request_id", "user_id").unionByName(gone.select("request_id",
                                                                           "user_id"))
               .groupBy("request_id").agg(F.min("user_id").alias("_any_user")))
    outcomes = (requests.select("request_id").join(erasing, "request_id", "left")
                .join(matched, "request_id", "left")
                .select("request_id",
                        F.coalesce("_erased_user", "_any_user").alias("user_id"),
                        F.when(F.col("_erased_user").isNotNull(), "erased")
                        .when(F.col("_any_user").isNotNull(), "already_erased")
                        .otherwise("no_match").alias("outcome"),
                        F.coalesce("tests_removed", F.lit(0)).cast("long").alias("tests_removed"),
                        F.coalesce("results_removed", F.lit(0)).cast("long")
                        .alias("results_removed"), "erased"))
    ledger = store.write("erasure_outcomes", ledger.unionByName(outcomes))
    erased = ledger.select(F.explode("erased").alias("e")).select("e.user_id")
    left = cascade_delete({name: t.table(name) for name in ("biomarkers", "blood_tests", "users")},
                          "users", erased, reports)
    for name, rows in left.items():
        store.write(name, rows)
    return ledger.select(*OUTCOME_SCHEMA.fieldNames())


RETIRE_COLUMNS = ["biomarker_type_id", "display_name", "result_refs", "mapping_refs", "deleted"]


def retire_biomarker_types(t: Tables, store: TableStore) -> DataFrame:
    """Delete catalog types without a category in one all-or-nothing step:
    if any of them is still used by a result or a mapping, none is deleted.
    Reports the references per requested type."""
    catalog = t.biomarker_types
    requested = catalog.where(F.col("category").isNull()).select("biomarker_type_id",
                                                                 "display_name")
    ids = requested.select("biomarker_type_id")
    result_refs = (t.biomarkers.join(ids, "biomarker_type_id", "left_semi")
                   .groupBy("biomarker_type_id")
                   .agg(F.count_distinct("biomarker_id").alias("result_refs")))
    mapping_refs = (t.biomarker_mappings.join(ids, "biomarker_type_id", "left_semi")
                    .groupBy("biomarker_type_id").agg(F.count(F.lit(1)).alias("mapping_refs")))
    refs = (requested.join(result_refs, "biomarker_type_id", "left")
            .join(mapping_refs, "biomarker_type_id", "left")
            .select("biomarker_type_id", "display_name",
                    F.coalesce("result_refs", F.lit(0)).alias("result_refs"),
                    F.coalesce("mapping_refs", F.lit(0)).alias("mapping_refs")))
    tables = {name: t.table(name) for name in ("biomarker_types", "biomarkers", "biomarker_mappings")}
    try:
        store.write("biomarker_types", restrict_delete(tables, ids)["biomarker_types"])
        blocked = False
    except ConstraintViolation:
        blocked = True
    return store.write("retired_types", refs.withColumn("deleted", F.lit(not blocked)))


INGEST_SCHEMA = StructType([
    StructField("line_id", LongType()), StructField("test_id", LongType()),
    StructField("line_no", IntegerType()), StructField("biomarker_id", LongType()),
    StructField("biomarker_type_id", LongType()), StructField("value_numeric", DecimalType(10, 2)),
    StructField("value_operator", StringType()), StructField("value_text", StringType()),
    StructField("unit", StringType()), StructField("flag", StringType()),
    StructField("outcome", StringType()), StructField("extracted_at", TimestampNTZType()),
    StructField("created_at", TimestampNTZType())])
INGEST_COLUMNS = [f.name for f in INGEST_SCHEMA.fields if f.name not in ("extracted_at", "created_at")]


def ingest_extracted_results(t: Tables, store: TableStore, now: str) -> DataFrame:
    """Load extracted report lines as results and set aside the rest.

    New loaded lines get ids above the largest existing result id, in line
    order, and are committed as one append-only batch; a loaded line is never
    loaded again.  The other lines and their outcomes replace the quarantine, and
    each run tries them anew, since their report or a mapping for their name may
    have arrived.  Returns the outcome of every counted line.
    """
    spark = t.spark
    work_dir(spark)
    lines = standardize_lines(t, t.extracted_results).checkpoint()
    done = store.read_appended("loaded_lines", INGEST_SCHEMA)
    fresh = (lines.join(done.select("line_id"), "line_id", "left_anti")
             .withColumn("created_at", F.lit(now).cast("timestamp_ntz")))
    top = (t.biomarkers.select("biomarker_id").unionByName(done.select("biomarker_id"))
           .agg(F.max("biomarker_id")).first()[0]) or 0
    loaded = (assign_ids(fresh.where(F.col("outcome") == "loaded"), ["line_id"], int(top), "biomarker_id")
              .select(*INGEST_SCHEMA.fieldNames()).checkpoint())
    too_wide = loaded.where((F.length("unit") > 20) | (F.length("flag") > 20)
                            | (F.length("value_text") > 100) | (F.length("value_operator") > 2))
    if too_wide.limit(1).count():
        raise ConstraintViolation("loaded results exceed column widths", too_wide)
    if not loaded.isEmpty():
        store.append("loaded_lines", loaded)
    others = store.write("quarantined_lines", fresh.where(F.col("outcome") != "loaded").withColumn(
        "biomarker_id", F.lit(None).cast("long")).select(*INGEST_SCHEMA.fieldNames()))
    everything = store.read_appended("loaded_lines", INGEST_SCHEMA).unionByName(others)
    return (everything.join(lines.select("line_id"), "line_id", "left_semi")
            .select(*INGEST_COLUMNS))


def loaded_results(store: TableStore) -> DataFrame:
    """Results that ingestion holds, in the ``biomarkers`` layout.  A report line
    that was read again counts with its latest reading only, even if that one was
    set aside."""
    runs = store.read_appended("loaded_lines", INGEST_SCHEMA).unionByName(
        store.read_or("quarantined_lines", store.spark.createDataFrame([], INGEST_SCHEMA)))
    values = [c for c in runs.columns if c not in ("test_id", "line_no")]
    latest = (runs.groupBy("test_id", "line_no")
              .agg(F.max_by(F.struct(*values), F.struct("extracted_at", "line_id")).alias("_r"))
              .select("test_id", "line_no", "_r.*"))
    return latest.where(F.col("outcome") == "loaded").select(*BIOMARKERS.columns)


def with_loaded_results(t: Tables, store: TableStore) -> Tables:
    """``t`` with the ingested results among its ``biomarkers``, for the marts
    and every other job to read.  They are stored as ``loaded_results``, so that readers
    don't search for each line's latest reading again."""
    return t.replace(biomarkers=t.biomarkers.select(*BIOMARKERS.columns)
                     .unionByName(store.write("loaded_results", loaded_results(store))))
