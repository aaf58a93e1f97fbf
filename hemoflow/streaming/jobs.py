"""Streaming versions of the per-result jobs.

Results (or reports, feed changes, extracted lines) are read as a stream and
logged with their ids only.  What may change later, such as a report's status, an
account's email or a mapping, is joined when the result is read, so rows that
arrive before their report are not lost and the answer is always current.  Each job
keeps its log in its store and can be stopped and restarted at any point: Spark's
checkpoint tracks which input was consumed, the batch log keeps each batch once,
and every merge is order-independent, so the final table does not depend on arrival
order or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from hemoflow.functions.expressions import is_flagged
from hemoflow.operators.ingest import latest_lines, standardize_lines
from hemoflow.operators.marts import ACCOUNT, SUMMARY_COLUMNS, summary_of
from hemoflow.operators.results import RESULT_COLUMNS, enriched_results
from hemoflow.operators.staging import live_users, visible_tests
from hemoflow.schema import SPECS
from hemoflow.sources.store import TableStore
from hemoflow.sources.tables import Tables
from hemoflow.streaming.runner import BatchLog, latest_per_key, run_until_caught_up

LONG, STR, DATE, TS = LongType(), StringType(), DateType(), TimestampNTZType()


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t) for n, t in cols])


def _of(table: str, columns: list[str]) -> StructType:
    return StructType([SPECS[table].schema[c] for c in columns])


RESULT_SCHEMA = _of("biomarkers", RESULT_COLUMNS)
ALERT_COLUMNS = ["biomarker_id", "user_id", "email", "test_id", "test_date", "biomarker_type_id",
                 "biomarker_name", "value_numeric", "value_operator", "unit", "flag", "result_status"]


def stream_abnormal_alerts(t: Tables, results: DataFrame, store: TableStore) -> DataFrame:
    """One alert per visible result flagged exactly high or low, however
    often it arrives: the stream drops repeated result ids with state kept
    in the checkpoint, and the batch log delivers each batch once.

    Every id seen is kept, so a repeat is caught however late it comes.  An alert
    shows once its report is visible."""
    log = BatchLog(store, "alerts", RESULT_SCHEMA)
    flagged = results.where(is_flagged()).select(*RESULT_COLUMNS).dropDuplicates(["biomarker_id"])
    run_until_caught_up(flagged, store, "alerts", lambda df, bid: log.commit(bid, df))
    return enriched_results(t, results=log.read(), dedupe=False).select(*ALERT_COLUMNS)


def stream_latest_values(t: Tables, results: DataFrame, store: TableStore) -> DataFrame:
    """Each series' newest numeric reading by (draw date, report, result);
    an older reading arriving late never replaces a newer one.

    Each batch logs the newest reading of every type on every report, which is all
    that can be the newest of a series."""
    log = BatchLog(store, "latest_values", RESULT_SCHEMA)
    newest = lambda rows: latest_per_key(rows.select(*RESULT_COLUMNS), ["test_id", "biomarker_type_id"],
                                         ["biomarker_id"])
    run_until_caught_up(results.where(F.col("value_numeric").isNotNull()), store, "latest_values",
                        lambda batch, batch_id: log.commit(batch_id, newest(batch)))
    columns = ["user_id", "biomarker_type_id", "test_id", "test_date", "value_numeric", "unit", "flag"]
    visible = enriched_results(t, results=newest(log.read()), dedupe=False).select("biomarker_id", *columns)
    return latest_per_key(visible, ["user_id", "biomarker_type_id"],
                          ["test_date", "test_id", "biomarker_id"]).select(*columns)


STATUS_SCHEMA = _schema(("test_id", LONG), ("changed_at", TS), ("update_id", LONG),
                        ("status", STR), ("lab_name", STR), ("deleted_at", TS))


def _winning_changes(log: DataFrame) -> DataFrame:
    return latest_per_key(log.select(*STATUS_SCHEMA.fieldNames()), ["test_id"], ["changed_at", "update_id"])


def stream_test_status(t: Tables, updates: DataFrame, store: TableStore) -> DataFrame:
    """Current status, lab and deletion time of every changed, existing
    report; the winning change is the latest ``changed_at`` (ties to the
    higher update id) whatever the arrival order.  Changes for reports that are not
    known yet wait in the log (see :func:`quarantined_status_changes`)."""
    log = BatchLog(store, "test_status", STATUS_SCHEMA)
    run_until_caught_up(updates, store, "test_status",
                        lambda batch, batch_id: log.commit(batch_id, _winning_changes(batch)))
    return (_winning_changes(log.read()).join(t.blood_tests.select("test_id"), "test_id", "left_semi")
            .select("test_id", "status", "lab_name", "deleted_at", "changed_at", "update_id"))


def quarantined_status_changes(t: Tables, store: TableStore) -> DataFrame:
    """The winning changes of reports that do not exist."""
    log = BatchLog(store, "test_status", STATUS_SCHEMA)
    return _winning_changes(log.read()).join(t.blood_tests.select("test_id"), "test_id", "left_anti")


UPLOADS_SCHEMA = _schema(("upload_day", DATE), ("lab_name", STR), ("uploads", LONG),
                         ("live_uploads", LONG), ("batch", LONG))


def stream_daily_uploads_by_lab(t: Tables, tests: DataFrame, store: TableStore) -> DataFrame:
    """Reports per lab and calendar day of upload, counted as they stream in.

    A streaming aggregation holds one running count per (day, lab), without a
    watermark, so a report arriving long after its day still revises that day;
    the state is one row per lab and day, small whatever the volume.
    Each batch logs the updated counts; the newest logged value per key is
    current.
    """
    log = BatchLog(store, "daily_uploads", UPLOADS_SCHEMA)
    uploaded = tests.where(F.col("uploaded_at").isNotNull())
    counts = (uploaded.groupBy(F.to_date("uploaded_at").alias("upload_day"), "lab_name")
              .agg(F.count(F.lit(1)).alias("uploads"),
                   F.count(F.when(F.col("deleted_at").isNull(), True)).alias("live_uploads")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.commit(batch_id, batch.withColumn("batch", F.lit(batch_id).cast("long")))

    run_until_caught_up(counts, store, "daily_uploads", handle, output_mode="update")
    merged = latest_per_key(log.read().withColumn("_day", F.coalesce(
        F.col("upload_day").cast("string"), F.lit(""))), ["_day", "lab_name"], ["batch"])
    return merged.select("upload_day", "lab_name", "uploads", "live_uploads")


def stream_extracted_ingest(t: Tables, lines: DataFrame, store: TableStore) -> DataFrame:
    """Standardised results for extracted lines as they are read.  Per
    (report, line) the newest reading decides the values and outcome, so a
    re-read line replaces its earlier result; lines that do not load keep
    their outcome (the quarantine) until their report or name is known."""
    log = BatchLog(store, "extracted_ingest", SPECS["extracted_results"].schema)
    run_until_caught_up(lines, store, "extracted_ingest",
                        lambda batch, batch_id: log.commit(batch_id, latest_lines(batch)))
    return standardize_lines(t, log.read()).select(
        "test_id", "line_no", "line_id", "biomarker_type_id", "value_numeric", "value_operator",
        "value_text", "unit", "flag", "outcome")


SUMMARY_LOG_SCHEMA = _schema(("test_id", LONG), ("biomarker_type_id", LONG), ("flagged", LONG))


def stream_user_summary(t: Tables, results: DataFrame, store: TableStore) -> DataFrame:
    """The per-user summary kept current as results arrive.

    The stream drops repeated result ids, with state kept in the checkpoint, and
    each batch logs how many flagged results every type has on every report.  The
    summary adds these up, so it costs a row per report, type and batch, and equals
    the full rebuild whatever the batching."""
    log = BatchLog(store, "user_summary", SUMMARY_LOG_SCHEMA)
    once = (results.select("biomarker_id", "test_id", "biomarker_type_id", is_flagged().cast("long").alias("flagged"))
            .dropDuplicates(["biomarker_id"]))
    combined = lambda rows: rows.groupBy("test_id", "biomarker_type_id").agg(F.sum("flagged").alias("flagged"))
    run_until_caught_up(once, store, "user_summary",
                        lambda batch, batch_id: log.commit(batch_id, combined(batch)))
    rows = (combined(log.read()).join(t.catalog("biomarker_type_id"), "biomarker_type_id")
            .join(visible_tests(t.blood_tests).select("test_id", "user_id", "test_date"), "test_id"))
    return (summary_of(rows, ("user_id",), F.col("flagged"))
            .join(live_users(t.users).select(*ACCOUNT), "user_id").select(*SUMMARY_COLUMNS))
