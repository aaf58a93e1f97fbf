"""Joined result views and per-user report ordering.

``enriched_results`` is the workhorse: results joined to their report, the
report's account and the catalog.  Joins run results -> catalog (broadcast,
the catalog is a bounded dimension) -> reports (shuffle on ``test_id``) ->
accounts (shuffle on ``user_id``, or broadcast when Spark measures a side as
small); without the account join the catalog comes last.  Views that keep
single results join accounts to the reports first, which are far fewer.  Repeated copies of a result are removed first, with a map-side
combine: whatever the number of copies of one result, each task ships at
most one of them, so even a result copied into a large share of all rows
never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.functions.expressions import result_status
from hemoflow.operators.staging import live_users, visible_tests
from hemoflow.sources.tables import Tables

INT_BIOMARKER_RESULTS_COLUMNS = [
    "user_id", "email", "first_name", "last_name", "test_id", "test_date", "lab_name",
    "biomarker_type_id", "loinc_code", "biomarker_name", "category", "value_numeric",
    "value_operator", "value_text", "unit", "flag", "result_status"]
BIOMARKER_TRENDS_COLUMNS = [
    "user_id", "email", "test_id", "test_date", "lab_name", "biomarker_type_id", "loinc_code",
    "display_name", "category", "value_numeric", "value_operator", "value_text", "unit", "flag"]
RESULT_COLUMNS = ["biomarker_id", "test_id", "biomarker_type_id", "value_numeric",
                  "value_operator", "value_text", "unit", "flag"]


def enriched_results(t: Tables, *, numeric_only: bool = False, any_status: bool = False,
                     results: DataFrame | None = None, tests: DataFrame | None = None,
                     user_cols: tuple[str, ...] = ("email", "first_name", "last_name"),
                     catalog_name: str = "biomarker_name", catalog_cols: tuple[str, ...] = (),
                     dedupe: bool = True, with_accounts: bool = True,
                     result_cols: tuple[str, ...] = (), test_cols: tuple[str, ...] = ()) -> DataFrame:
    """Distinct visible results with report, account and catalog details.

    A result is visible when its report is live and (unless ``any_status``)
    processed, the report's account is live, and its type is in the catalog.
    ``numeric_only`` keeps results with a number, filtering at the scan.
    Carries ``biomarker_id`` so callers can order same-day readings.  With
    ``dedupe=False``, and always for a streaming input (streams drop repeats
    with their own de-duplication state), repeated copies of a result are
    kept.  ``with_accounts=False`` leaves the account join, and its check that the
    account is live, to a caller that combines the results of an account first.
    ``result_cols`` and ``test_cols`` are further columns of results and reports.
    """
    res = (results if results is not None else t.biomarkers).select(*RESULT_COLUMNS, *result_cols)
    if numeric_only:
        res = res.where(F.col("value_numeric").isNotNull())
    if dedupe and not res.isStreaming:
        res = res.distinct()
    rep = tests if tests is not None else t.blood_tests
    rep = (rep.where(F.col("deleted_at").isNull()) if any_status else visible_tests(rep))
    rep = rep.select("test_id", "user_id", "test_date", "lab_name", *test_cols)
    types = t.catalog("biomarker_type_id", "loinc_code",
                      F.col("display_name").alias(catalog_name), "category", *catalog_cols)
    if with_accounts:
        # the catalog comes first, so that a skewed account join can be split
        joined = (res.join(types, "biomarker_type_id").join(rep, "test_id")
                  .join(live_users(t.users).select("user_id", *user_cols), "user_id"))
    else:
        joined = res.join(rep, "test_id").join(types, "biomarker_type_id")
    return joined.withColumn("result_status", result_status())


def single_results(t: Tables, *, numeric_only: bool = False,
                   details: tuple[str, ...] = ("email", "first_name", "last_name")) -> DataFrame:
    """The same rows as :func:`enriched_results`, for callers that don't group them by
    account: results meet reports that already have their account's ``details``, so they
    aren't shuffled by account."""
    reports = t.blood_tests.join(live_users(t.users).select("user_id", *details), "user_id")
    return enriched_results(t, numeric_only=numeric_only, tests=reports, test_cols=details, with_accounts=False)


def int_biomarker_results(t: Tables) -> DataFrame:
    """Visible results enriched with report, account and catalog details and
    a three-way status label from the lab flag."""
    return single_results(t).select(*INT_BIOMARKER_RESULTS_COLUMNS)


def biomarker_trends(t: Tables) -> DataFrame:
    """Denormalised results of live accounts on live reports of any status,
    for charting; no trend is computed."""
    return (enriched_results(t, any_status=True, user_cols=("email",),
                             catalog_name="display_name")
            .select(*BIOMARKER_TRENDS_COLUMNS))


def _newest_first(partition: str) -> Window:
    return (Window.partitionBy(partition)
            .orderBy(F.col("test_date").desc(), F.col("test_id").desc()))


def user_test_history(tests: DataFrame, user_ids: DataFrame | None = None) -> DataFrame:
    """Each user's live reports numbered 1 (newest) to n, by draw date then
    report id; ``user_ids`` limits the output to those users."""
    live = tests.where(F.col("deleted_at").isNull())
    if user_ids is not None:
        live = live.join(user_ids.select("user_id").distinct(), "user_id", "left_semi")
    return (live.select("user_id", "test_id", "test_date", "lab_name", "status")
            .withColumn("test_rank", F.row_number().over(_newest_first("user_id")).cast("long")))


def user_latest_tests(tests: DataFrame) -> DataFrame:
    """Each user's newest live report (latest draw date, then highest report
    id), whatever its status.

    A max-by aggregate rather than a window: it combines map-side, so a user
    with a very large number of reports costs one row per task in the
    shuffle.
    """
    live = tests.where(F.col("deleted_at").isNull())
    return (live.groupBy("user_id")
            .agg(F.max(F.struct("test_date", "test_id", "lab_name", "uploaded_at")).alias("_m"))
            .select("user_id", "_m.test_id", "_m.test_date", "_m.lab_name", "_m.uploaded_at"))


def recent_uploads(tests: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most recently uploaded reports, NULL upload times last.

    A top-k: each task keeps its own best ``k`` and only those reach the
    final sort, so the work stays distributed.
    """
    ordered = tests.select("test_id", "user_id", "uploaded_at", "test_date", "lab_name",
                           "status", "deleted_at")
    top = ordered.orderBy(F.col("uploaded_at").desc_nulls_last(), F.col("test_id").desc()).limit(k)
    w = Window.orderBy(F.col("uploaded_at").desc_nulls_last(), F.col("test_id").desc())
    return (top.withColumn("upload_rank", F.row_number().over(w).cast("long"))
            .select("upload_rank", "test_id", "user_id", "uploaded_at", "test_date", "lab_name",
                    "status", "deleted_at"))
