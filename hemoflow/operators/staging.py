"""Staging models: the raw tables cleaned of soft-deleted rows and columns
that analytics should not see.

They copy values unchanged; no trimming or case folding happens here, so odd
values stay visible to the quality checks downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.functions.expressions import value_display

STG_USERS_COLUMNS = ["user_id", "email", "first_name", "last_name", "date_of_birth", "gender",
                     "created_at", "updated_at"]
STG_BLOOD_TESTS_COLUMNS = ["test_id", "user_id", "test_date", "lab_name", "uploaded_at",
                           "pdf_filename", "status"]
STG_BIOMARKERS_COLUMNS = ["biomarker_id", "test_id", "biomarker_type_id", "value_display",
                          "value_numeric", "value_operator", "value_text", "unit", "flag",
                          "created_at"]
STG_BIOMARKER_TYPES_COLUMNS = ["biomarker_type_id", "loinc_code", "loinc_long_name",
                               "display_name", "category", "typical_unit", "common_aliases",
                               "description"]


def live_users(users: DataFrame) -> DataFrame:
    return users.where(F.col("deleted_at").isNull())


def visible_tests(tests: DataFrame) -> DataFrame:
    """Reports that are not soft-deleted and whose status is exactly
    ``processed`` (NULL and other spellings are dropped)."""
    return tests.where(F.col("deleted_at").isNull() & (F.col("status") == "processed"))


def stg_users(users: DataFrame) -> DataFrame:
    """Active accounts without the password hash and deletion time."""
    return live_users(users).select(*STG_USERS_COLUMNS)


def stg_blood_tests(tests: DataFrame) -> DataFrame:
    """Processed, live reports without raw text, storage path and audit columns."""
    return visible_tests(tests).select(*STG_BLOOD_TESTS_COLUMNS)


def distinct_results(results: DataFrame) -> DataFrame:
    """One row per ``biomarker_id``.

    Rows repeated under one id are exact copies of one result (the feed can
    deliver a row twice), so removing equal rows is exact.  The distinct
    combines map-side, so many copies of one result never meet in one task.
    """
    return results.distinct()


def stg_biomarkers(results: DataFrame, text_fallback: bool = False) -> DataFrame:
    """Every distinct result with ``value_display``, the operator followed by
    the number (see :func:`value_display`)."""
    return (distinct_results(results)
            .withColumn("value_display", value_display(text_fallback=text_fallback))
            .select(*STG_BIOMARKERS_COLUMNS))


def value_display_with_text(results: DataFrame) -> DataFrame:
    """Staged results whose display falls back to the text result when there
    is no number."""
    return stg_biomarkers(results, text_fallback=True)


def stg_biomarker_types(types: DataFrame) -> DataFrame:
    """The whole catalog without its audit columns."""
    return types.select(*STG_BIOMARKER_TYPES_COLUMNS)
