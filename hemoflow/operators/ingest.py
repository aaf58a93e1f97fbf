"""Turning lines read from report text into standardised results.

Only the newest reading of a report line counts: per (test_id, line_no) the
line with the latest ``extracted_at``, ties to the higher ``line_id``.  Its
name is standardised to a catalog type, its printed value split into
operator, number or text, and its unit and flag trimmed.  Each line gets an
outcome: ``loaded`` or the first problem that stops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.functions.expressions import strip_ws
from hemoflow.functions.parsing import (exceeds_two_place_range, is_plain_decimal, two_place_value,
                                        value_operator, value_rest)
from hemoflow.operators.lookups import standardize_names
from hemoflow.sources.tables import Tables

LINE_COLUMNS = ["line_id", "test_id", "line_no", "biomarker_type_id", "value_numeric",
                "value_operator", "value_text", "unit", "flag", "outcome"]
MAX_UNIT, MAX_FLAG, MAX_TEXT = 20, 20, 100


def latest_lines(lines: DataFrame) -> DataFrame:
    """The newest reading of each (test_id, line_no): latest ``extracted_at``,
    ties to the higher ``line_id`` (exact repeated rows tie on everything).

    A max-by aggregate, combined map-side, so a line read very many times
    costs one row per task in the shuffle."""
    values = [c for c in lines.columns if c not in ("test_id", "line_no", "extracted_at",
                                                    "line_id")]
    return (lines.groupBy("test_id", "line_no")
            .agg(F.max(F.struct("extracted_at", "line_id", *values)).alias("_m"))
            .select("test_id", "line_no", "_m.*")
            .select(*lines.columns))


def _blank_to_null(c: str) -> F.Column:
    v = strip_ws(c)
    return F.when(v != "", v)


def standardize_lines(t: Tables, lines: DataFrame) -> DataFrame:
    """Standardised values and an outcome for each counted line."""
    current = latest_lines(lines)
    names = standardize_names(t, current.select("raw_name")).select("raw_name",
                                                                   "biomarker_type_id")
    known_tests = t.blood_tests.select(F.col("test_id").alias("_known")).distinct()
    raw = strip_ws("raw_value")
    rest = value_rest("raw_value")
    numeric = is_plain_decimal(rest)
    parsed = (current.join(names, "raw_name", "left")
              .join(known_tests, F.col("test_id") == F.col("_known"), "left")
              .withColumn("_numeric", F.coalesce(numeric, F.lit(False)))
              .withColumn("_too_large", F.col("_numeric") & exceeds_two_place_range(rest))
              .withColumn("value_operator", F.when(F.col("_numeric"), value_operator("raw_value")))
              .withColumn("value_numeric",
                          F.when(F.col("_numeric") & ~F.col("_too_large"), two_place_value(rest)))
              .withColumn("value_text", F.when(~F.col("_numeric") & (raw != ""), raw))
              .withColumn("unit", _blank_to_null("raw_unit"))
              .withColumn("flag", _blank_to_null("raw_flag")))
    too_long = ((F.length("unit") > MAX_UNIT) | (F.length("flag") > MAX_FLAG)
                | (F.length("value_text") > MAX_TEXT))
    outcome = (F.when(F.col("_known").isNull(), "unknown_test")
               .when(F.col("biomarker_type_id").isNull(), "unknown_name")
               .when(F.coalesce(raw, F.lit("")) == "", "no_value")
               .when(F.col("_too_large"), "too_large")
               .when(F.coalesce(too_long, F.lit(False)), "too_long")
               .otherwise("loaded"))
    return parsed.withColumn("outcome", outcome).select(
        "line_id", "test_id", "line_no", "biomarker_type_id", "value_numeric", "value_operator",
        "value_text", "unit", "flag", "outcome", "raw_name", "extracted_at")
