"""Reading result lines again from the stored text of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.operators.lookups import standardize_names
from hemoflow.sources.tables import Tables

_BOUND = r"([0-9]{1,8}(?:\.[0-9]{1,2})?)"
#: Name, value, optional unit and reference range; the shortest name that fits.
RESULT_LINE = (r"(?s)^([^\s](?:.*?[^\s])??) {2,}([0-9]{1,8}\.[0-9]{2}) +(?:([^ ]+) +)?ref "
               + _BOUND + "-" + _BOUND + r"\z")


def result_lines(tests: DataFrame) -> DataFrame:
    """Every line of ``raw_text`` that states a result: test_id, line_no (all lines
    count, from 1), raw_name, value_numeric, unit (NULL if there is none), ref_low
    and ref_high."""
    lines = (tests.where(F.col("raw_text").contains("ref ")).select("test_id", F.posexplode(F.split("raw_text", "\n")))
             .where(F.col("col").contains("ref ") & F.col("col").rlike(RESULT_LINE)))
    part = lambda k: F.regexp_extract("col", RESULT_LINE, k)
    value = lambda k: part(k).cast("decimal(10,2)")
    return lines.select("test_id", (F.col("pos") + 1).alias("line_no"), part(1).alias("raw_name"),
                        value(2).alias("value_numeric"), F.nullif(part(3), F.lit("")).alias("unit"),
                        value(4).alias("ref_low"), value(5).alias("ref_high"))


def reprocess_report_texts(t: Tables) -> DataFrame:
    """The result lines of all stored texts with the catalog type of their name.

    Names are looked up once each; few differ, however many lines there are."""
    lines = result_lines(t.blood_tests)
    types = standardize_names(t, lines.select("raw_name")).select("raw_name", "biomarker_type_id", "match_kind")
    return lines.join(types, "raw_name", "left").select(
        "test_id", "line_no", "raw_name", "value_numeric", "unit", "ref_low", "ref_high", "biomarker_type_id",
        "match_kind")
