"""Each check reports injected faults and passes their look-alikes.

The faulty rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hemoflow.operators import quality
from hemoflow.schema import SPECS
from hemoflow.sources.tables import Tables
from tests.fixtures import golden_tables

TS = dt.datetime(2024, 6, 1)


@pytest.fixture(scope="module")
def dirty(spark):
    t = golden_tables(spark)

    def add(name, rows):
        return t.table(name).unionByName(spark.createDataFrame(rows, SPECS[name].schema))

    users = add("users", [
        (1, "dup-id@example.test", "h", "A", "B", None, None, TS, TS, None),
        (5, "two@example.test", "h", "E", "F", None, "male", TS, TS, None),
        (6, "ONE@example.test", "h", "", "", None, None, TS, TS, None),
        (7, None, "h", None, None, None, None, TS, TS, None)])
    tests = add("blood_tests", [
        (40, 99, dt.date(2024, 1, 1), "Lab", TS, "f", "p", None, "done", TS, TS, None),
        (41, 2, None, "Lab", TS, "f", "p", None, None, TS, TS, None)])
    res = add("biomarkers", [
        (200, 999, 15, Decimal("1.00"), "~", None, "mg/dL", "high", TS),
        (201, 10, 77, None, "<<<", None, None, None, TS),
        (202, 20, 1, None, "<=  ", "", None, None, TS)])
    maps = add("biomarker_mappings", [
        (10, "Glucose, fasting", 15, None, Decimal("-0.01"), True, TS),
        (11, "x", 1, None, Decimal("1.01"), None, TS),
        (12, "y", 1, None, Decimal("1.00"), None, TS),
        (13, "z", 1, None, Decimal("0.00"), None, TS),
        (14, "w", 1, None, None, None, TS)])
    types = add("biomarker_types", [(20, None, None, "Unknown", None, None, None, None, TS, TS),
                                    (21, None, None, "Other", None, None, None, None, TS, TS)])
    return Tables.of(spark, users=users, blood_tests=tests, biomarkers=res,
                     biomarker_mappings=maps, biomarker_types=types)


def keys(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_unique(dirty):
    got = keys(quality.check_unique_keys(dirty), "table_name", "key_columns", "key_value")
    assert ("users", "user_id", "1") in got
    assert ("users", "email", "two@example.test") in got
    assert ("biomarker_mappings", "raw_name,biomarker_type_id", "Glucose, fasting | 15") in got
    assert not any(k[1] == "loinc_code" for k in got)
    assert ("users", "email", "one@example.test") not in got


def test_not_null(dirty):
    got = keys(quality.check_not_null(dirty), "table_name", "column_name", "row_key")
    assert ("users", "email", 7) in got and ("blood_tests", "test_date", 41) in got
    assert not any(k[2] == 6 for k in got)


def test_relationships(dirty):
    got = keys(quality.check_relationships(dirty), "child_table", "child_column", "row_key")
    assert ("blood_tests", "user_id", 40) in got
    assert ("biomarkers", "test_id", 200) in got
    assert ("biomarkers", "biomarker_type_id", 201) in got
    assert not any(k[2] in (20, 107) for k in got)


def test_accepted_values(dirty):
    got = keys(quality.check_accepted(dirty), "column_name", "row_key", "bad_value")
    assert ("gender", 5, "male") in got and ("status", 40, "done") in got
    assert not any(k[1] in (3, 32) for k in got)


def test_result_codes(dirty):
    assert quality.check_result_codes(dirty.biomarkers).count() == 0
    got = keys(quality.check_result_codes(dirty.biomarkers, strict=True), "biomarker_id",
               "bad_value")
    assert (200, "~") in got and (200, "high") in got


def test_confidence_range(dirty):
    assert keys(quality.check_confidence_range(dirty), "mapping_id") == {(10,), (11,)}


def test_value_present(dirty):
    assert keys(quality.check_value_present(dirty), "biomarker_id") == {(201,)}


def test_lengths(dirty):
    got = keys(quality.check_lengths(dirty), "table_name", "column_name", "row_key")
    assert ("biomarkers", "value_operator", 201) in got
    assert ("biomarkers", "value_operator", 202) not in got


def test_decimal_fit(spark):
    rows = [(1, "99999999.995"), (2, "abc"), (3, "1.005"), (4, "7,2"), (5, "1,250"),
            (6, "1e3"), (7, "  4.10 "), (8, "<5"), (9, ">= 1000"), (10, ""), (11, None),
            (12, "-99999999.994"), (13, "00000000099999999.99"), (14, "1.2.3"),
            (15, "123456789"), (16, "Negative")]
    lines = spark.createDataFrame(rows, "line_id bigint, raw_value string").withColumn(
        "test_id", F.lit(1).cast("long"))
    got = {r.line_id: r.reason for r in
           quality.check_decimal_fit(Tables.of(spark, extracted_results=lines)).collect()}
    assert got == {1: "too_large", 4: "unparsable", 5: "unparsable", 6: "unparsable",
                   14: "unparsable", 15: "too_large"}
