"""A small hand-checkable dataset with known answers.

Users: 1 active, 2 soft-deleted, 3 active with NULL names, 4 active with no
reports.  Reports and results are chosen so each rule has a visible effect
(same-day reports, a soft-deleted report, a NULL status, a text-only result,
an operator, several flag spellings, mixed units).  All values are made up
for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from hemoflow.schema import SPECS
from hemoflow.sources.tables import Tables

D = dt.date
TS = dt.datetime(2024, 6, 1, 0, 0, 0)
DEL = dt.datetime(2024, 6, 2, 0, 0, 0)


def _users():
    return [
        (1, "one@example.test", "hash1", "Ann", "One", D(1980, 1, 1), "Female", TS, TS, None),
        (2, "two@example.test", "hash2", "Bob", "Two", D(1970, 2, 2), "Male", TS, TS, DEL),
        (3, "three@example.test", "hash3", None, None, D(1990, 3, 3), None, TS, TS, None),
        (4, "four@example.test", "hash4", "Dee", "Four", None, "Other", TS, TS, None),
    ]


def _tests():
    rows = [(10, 1, D(2024, 1, 1), "processed", None), (11, 1, D(2024, 2, 1), "processed", None),
            (12, 1, D(2024, 3, 1), "processed", None), (13, 1, D(2024, 3, 1), "processed", None),
            (14, 1, D(2024, 4, 1), "pending", None), (15, 1, D(2024, 5, 1), "processed", DEL),
            (20, 2, D(2024, 1, 15), "processed", None), (30, 3, D(2024, 1, 20), "processed", None),
            (31, 3, D(2024, 2, 20), "processed", None), (32, 3, D(2024, 2, 20), None, None)]
    return [(tid, uid, d, "Lab A", dt.datetime.combine(d, dt.time()) + dt.timedelta(days=2),
             f"r{tid}.pdf", f"reports/{uid}", None, status, TS, TS, deleted)
            for tid, uid, d, status, deleted in rows]


def _results():
    n = Decimal
    rows = [(100, 10, 15, n("90.00"), None, None, "mg/dL", "Normal"),
            (101, 11, 15, None, None, "Hemolyzed", None, "Abnormal"),
            (102, 12, 15, n("110.00"), None, None, "mg/dL", "H"),
            (103, 13, 15, n("5.50"), None, None, "mmol/L", None),
            (104, 10, 1, n("13.50"), "<", None, "g/dL", "Low"),
            (105, 14, 15, n("200.00"), None, None, "mg/dL", "High"),
            (106, 15, 15, n("300.00"), None, None, "mg/dL", "High"),
            (107, 20, 1, n("14.00"), None, None, "g/dL", "Normal"),
            (108, 30, 1, None, ">", "Trace", None, "high")]
    return [r + (TS,) for r in rows]


def _types():
    rows = [(1, "718-7", "Hemoglobin [Mass/volume] in Blood", "Hemoglobin", "Complete Blood Count",
             "g/dL", ["Hgb", "HGB", "Hb", "Hemoglobin"]),
            (15, "2345-7", "Glucose [Mass/volume] in Serum or Plasma", "Glucose",
             "Metabolic Panel", "mg/dL", ["Blood Glucose", "Blood Sugar", "Glu"]),
            (19, "13457-7", "Cholesterol in LDL [Mass/volume] in Serum or Plasma",
             "LDL Cholesterol", "Lipid Panel", "mg/dL", ["LDL", "Bad Cholesterol"])]
    return [r + (None, TS, TS) for r in rows]


def _mappings():
    n = Decimal
    return [(1, "Glucose, fasting", 15, "2345-7", n("0.95"), True, TS),
            (2, "HGB total", 1, "718-7", n("0.80"), False, TS),
            (3, "HGB total", 15, None, None, None, TS)]


def golden_tables(spark: SparkSession) -> Tables:
    frames = {
        "users": spark.createDataFrame(_users(), SPECS["users"].schema),
        "blood_tests": spark.createDataFrame(_tests(), SPECS["blood_tests"].schema),
        "biomarkers": spark.createDataFrame(_results(), SPECS["biomarkers"].schema),
        "biomarker_types": spark.createDataFrame(_types(), SPECS["biomarker_types"].schema),
        "biomarker_mappings": spark.createDataFrame(_mappings(),
                                                    SPECS["biomarker_mappings"].schema),
    }
    return Tables.of(spark, **frames)
