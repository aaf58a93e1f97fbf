"""Bulk inserts, updates and soft deletes on the small fixture."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hemoflow.operators import changes
from hemoflow.schema import SPECS
from tests.fixtures import golden_tables

NOW = "2027-01-10 00:00:00"
STAMP = dt.datetime(2027, 1, 10)


@pytest.fixture(scope="module")
def state(spark):
    t = golden_tables(spark)
    return {n: t.table(n) for n in ("users", "blood_tests", "biomarkers", "biomarker_types",
                                    "biomarker_mappings")}


def test_defaults_fill_only_omitted_columns(spark):
    batch = spark.createDataFrame([(50, 1, dt.date(2024, 7, 1), "p", None)],
                                  "test_id bigint, user_id bigint, test_date date, "
                                  "pdf_storage_path string, status string")
    row = changes.apply_defaults(batch, SPECS["blood_tests"], NOW).first()
    assert row.uploaded_at == STAMP and row.created_at == STAMP and row.updated_at == STAMP
    assert row.status is None
    omitted = changes.apply_defaults(batch.drop("status"), SPECS["blood_tests"], NOW).first()
    assert omitted.status == "processed"


def test_insert_assigns_new_keys_and_checks(spark, state):
    # made-up accounts for the test
    batch = spark.createDataFrame([("new-a@example.test", "h"), ("new-b@example.test", "h")],
                                  "email string, password_hash string")
    out = changes.insert_rows(state, "users", batch, NOW, last_id=100, order_by=["email"])
    added = {r.email: r.user_id for r in out["users"].where("user_id > 100").collect()}
    assert added == {"new-a@example.test": 101, "new-b@example.test": 102}
    taken = spark.createDataFrame([(9, "one@example.test", "h")],
                                  "user_id bigint, email string, password_hash string")
    with pytest.raises(changes.ConstraintViolation):
        changes.insert_rows(state, "users", taken, NOW)
    orphan = spark.createDataFrame([(60, 99, dt.date(2024, 1, 1), "p")],
                                   "test_id bigint, user_id bigint, test_date date, "
                                   "pdf_storage_path string")
    with pytest.raises(changes.ConstraintViolation):
        changes.insert_rows(state, "blood_tests", orphan, NOW)


def test_update_sets_values_and_stamps_every_match(spark, state):
    edits = spark.createDataFrame([(10, None), (11, "failed")], "test_id bigint, status string")
    out = changes.update_rows(state, "blood_tests", edits, NOW)
    rows = {r.test_id: r for r in out["blood_tests"].collect()}
    assert rows[10].status is None and rows[11].status == "failed"
    assert rows[10].updated_at == STAMP and rows[12].updated_at != STAMP
    repeated = spark.createDataFrame([(10, "a"), (10, "b")], "test_id bigint, status string")
    with pytest.raises(changes.ConstraintViolation):
        changes.update_rows(state, "blood_tests", repeated, NOW)


def test_soft_delete_keeps_children(spark, state):
    keys = spark.createDataFrame([(1,)], "user_id bigint")
    out = changes.soft_delete(state, "users", keys, NOW)
    user = out["users"].where("user_id = 1").first()
    assert user.deleted_at == STAMP and user.updated_at == STAMP
    assert out["blood_tests"].where("user_id = 1").count() == 6
    assert out["users"].where(F.col("deleted_at").isNull()).count() == 2


@pytest.mark.parametrize("table, values", [
    ("users", {"user_id": 90, "email": "x" * 300, "password_hash": "h"}),
    ("users", {"user_id": 90, "email": "n@example.test", "password_hash": "h", "gender": "male"}),
    ("blood_tests", {"test_id": 90, "user_id": 1, "test_date": dt.date(2024, 1, 1),
                     "pdf_storage_path": "p", "status": "done"}),
    ("biomarkers", {"biomarker_id": 900, "test_id": 10, "biomarker_type_id": 1, "unit": "g"}),
    ("biomarker_mappings", {"mapping_id": 90, "raw_name": "r", "biomarker_type_id": 1,
                            "confidence_score": 2.0})])
def test_each_declared_rule_rejects_a_batch(spark, state, table, values):
    types = {f.name: f.dataType.simpleString() for f in SPECS[table].schema.fields}
    kinds = {k: "double" if isinstance(v, float) else types[k] for k, v in values.items()}
    batch = spark.createDataFrame([tuple(values.values())],
                                  ", ".join(f"{k} {t}" for k, t in kinds.items()))
    with pytest.raises(changes.ConstraintViolation):
        changes.insert_rows(state, table, batch, NOW)


def test_insert_beside_old_repeated_rows(spark, state):
    old = {**state, "biomarkers": state["biomarkers"].unionByName(state["biomarkers"])}
    batch = spark.createDataFrame([(900, 10, 1, "positive")], "biomarker_id bigint, test_id bigint, "
                                  "biomarker_type_id bigint, value_text string")
    out = changes.insert_rows(old, "biomarkers", batch, NOW)
    assert out["biomarkers"].where("biomarker_id = 900").count() == 1
