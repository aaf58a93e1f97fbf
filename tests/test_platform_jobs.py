"""Jobs that store tables: what they store, and what a stopped run leaves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hemoflow.operators import quality, results
from hemoflow.operators.late_results import late_result_impact
from hemoflow.operators.report_texts import result_lines
from hemoflow.plans import learned_mappings, nightly, validated_load
from hemoflow.sources.store import TableStore
from hemoflow.sources.tables import Tables, read_tables
from tests.compare import same_rows
from tests.fixtures import golden_tables

NOW = "2027-01-10 00:00:00"


@pytest.fixture(scope="module")
def t(spark, data_root):
    return read_tables(spark, str(data_root / "sf0.001"))


def test_accepted_tables_keep_every_rule(spark, data_root, scratch):
    t = read_tables(spark, str(data_root / "sf0.001"))
    # made-up rows: trailing spaces beyond the width, and a child of a refused account
    padded = t.users.where("gender = 'Male'").limit(1).withColumns(
        {"user_id": F.lit(10**9), "email": F.lit("a@b.test"), "first_name": F.rpad(F.lit("Ann"), 150, " ")})
    t = t.replace(users=t.users.unionByName(padded))
    store = TableStore(spark, scratch)
    refused = validated_load.load_validated_tables(t, store)
    loaded = Tables.of(spark, **{name: store.read_published(name) for name in validated_load.PARENTS_FIRST})
    for check in (quality.check_unique_keys, quality.check_not_null, quality.check_relationships, quality.check_accepted,
                  quality.check_confidence_range, quality.check_value_present, quality.check_lengths):
        assert check(loaded).count() == 0
    assert loaded.users.where("user_id = 1000000000").first()["first_name"] == "Ann" + " " * 97
    for name in validated_load.PARENTS_FIRST:
        assert (loaded.table(name).count() + refused.where(F.col("table_name") == name).count()
                == t.table(name).distinct().count())
    again = validated_load.load_validated_tables(t, store)
    assert same_rows(again.collect(), refused.collect())


def test_learning_again_inserts_nothing(spark, t, scratch):
    # mappings made up for some of the coded names, one of them confirmed
    names = learned_mappings.coded_names(t).orderBy("raw_name").limit(3).collect()
    made = [(10**6 + k, r["raw_name"], r["biomarker_type_id"], None, None, k == 0, None) for k, r in enumerate(names)]
    t = t.replace(biomarker_mappings=t.biomarker_mappings.unionByName(
        spark.createDataFrame(made, t.biomarker_mappings.schema)))
    store = TableStore(spark, scratch)
    first = learned_mappings.learn_mappings(t, store, NOW).collect()
    stored = store.read("biomarker_mappings").collect()
    assert {r["action"] for r in first} == {"inserted", "updated", "kept"}
    assert same_rows(learned_mappings.learn_mappings(t, store, "2028-01-01").collect(), first)
    assert same_rows(store.read("biomarker_mappings").collect(), stored)
    # with the stored table as input, as a platform would go on, too
    onward = t.replace(biomarker_mappings=store.read("biomarker_mappings"))
    later = learned_mappings.learn_mappings(onward, TableStore(spark, f"{scratch}/next"), NOW)
    assert later.where("action = 'inserted'").count() == 0
    confirmed = t.biomarker_mappings.where("user_verified").collect()
    assert same_rows([r for r in stored if r["user_verified"]], confirmed)


def test_stopped_nightly_run_is_finished_by_the_next(spark, t, scratch, monkeypatch):
    # a made-up request for an account with results
    asked = results.int_biomarker_results(t).groupBy("email").count().orderBy(F.desc("count"), "email").limit(1)
    t = t.replace(erasure_requests=t.erasure_requests.unionByName(asked.select(
        F.lit(10**6).cast("long").alias("request_id"), F.concat(F.lit(" "), "email").alias("email"),
        F.lit(NOW).cast("timestamp_ntz").alias("requested_at"), F.lit("web").alias("channel"))))
    clean = TableStore(spark, f"{scratch}/clean")
    expected = nightly.nightly_update(t, clean, NOW).collect()
    tables = ("users", "blood_tests", "biomarkers")
    store, write = TableStore(spark, f"{scratch}/stopped"), TableStore.write
    for step in (2, 5, 8, 11):
        writes = iter(range(step))

        def stop(self, *rest, **options):
            if next(writes, None) is None:
                raise KeyboardInterrupt
            return write(self, *rest, **options)

        monkeypatch.setattr(TableStore, "write", stop)
        with pytest.raises(KeyboardInterrupt):
            nightly.nightly_update(t, store, NOW)
        assert not store.exists("published")
    monkeypatch.setattr(TableStore, "write", write)
    assert same_rows(nightly.nightly_update(t, store, NOW).collect(), expected)
    for name in tables:
        columns = [c for c in clean.read_published(name).columns if c != "raw_text"]
        assert same_rows(store.read_published(name).select(*columns).collect(),
                         clean.read_published(name).select(*columns).collect())
    gone = t.erasure_requests.select(F.trim("email").alias("email"))
    erased = t.users.join(gone, "email", "left_semi").select("user_id")
    assert erased.count() and not {r[0] for r in erased.collect()} & {r["user_id"] for r in expected}


# Lines of a made-up report.
TEXT = "\n".join(["Glucose   95.00 mg/dL  ref 70-99", " Glucose   95.00 mg/dL ref 70-99", "A  1.00  2.00 mg ref 1-2",
                  "Vitamin B12     8.61  ref 200.5-900", "x 1.00 ref 1-2", "Iron  1.0 ug ref 1-2", "ref  1.00 ref ref 1-2",
                  "B  1.00 u ref 1-2 ", "T\tU  3.00 a b ref 1-2", "C  123456789.00 u ref 1-2", "Folate  3.00 u ref 1.25-2"])


def test_result_lines(spark):
    rows = spark.createDataFrame([(1, TEXT), (2, None), (3, "")], "test_id long, raw_text string")
    found = [(r["line_no"], r["raw_name"], str(r["value_numeric"]), r["unit"], str(r["ref_low"])) for r in
             result_lines(rows).collect()]
    # the shortest name whose rest is a whole result: "A" would leave "2.00 mg" for the unit
    assert found == [(1, "Glucose", "95.00", "mg/dL", "70.00"), (3, "A  1.00", "2.00", "mg", "1.00"),
                     (4, "Vitamin B12", "8.61", None, "200.50"), (7, "ref", "1.00", "ref", "1.00"),
                     (11, "Folate", "3.00", "u", "1.25")]


def test_late_reading_changes_what_is_older(spark):
    t = golden_tables(spark)
    # account 1's glucose: 90 (Jan), 110 and 5.5 (March); the January report comes last, in June
    tests = t.blood_tests.withColumn("uploaded_at", F.when(F.col("test_id") == 10, F.lit("2024-08-05").cast("timestamp_ntz"))
                                     .otherwise(F.lit("2024-05-05").cast("timestamp_ntz")))
    got = [tuple(r) for r in late_result_impact(t.replace(blood_tests=tests)).collect()]
    # it gives the older March reading its first previous value; positions stay
    assert got == [(dt.date(2024, 9, 1), 1, 0, 1, 1)]
