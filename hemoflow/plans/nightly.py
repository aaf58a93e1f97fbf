"""The nightly run that brings the platform up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemoflow.operators.changes import update_rows
from hemoflow.plans import feeds
from hemoflow.plans.refresh import MARTS, refresh_marts
from hemoflow.sources.store import TableStore
from hemoflow.sources.tables import Tables

COMPLETED = "test_id long, completed_at timestamp_ntz"


def complete_pending(t: Tables, store: TableStore) -> DataFrame:
    """Reports with those that wait for their results, and now have some, processed.
    A report keeps the time at which it was first completed."""
    done = store.read_or("completed_reports", t.spark.createDataFrame([], COMPLETED))
    loaded = store.read("loaded_results").groupBy("test_id").agg(F.min("created_at").alias("completed_at"))
    pending = t.blood_tests.where("status = 'pending'").select("test_id")
    done = store.write("completed_reports", done.unionByName(
        loaded.join(pending, "test_id", "left_semi").join(done, "test_id", "left_anti")))
    changes = (done.join(pending, "test_id", "left_semi").join(loaded.select("test_id"), "test_id", "left_semi")
               .withColumn("status", F.lit("processed")))
    return update_rows({"blood_tests": t.blood_tests}, "blood_tests", changes, F.col("completed_at"))["blood_tests"]


def nightly_update(t: Tables, store: TableStore, now: str) -> DataFrame:
    """Apply report changes, load newly read lines, complete the reports that waited
    for them, honour erasure requests and rebuild the marts; returns the trends mart.

    Each step reads the tables as the step before left them.  What a step has done
    is kept in ledgers and laid over the raw tables, so a stopped run is finished by
    the next one and nothing is applied twice.  The new tables and marts become
    current together at the end; until then readers of
    :meth:`TableStore.read_published` see last night's."""
    t = t.replace(blood_tests=feeds.apply_test_updates(t, store, now))
    feeds.ingest_extracted_results(t, store, now)
    t = feeds.with_loaded_results(t, store)
    t = t.replace(blood_tests=complete_pending(t, store))
    feeds.apply_erasure_requests(t, store)
    kept = {name: store.read(name) for name in ("users", "blood_tests", "biomarkers")}
    refresh_marts(t.replace(**kept), store)
    store.publish(*kept, *MARTS)
    return store.read_published("mart_biomarker_trends")
