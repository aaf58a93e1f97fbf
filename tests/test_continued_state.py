"""Jobs that keep state, run again after new files have arrived."""

import os

import pytest
from pyspark.sql import functions as F

from hemoflow import jobs
from hemoflow.operators import marts
from hemoflow.plans import feeds
from hemoflow.schema import SPECS
from hemoflow.sources.store import TableStore
from hemoflow.sources.tables import read_tables
from tests.compare import same_rows

SPLIT = {"biomarkers": "biomarker_id", "test_updates": "update_id", "erasure_requests": "request_id"}


@pytest.fixture()
def growing(spark, data_root, scratch):
    """A dataset that holds half of the split tables, and what adds the rest."""
    def add(part):
        for name in SPECS:
            source = data_root / "sf0.001" / f"{name}.parquet"
            rows = spark.read.parquet(str(source))
            if name in SPLIT:
                rows = rows.where(F.col(SPLIT[name]) % 2 == part)
            elif part:
                continue
            rows.write.mode("append").parquet(os.path.join(scratch, "lab", f"{name}.parquet"))
    add(0)
    return os.path.join(scratch, "lab"), lambda: add(1)


def test_registered_jobs_go_on(spark, growing):
    folder, arrive = growing
    before = {r["biomarker_id"] for r in jobs.stream_abnormal_alerts(spark, folder).collect()}
    jobs.incremental_trends_refresh(spark, folder)
    erased = {r["request_id"]: r for r in jobs.apply_erasure_requests(spark, folder).collect()}
    jobs.apply_test_updates(spark, folder)
    arrive()
    alerts = [r["biomarker_id"] for r in jobs.stream_abnormal_alerts(spark, folder).collect()]
    t = read_tables(spark, folder)
    expected = marts.enriched_results(t).where("result_status <> 'Normal'").select("biomarker_id").distinct()
    assert before < set(alerts) and len(alerts) == len(set(alerts)) == expected.count()
    assert same_rows(jobs.incremental_trends_refresh(spark, folder).collect(),
                     marts.mart_biomarker_trends(t).collect())
    again = {r["request_id"]: r for r in jobs.apply_erasure_requests(spark, folder).collect()}
    assert len(again) > len(erased) and all(again[k] == r for k, r in erased.items())
    now = jobs.apply_test_updates(spark, folder).select("test_id", "status", "lab_name", "deleted_at")
    at_once = feeds.apply_test_updates(t, TableStore(spark, f"{folder}-once"), jobs.RUN_TIME)
    assert same_rows(now.collect(), at_once.select(*now.columns).collect())


@pytest.mark.parametrize("stop_before", ["erasure_outcomes", "biomarkers", "blood_tests", "users"])
def test_stopped_erasure_is_finished_with_the_same_outcomes(spark, data_root, scratch, monkeypatch, stop_before):
    t = read_tables(spark, str(data_root / "sf0.001"))
    clean = feeds.apply_erasure_requests(t, TableStore(spark, f"{scratch}/clean")).collect()
    store, write = TableStore(spark, f"{scratch}/stopped"), TableStore.write

    def stop(self, name, *rest):
        if name == stop_before:
            raise KeyboardInterrupt
        return write(self, name, *rest)

    monkeypatch.setattr(TableStore, "write", stop)
    with pytest.raises(KeyboardInterrupt):
        feeds.apply_erasure_requests(t, store)
    monkeypatch.setattr(TableStore, "write", write)
    assert same_rows(feeds.apply_erasure_requests(t, store).collect(), clean)


def test_reread_line_replaces_its_result(spark, data_root, scratch):
    t, store = read_tables(spark, str(data_root / "sf0.001")), TableStore(spark, f"{scratch}/ingest")
    middle = t.extracted_results.approxQuantile("line_id", [0.5], 0)[0]
    feeds.ingest_extracted_results(
        t.replace(extracted_results=t.extracted_results.where(F.col("line_id") <= middle)), store, "2027-01-10")
    outcomes = feeds.ingest_extracted_results(t, store, "2027-01-11")
    assert feeds.loaded_results(store).count() == outcomes.where("outcome = 'loaded'").count()
    more = feeds.with_loaded_results(t, store)
    assert more.biomarkers.count() == t.biomarkers.count() + feeds.loaded_results(store).count()
    assert marts.mart_biomarker_trends(more).count() >= marts.mart_biomarker_trends(t).count()
