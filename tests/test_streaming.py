"""Streaming jobs end with the batch result whatever the arrival order,
batching, repeats or restarts."""

import os

import pytest
from pyspark.sql import functions as F

from hemoflow.operators import ingest, marts
from hemoflow.sources.store import TableStore
from hemoflow.sources.tables import read_tables
from hemoflow.streaming import jobs as streams
from hemoflow.streaming.runner import stream_table
from tests.compare import same_rows


@pytest.fixture(scope="module")
def t(spark, data_root):
    return read_tables(spark, str(data_root / "sf0.001"))


def arrive(spark, df, folder, pieces, seed, repeat):
    """Write ``df`` as ``pieces`` files in shuffled row order, each file a
    separate arrival; with ``repeat`` the last piece also carries copies of
    a sample of earlier rows (for tables whose rows may arrive twice)."""
    shuffled = df.withColumn("_piece", (F.rand(seed) * pieces).cast("int"))
    paths = []
    for i in range(pieces):
        part = shuffled.where(F.col("_piece") == i).drop("_piece")
        if repeat and i == pieces - 1:
            part = part.unionByName(df.sample(0.2, seed))
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def run_in_two_sessions_of_arrivals(spark, t, table, job, scratch, pieces=4):
    """Feed half the files, run, feed the rest, run again (a restart)."""
    src = os.path.join(scratch, "incoming", table)
    os.makedirs(src)
    staged = os.path.join(scratch, "staged")
    paths = arrive(spark, t.table(table), staged, pieces, seed=7,
                   repeat=table != "blood_tests")
    store = TableStore(spark, os.path.join(scratch, "store"))
    for i, path in enumerate(paths):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(src, f"{i:03d}-{f}"))
        if i in (pieces // 2 - 1, pieces - 1):
            out = job(t, stream_table(spark, os.path.join(scratch, "incoming"), table, 1), store)
    return out


def test_user_summary(spark, t, scratch):
    out = run_in_two_sessions_of_arrivals(spark, t, "biomarkers", streams.stream_user_summary,
                                          scratch)
    assert same_rows(out.collect(), marts.mart_user_health_summary(t).collect())


def test_latest_values(spark, t, scratch):
    out = run_in_two_sessions_of_arrivals(spark, t, "biomarkers", streams.stream_latest_values,
                                          scratch)
    trends = marts.trends_frame(t).where("test_sequence = 1").select(
        "user_id", "biomarker_type_id", "test_id", "test_date", "value_numeric", "unit", "flag")
    assert same_rows(out.collect(), trends.collect())


def test_abnormal_alerts(spark, t, scratch):
    out = run_in_two_sessions_of_arrivals(spark, t, "biomarkers",
                                          streams.stream_abnormal_alerts, scratch)
    ids = [r.biomarker_id for r in out.collect()]
    assert len(ids) == len(set(ids))
    expected = (marts.enriched_results(t).where("result_status <> 'Normal'")
                .select("biomarker_id").distinct().count())
    assert len(ids) == expected


def test_test_status(spark, t, scratch):
    out = run_in_two_sessions_of_arrivals(spark, t, "test_updates", streams.stream_test_status,
                                          scratch)
    feed = t.test_updates.distinct().join(t.blood_tests.select("test_id"), "test_id",
                                          "left_semi")
    expected = (feed.groupBy("test_id")
                .agg(F.max(F.struct("changed_at", "update_id", "status", "lab_name",
                                    "deleted_at")).alias("w"))
                .select("test_id", "w.status", "w.lab_name", "w.deleted_at", "w.changed_at",
                        "w.update_id"))
    assert same_rows(out.collect(), expected.collect())


def test_daily_uploads(spark, t, scratch):
    out = run_in_two_sessions_of_arrivals(spark, t, "blood_tests",
                                          streams.stream_daily_uploads_by_lab, scratch)
    tests = t.blood_tests.where("uploaded_at IS NOT NULL")
    expected = (tests.groupBy(F.to_date("uploaded_at").alias("upload_day"), "lab_name")
                .agg(F.count(F.lit(1)).alias("uploads"),
                     F.count(F.when(F.col("deleted_at").isNull(), True)).alias("live_uploads")))
    assert same_rows(out.collect(), expected.collect())


def test_extracted_ingest(spark, t, scratch):
    out = run_in_two_sessions_of_arrivals(spark, t, "extracted_results",
                                          streams.stream_extracted_ingest, scratch)
    batch = ingest.standardize_lines(t, t.extracted_results).select(
        "test_id", "line_no", "line_id", "biomarker_type_id", "value_numeric",
        "value_operator", "value_text", "unit", "flag", "outcome")
    assert same_rows(out.collect(), batch.collect())
