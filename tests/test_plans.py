"""Plan shape of the batch jobs, and rerun behaviour of the writing jobs."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from hemoflow import jobs
from hemoflow.operators import marts
from hemoflow.plans import feeds, refresh, views
from hemoflow.sources.store import BucketedTable, TableStore
from hemoflow.sources.tables import Tables, read_tables
from tests.compare import same_rows

READ_ONLY_JOBS = [
    "stg_users", "stg_blood_tests", "stg_biomarkers", "int_biomarker_results",
    "biomarker_trends", "user_latest_tests", "mart_biomarker_trends",
    "mart_biomarker_statistics", "mart_user_health_summary", "lab_biomarker_statistics",
    "monthly_biomarker_statistics", "consecutive_abnormal_runs", "rolling_90_day_mean",
    "series_linear_trend", "reference_intervals", "approx_reference_intervals",
    "learned_flag_thresholds", "check_unique_keys", "check_relationships", "check_lengths",
    "standardize_names", "match_aliases", "duplicate_results", "catalog_usage",
    "backdated_uploads", "trends_as_of", "user_biomarker_series",
    "approx_distinct_users_by_type_month"]


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_udf_or_cartesian_product(spark, folder, name):
    plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert bad not in plan


def test_trends_scan_is_pruned_and_filtered(spark, folder):
    plan = jobs.mart_biomarker_trends(spark, folder)._jdf.queryExecution().executedPlan() \
        .toString()
    assert "IsNotNull(value_numeric)" in plan
    assert "EqualTo(status,processed)" in plan
    assert "raw_text" not in plan and "password_hash" not in plan


def copy_dataset(src, dst):
    """The dataset with every table as a folder of part files."""
    for name in ("users", "blood_tests", "biomarkers", "biomarker_types", "biomarker_mappings",
                 "extracted_results", "test_updates", "erasure_requests"):
        os.makedirs(os.path.join(dst, f"{name}.parquet"))
        shutil.copy(os.path.join(src, f"{name}.parquet"),
                    os.path.join(dst, f"{name}.parquet", "part-00000.parquet"))


def test_refresh_marts_rerun_is_identical(spark, folder, scratch):
    t = read_tables(spark, folder)
    store = TableStore(spark, os.path.join(scratch, "store"))
    first = {r.mart: r.row_count for r in refresh.refresh_marts(t, store).collect()}
    trends = sorted(map(tuple, store.read("mart_biomarker_trends").collect()), key=repr)
    second = {r.mart: r.row_count for r in refresh.refresh_marts(t, store).collect()}
    assert first == second
    assert trends == sorted(map(tuple, store.read("mart_biomarker_trends").collect()), key=repr)
    assert first["mart_biomarker_trends"] == marts.mart_biomarker_trends(t).count()


def test_half_written_version_is_never_read(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.write("m", spark.range(3))
    os.makedirs(os.path.join(scratch, "store", "m", "v=2"))
    assert store.read("m").count() == 3
    assert store.latest_version("m") == 1
    store.write("m", spark.range(5))
    assert store.read("m").count() == 5


def test_views_follow_file_changes(spark, folder, scratch):
    data = os.path.join(scratch, "data")
    copy_dataset(folder, data)
    before = {r.view_name: r.row_count for r in views.publish_views(spark, data).collect()}
    users_dir = os.path.join(data, "users.parquet")
    extra = (spark.read.parquet(users_dir).limit(5)
             .withColumn("user_id", F.col("user_id") + 10_000_000)
             .withColumn("deleted_at", F.lit(None).cast("timestamp_ntz")))
    extra.write.mode("append").parquet(users_dir)
    assert spark.table("stg_users").count() == before["stg_users"] + 5


def test_apply_test_updates_batches_and_reruns(spark, folder, scratch):
    t = read_tables(spark, folder)
    now = "2027-01-10 00:00:00"
    at_once = feeds.apply_test_updates(t, TableStore(spark, os.path.join(scratch, "a")), now)
    expected = sorted(map(tuple, at_once.collect()), key=repr)
    store = TableStore(spark, os.path.join(scratch, "b"))
    cut = t.test_updates.approxQuantile("update_id", [0.5], 0)[0]
    for part in (t.test_updates.where(F.col("update_id") <= cut),
                 t.test_updates.where(F.col("update_id") > cut), t.test_updates):
        out = feeds.apply_test_updates(t.replace(test_updates=part), store, now)
    assert sorted(map(tuple, out.collect()), key=repr) == expected


def test_erasure_rerun_erases_nothing_twice(spark, folder, scratch):
    t = read_tables(spark, folder)
    store = TableStore(spark, os.path.join(scratch, "e"))
    first = sorted(map(tuple, feeds.apply_erasure_requests(t, store).collect()))
    second = sorted(map(tuple, feeds.apply_erasure_requests(t, store).collect()))
    assert first == second
    erased = [r[1] for r in first if r[2] == "erased"]
    users = store.read("users")
    assert users.where(F.col("user_id").isin(erased)).count() == 0
    tests = store.read("blood_tests")
    results = store.read("biomarkers")
    assert tests.join(users, "user_id", "left_anti").count() == \
        t.blood_tests.join(t.users, "user_id", "left_anti").count()
    orphans = results.join(tests, "test_id", "left_anti").count()
    assert orphans == t.biomarkers.join(t.blood_tests, "test_id", "left_anti").count()


def test_ingest_rerun_appends_nothing_twice(spark, folder, scratch):
    t = read_tables(spark, folder)
    store = TableStore(spark, os.path.join(scratch, "i"))
    first = sorted(map(tuple, feeds.ingest_extracted_results(t, store, "2027-01-10").collect()),
                   key=repr)
    second = sorted(map(tuple, feeds.ingest_extracted_results(t, store, "2027-01-10").collect()),
                    key=repr)
    assert first == second
    loaded = feeds.loaded_results(store)
    assert loaded.count() == loaded.select("biomarker_id").distinct().count()
    assert loaded.count() == sum(1 for r in first if r[-1] == "loaded")


def test_incremental_refresh_tracks_changes(spark, folder, scratch):
    t = read_tables(spark, folder)
    store = TableStore(spark, os.path.join(scratch, "inc"))
    refresh.incremental_trends_refresh(t, store)
    some_tests = t.blood_tests.select("test_id").limit(40)
    moved = t.blood_tests.join(some_tests.withColumn("_m", F.lit(True)), "test_id", "left") \
        .withColumn("test_date", F.when(F.col("_m"), F.date_sub("test_date", 400))
                    .otherwise(F.col("test_date"))).drop("_m")
    fewer = t.biomarkers.where(F.col("biomarker_id") % 11 != 0)
    changed = Tables.of(spark, users=t.users, blood_tests=moved, biomarkers=fewer,
                        biomarker_types=t.biomarker_types)
    out = refresh.incremental_trends_refresh(changed, store)
    assert same_rows(out.collect(), marts.mart_biomarker_trends(changed).collect())


def test_incremental_refresh_rewrites_only_affected_buckets(spark, folder, scratch):
    t = read_tables(spark, folder)
    store = TableStore(spark, os.path.join(scratch, "inc2"))
    first = refresh.incremental_trends_refresh(t, store, buckets=64)
    assert same_rows(first.collect(), marts.mart_biomarker_trends(t).collect())
    again = refresh.incremental_trends_refresh(t, store, buckets=64)
    assert same_rows(again.collect(), first.collect())
    runs = sorted(os.listdir(os.path.join(scratch, "inc2", "incremental_trends_64", "manifest")))
    assert len([r for r in runs if r.startswith("run=")]) == 1
    one_user = t.users.select("user_id").orderBy("user_id").limit(1)
    fewer = t.biomarkers.join(
        t.blood_tests.join(one_user, "user_id", "left_semi").select("test_id"), "test_id",
        "left_anti")
    changed = t.replace(biomarkers=fewer)
    out = refresh.incremental_trends_refresh(changed, store, buckets=64)
    assert same_rows(out.collect(), marts.mart_biomarker_trends(changed).collect())
    newest = os.path.join(scratch, "inc2", "incremental_trends_64", "run=2")
    written = [d for d in os.listdir(newest) if d.startswith("bucket=")]
    assert 0 < len(written) < 64


@pytest.mark.parametrize("name", list(views.VIEW_NAMES))
def test_views_equal_the_jobs_of_the_same_name(spark, folder, name):
    views.publish_views(spark, folder)
    via_sql = [tuple(r) for r in spark.table(name).collect()]
    via_frames = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert spark.table(name).columns == getattr(jobs, name)(spark, folder).columns
    assert same_rows(via_sql, via_frames)


def test_a_partition_dealt_by_series_holds_one_bucket(spark, scratch):
    table = BucketedTable(TableStore(spark, scratch), "series", buckets=6)
    keys = spark.range(2000).selectExpr("id % 50 AS user_id", "id AS biomarker_type_id")
    dealt = table.clustered(keys, "user_id", "biomarker_type_id").select(
        F.spark_partition_id().alias("part"), table.bucket_of("user_id", "biomarker_type_id").alias("bucket"))
    assert dealt.groupBy("part").agg(F.count_distinct("bucket").alias("n")).where("n > 1").count() == 0
    assert dealt.select("bucket").distinct().count() == 6


def test_first_refresh_deals_joined_readings_out_once(spark, folder, scratch, monkeypatch):
    dealt = []
    write = BucketedTable.write
    monkeypatch.setattr(BucketedTable, "write", lambda self, df, *a, **k: (
        dealt.append(df._jdf.queryExecution().executedPlan().toString()), write(self, df, *a, **k))[1])
    refresh.incremental_trends_refresh(read_tables(spark, folder), TableStore(spark, os.path.join(scratch, "once")))
    assert "Exchange" not in dealt[0] and "Window" not in dealt[0]
