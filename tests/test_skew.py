"""One account that holds a third of all results."""

import pytest
from pyspark.sql import functions as F

from hemoflow.operators import marts
from hemoflow.operators.results import enriched_results
from hemoflow.plans.refresh import account_results, marts_from
from hemoflow.sources.tables import Tables, read_tables
from tests.compare import same_rows

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture()
def crowded(spark, data_root):
    t = read_tables(spark, str(data_root / "sf0.01"))
    busy = t.users.where("deleted_at is null").agg(F.min("user_id")).first()[0]
    tests = t.blood_tests.withColumn(
        "user_id", F.when(F.col("test_id") % 3 == 0, F.lit(busy)).otherwise(F.col("user_id")))
    return Tables.of(spark, users=t.users, blood_tests=tests, biomarkers=t.biomarkers,
                     biomarker_types=t.biomarker_types)


def run(spark, df_of, tables):
    """Rows of a mart and the plan that ran, where partitions count as large
    from a few kilobytes."""
    before = {k: spark.conf.get(k, None) for k in SMALL_PARTITIONS}
    for k, v in SMALL_PARTITIONS.items():
        spark.conf.set(k, v)
    try:
        df = df_of(tables)
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    return rows, plan.split("== Initial Plan ==")[0].splitlines()


def test_trends_split_the_account_join(spark, crowded):
    rows, plan = run(spark, marts.mart_biomarker_trends, crowded)
    assert same_rows(rows, marts.mart_biomarker_trends(crowded).collect())
    assert any("SortMergeJoin(skew=true) [user_id" in line for line in plan)


@pytest.mark.parametrize("mart, name", [(marts.mart_biomarker_statistics, "mart_biomarker_statistics"),
                                        (marts.mart_user_health_summary, "mart_user_health_summary")])
def test_results_are_combined_before_they_meet_by_account(spark, crowded, mart, name):
    rows, plan = run(spark, mart, crowded)
    assert same_rows(rows, marts_from(enriched_results(crowded))[name].collect())
    plan = [line for line in plan if "Project" not in line]
    below = [after for line, after in zip(plan, plan[1:]) if "Exchange hashpartitioning(user_id" in line]
    assert below and all("Aggregate" in line or "Filter" in line for line in below), below


def test_marts_split_the_account_join_they_share(spark, crowded, monkeypatch):
    # a skewed partition is split by the tasks that wrote it, so there must be several
    monkeypatch.setitem(SMALL_PARTITIONS, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "20000")
    columns = ["biomarker_id", "user_id", "test_date", "value_numeric", "flag", "email"]
    rows, plan = run(spark, account_results, crowded)
    known = {r[0] for r in crowded.biomarker_types.select("biomarker_type_id").collect()}
    assert same_rows([tuple(r[c] for c in columns) for r in rows if r["biomarker_type_id"] in known],
                     enriched_results(crowded).select(*columns).collect())
    assert any("SortMergeJoin(skew=true) [user_id" in line for line in plan)
