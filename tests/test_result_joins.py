"""How joined results are shuffled."""

import re

from hemoflow.operators.results import int_biomarker_results
from hemoflow.plans import feeds, refresh
from hemoflow.sources.store import TableStore
from hemoflow.sources.tables import read_tables
from tests.fixtures import golden_tables


def test_results_are_not_shuffled_by_account(spark, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        int_biomarker_results(golden_tables(spark)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    # from the last join to the first: catalog, reports, accounts to reports
    assert [line.split("[")[1].split("#")[0] for line in joins] == ["biomarker_type_id", "test_id", "user_id"]


def keys_of(df, operator: str) -> list[str]:
    """The first key of each such operator in the plan of ``df``, from the last to the first."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return re.findall(operator + r"[\[(](\w+)#", plan)


def test_marts_shuffle_results_without_the_catalog(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with refresh.shared_join(golden_tables(spark)) as joined:
            found = keys_of(joined, "Join ")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == ["biomarker_type_id", "user_id", "test_id"]


def test_results_stay_in_place_when_few_reports_are_erased(spark, data_root, scratch, monkeypatch):
    written, write = {}, TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda self, name, df, *a, **k: (
        written.update({name: keys_of(df, "Exchange hashpartitioning")}), write(self, name, df, *a, **k))[1])
    # the reports are larger than what is broadcast, those of erased accounts aren't
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        feeds.apply_erasure_requests(read_tables(spark, str(data_root / "sf0.01")), TableStore(spark, scratch))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert written["biomarkers"] == []
