"""Laws the jobs must satisfy on real-sized data, and checks against
brute force where no SQL states the answer."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hemoflow.operators import analytics, distribution, graph, marts, results
from hemoflow.operators.changes import assign_ids
from hemoflow.sources.tables import read_tables


@pytest.fixture(scope="module")
def t(spark, data_root):
    return read_tables(spark, str(data_root / "sf0.01"))


def test_trend_laws(t):
    trends = marts.mart_biomarker_trends(t)
    per = (trends.groupBy("user_id", "biomarker_type_id")
           .agg(F.count(F.lit(1)).alias("n"), F.min("test_sequence").alias("lo"),
                F.max("test_sequence").alias("hi"),
                F.count_distinct("test_sequence").alias("d"),
                F.coalesce(F.sum("change_from_previous"), F.lit(0)).alias("changes"),
                F.max(F.when(F.col("test_sequence") == 1, F.col("value_numeric"))).alias("new"),
                F.max(F.when(F.col("previous_value").isNull(), F.col("value_numeric")))
                .alias("old")))
    bad = per.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))
                    | (F.col("changes") != F.col("new") - F.col("old")))
    assert bad.count() == 0
    stats = marts.mart_biomarker_statistics(t)
    assert stats.agg(F.sum("measurement_count")).first()[0] == trends.count()


def test_result_does_not_depend_on_partition_count(spark, t):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        return sorted((tuple(r) for r in marts.mart_biomarker_statistics(t).collect()), key=repr)
    try:
        assert run(3) == run(17)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_approx_distinct_users_within_five_percent(t):
    est = analytics.approx_distinct_users_by_type_month(t)
    exact = (results.enriched_results(t).withColumn("month", F.trunc("test_date", "month"))
             .groupBy("biomarker_type_id", "month")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users")))
    joined = est.join(exact, ["biomarker_type_id", "month"], "full_outer")
    assert joined.where(F.col("users").isNull() | F.col("users_estimate").isNull()).count() == 0
    assert joined.where(F.col("n") != F.col("results")).count() == 0
    assert joined.where(F.abs(F.col("users_estimate") - F.col("users"))
                        > 0.05 * F.col("users")).count() == 0


def test_approx_intervals_rank_error(t):
    approx = {(r.biomarker_type_id, r.unit): r
              for r in distribution.approx_reference_intervals(t).collect()}
    values = defaultdict(list)
    for r in (results.enriched_results(t, numeric_only=True)
              .select("biomarker_type_id", "unit", "value_numeric").collect()):
        values[(r.biomarker_type_id, r.unit)].append(float(r.value_numeric))
    assert set(approx) == {k for k, v in values.items() if len(v) >= 20}
    for key, row in approx.items():
        xs = values[key]
        n = len(xs)
        assert row.n == n
        for q, v in ((0.025, row.p025), (0.5, row.p500), (0.975, row.p975)):
            below = sum(1 for x in xs if x <= v)
            window = ((q - 0.01) * n, (q + 0.01) * n + 1)
            feasible = [x for x in set(xs)
                        if window[0] <= sum(1 for y in xs if y <= x) <= window[1]]
            if feasible:
                assert window[0] <= below <= window[1]
            else:
                # ties leave no value inside the window: the inverse
                # distribution function is returned
                assert v == min(x for x in xs if sum(1 for y in xs if y <= x) >= q * n)


def best_agreement(rows):
    """Brute force over every cutoff pair drawn from the values."""
    vals = sorted({v for v, _ in rows})
    cuts = [vals[0] - 1] + [(a + b) / 2 for a, b in zip(vals, vals[1:])] + vals + [vals[-1] + 1]
    cuts = sorted(set(cuts))
    best = 0
    for i, lo in enumerate(cuts):
        for hi in cuts[i:]:
            best = max(best, agreement(rows, lo, hi))
    return best


def agreement(rows, lo, hi):
    ok = 0
    for v, label in rows:
        pred = "below" if v < lo else "above" if v > hi else "normal"
        ok += pred == label
    return ok


def test_learned_thresholds_are_optimal(spark, data_root):
    t = read_tables(spark, str(data_root / "sf0.001"))
    learned = distribution.learned_flag_thresholds(t, min_labeled=20).collect()
    assert learned
    label = {"Low": "below", "L": "below", "High": "above", "H": "above", "Normal": "normal"}
    groups = defaultdict(list)
    for r in (results.enriched_results(t, numeric_only=True)
              .select("biomarker_type_id", "unit", "value_numeric", "flag").collect()):
        if r.flag in label:
            groups[(r.biomarker_type_id, r.unit)].append((float(r.value_numeric), label[r.flag]))
    for r in learned:
        rows = groups[(r.biomarker_type_id, r.unit)]
        assert r.labeled_rows == len(rows) and r.learned_low <= r.learned_high
        got = agreement(rows, r.learned_low, r.learned_high)
        assert r.agreement == pytest.approx(got / len(rows))
        assert got >= best_agreement(rows) - 0.02 * len(rows)


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(i, i + 1)
                                                                          for i in range(70, 90)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    expected = {n: min(members[find(n)]) for n in nodes}
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert got == expected


def test_assign_ids_are_consecutive_in_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("k")).repartition(5)
    out = assign_ids(df, ["k"], 1000, "new_id").collect()
    pairs = sorted((r.k, r.new_id) for r in out)
    assert [p[1] for p in pairs] == list(range(1001, 6001))
