"""Spans answered from monthly summaries, and states as of a time, against direct computation."""

import bisect
import datetime as dt
from collections import defaultdict

from hemoflow.jobs import REPORTED_SPANS
from hemoflow.operators.as_of import as_of_join
from hemoflow.operators.results import enriched_results
from hemoflow.plans.period_summaries import QUANTILES, statistics_over_any_period
from hemoflow.sources.store import TableStore
from hemoflow.sources.tables import read_tables


def test_spans_are_answered_within_the_stated_errors(spark, data_root, scratch):
    t = read_tables(spark, str(data_root / "sf0.01"))
    got = statistics_over_any_period(t, TableStore(spark, scratch), REPORTED_SPANS).collect()
    values, users = defaultdict(list), defaultdict(set)
    for r in enriched_results(t, numeric_only=True).select(
            "test_date", "biomarker_type_id", "unit", "value_numeric", "user_id").collect():
        for first, last in REPORTED_SPANS:
            if first <= r["test_date"].replace(day=1) <= last:
                key = (first, last, r["biomarker_type_id"], r["unit"])
                values[key].append(r["value_numeric"])
                users[key].add(r["user_id"])
    assert len(got) == len(values)
    for r in got:
        key = tuple(r[:4])
        ordered = sorted(values[key])
        n = len(ordered)
        assert (r["result_count"], r["min_value"], r["max_value"]) == (n, ordered[0], ordered[-1])
        assert abs(r["avg_value"] - float(sum(ordered)) / n) < 1e-9 * max(1, abs(r["avg_value"]))
        assert abs(r["users_estimate"] - len(users[key])) <= 0.05 * len(users[key])
        numbers = [float(v) for v in ordered]
        for column, q in QUANTILES.items():
            low, high = bisect.bisect_left(numbers, r[column]) + 1, bisect.bisect_right(numbers, r[column])
            assert low <= (q + 0.01) * n + 1 and max(high, low - 1) >= (q - 0.01) * n


def test_as_of_join_carries_states_over_months(spark):
    day = lambda m, d: dt.datetime(2024, m, d)
    states = spark.createDataFrame(
        [(1, None, "a"), (1, day(1, 5), "b"), (1, day(1, 9), "c"), (1, day(6, 1), "d"), (2, day(3, 1), "e")],
        "k int, since timestamp_ntz, name string")
    rows = spark.createDataFrame(
        [(0, 1, None), (1, 1, day(1, 4)), (2, 1, day(1, 5)), (3, 1, day(4, 1)), (4, 1, day(6, 1)),
         (5, 1, day(9, 1)), (6, 2, day(2, 1)), (7, 2, day(3, 2)), (8, 3, day(3, 2)), (9, None, day(3, 2))],
        "id int, k int, at timestamp_ntz")
    got = {r["id"]: r["state"]["name"] for r in as_of_join(rows, states, "k", "at", "since").collect()}
    assert got == {0: "a", 1: "a", 2: "b", 3: "c", 4: "d", 5: "d", 7: "e"}
    assert as_of_join(rows.limit(0), states, "k", "at", "since").count() == 0
