"""Patterns of abnormal readings against direct counts."""

from collections import defaultdict
from math import ceil

from hemoflow.operators.patterns import abnormal_patterns
from hemoflow.operators.results import enriched_results
from hemoflow.sources.tables import read_tables


def test_patterns_equal_direct_counts(spark, data_root):
    t = read_tables(spark, str(data_root / "sf0.01"))
    holders, tested = defaultdict(set), defaultdict(set)
    for r in enriched_results(t).select("test_id", "biomarker_type_id", "result_status").collect():
        tested[str(r["biomarker_type_id"])].add(r["test_id"])
        if r["result_status"] != "Normal":
            holders[f"{r['biomarker_type_id']} {r['result_status']}"].add(r["test_id"])
    needed = max(5, ceil(0.002 * len(set().union(*holders.values()))))
    single = {(i,): ids for i, ids in holders.items() if len(ids) >= needed}
    level, expected = single, {}
    while level:  # each set grows by the items after its last one
        level = {(*p, *i): ids & more for p, ids in level.items() for i, more in single.items()
                 if i[0] > p[-1] and len(ids & more) >= needed}
        for p, ids in level.items():
            both = set.intersection(*[tested[i.split()[0]] for i in p])
            expected[" + ".join(p)] = (len(p), len(ids), len(both), len(ids) / len(both))
    got = {r["pattern"]: tuple(r)[1:] for r in abnormal_patterns(t).collect()}
    assert len(expected) > 10 and got == expected


def test_no_results_give_no_patterns(spark, data_root):
    t = read_tables(spark, str(data_root / "sf0.001"))
    assert abnormal_patterns(t.replace(biomarkers=t.biomarkers.limit(0))).count() == 0
