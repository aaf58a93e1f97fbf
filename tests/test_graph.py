"""Connected components of long chains."""

import random

import pytest

from hemoflow.operators.graph import connected_components


@pytest.mark.parametrize("length", [200, 5000])
def test_shuffled_chain_is_one_component(spark, length):
    names = list(range(length))
    random.Random(length).shuffle(names)
    edges = list(zip(names, names[1:])) + [(length + 1, length + 2)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(found) == length + 2
    assert {r["component"] for r in found if r["node"] < length} == {0}
    assert {r["component"] for r in found if r["node"] > length} == {length + 1}
