"""The conversation trie against brute force.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from hemoflow.llm.prefix_trie import prefix_trie


def by_hand(talks):
    members, ends = defaultdict(list), defaultdict(list)
    for c, talk in sorted(talks.items()):
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(c)
        ends[talk].append(c)
    rows = set()
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(o[:len(m)] == m and len(o) > len(m) for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        said = ",".join(map(str, ends[node]))
        rows.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children),
                  len(leaves), saved, hashlib.sha256(said.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard", [1, 3, 1000])
def test_trie_equals_brute_force(spark, shard):
    rng = random.Random(4)
    talks = {c: tuple((rng.choice("ua"), rng.choice(["", "é", "yes"])) for _ in range(rng.randint(1, 5)))
             for c in range(60)}
    talks |= {9000 + c: (("u", "same"), ("a", "same"), ("u", "end")) for c in range(30)}
    talks[77] = tuple(("u", str(k)) for k in range(300))
    rows = [(c, k or None, r or None, t or None, 1) for c, talk in talks.items() for k, (r, t) in enumerate(talk)]
    turns = spark.createDataFrame([*rows, (None, 1, "u", "x", 1)], "conv_id long, turn long, role string, text string, a int")
    talks[500] = ()
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, ids, shard).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(talks)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).count() == 0
    assert len(prefix_trie(turns, spark.createDataFrame([(3,)], "conv_id long")).collect()) == 1
