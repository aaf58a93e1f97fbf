"""Log ratios of the toxicity models against a direct computation on made-up texts."""

import random
from collections import defaultdict
from math import log

import numpy as np
import pytest

from hemoflow.llm import toxicity


def test_ratios_equal_a_direct_computation(spark):
    rng = random.Random(2)
    texts = [(" ".join(rng.choice(["velmo", "tarsi", "tarso", "käse"]) for _ in range(6)), k % 3 == 0) for k in range(90)]
    df = spark.createDataFrame([(t, int(x)) for t, x in texts], "text string, toxic int")
    table = {r["gram"]: r["ratio"] for r in toxicity.log_ratios(toxicity.count_grams(df)).collect()}

    docs = defaultdict(lambda: [0, 0])
    for text, toxic in texts:
        for gram in np.unique(toxicity.grams(text)).tolist():
            docs[gram % 2**64][not toxic] += 1
    contexts, tails = defaultdict(list), defaultdict(int)
    for gram in docs:
        contexts[gram >> 8].append(gram)
        tails[gram % 2**32] += 1
    expected = {}
    for context, found in contexts.items():
        total = [sum(docs[g][c] for g in found) for c in (0, 1)]
        taken = [sum(min(docs[g][c], toxicity.DISCOUNT) for g in found) for c in (0, 1)]
        for g in found:
            if max(docs[g]) > toxicity.DISCOUNT:
                shared = tails[g % 2**32] / sum(n for t, n in tails.items() if t >> 8 == g % 2**32 >> 8)
                p = [(max(docs[g][c] - toxicity.DISCOUNT, 0) + taken[c] * shared) / total[c] if total[c] else shared
                     for c in (0, 1)]
                pooled = sum(taken) / sum(total)
                rest = [(taken[c] + toxicity.POOLED * pooled) / (total[c] + toxicity.POOLED) for c in (0, 1)]
                expected[g] = log(p[0] / p[1])
                expected[context | 0xFF << 56] = log(rest[0] / rest[1])
    assert {g % 2**64: r for g, r in table.items()} == pytest.approx(expected, abs=1e-5)

    known = sorted(table)
    ratios = toxicity.Ratios.of(np.array(known), np.array([table[g] for g in known]))
    assert toxicity.look_up(np.array(known), ratios).tolist() == [table[g] for g in known]
    # an n-gram that no text has takes the ratio of its context
    gram = next(g for g in expected if g >> 56 != 0xFF)
    unseen = np.array([gram - gram % 256 + 1], np.uint64).view(np.int64)
    assert toxicity.look_up(unseen, ratios)[0] == pytest.approx(expected[gram >> 8 | 0xFF << 56], abs=1e-5)
