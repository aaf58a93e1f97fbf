"""Links of embeddings against brute force.  All vectors are made up for the tests."""

import numpy as np
import pytest

from hemoflow.llm.vector_links import link_vectors, unit

SCHEMA = "vec_id long, embedding array<double>, label int, digest string"


@pytest.mark.parametrize("block", [7, 2000])
def test_links_equal_brute_force(spark, block):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((8, 24))
    near = [centres[k % 8] + rng.standard_normal(24) * 0.14 for k in range(160)]
    rows = [(k, v.tolist(), k // 8 % 2, "x") for k, v in enumerate([*near, *rng.standard_normal((40, 24))])]
    rows += [(300 + k, rows[5][1], rows[5][2], None) for k in range(20)]  # copies
    rows += [(400, [2 * x for x in rows[6][1]], rows[6][2], None), (400, [2 * x for x in rows[6][1]], rows[6][2], None)]
    odd = [None, [], [0.0] * 24, [None, *rows[5][1][1:]], [float("nan"), *rows[5][1][1:]], [1e300] * 3, [2e300] * 3]
    rows += [(500 + k, v, 0, None) for k, v in enumerate(odd)] + [(600, rows[5][1], None, None)]
    got = {r[0]: tuple(r)[1:] for r in link_vectors(spark.createDataFrame(rows, SCHEMA), block_vectors=block).collect()}
    sound = {i: (unit(v), label) for i, v, label, _ in rows if label is not None and unit(v) is not None}
    linked = {i: {j for j, (w, other) in sound.items() if j != i and other == label and len(w) == len(v)
                  and v @ w >= 0.98} for i, (v, label) in sound.items()}
    component = {i: i for i, *_ in rows}
    for _ in rows:
        component |= {i: min([component[i], *[component[j] for j in js]]) for i, js in linked.items()}
    assert sum(map(len, linked.values())) > 500
    assert got == {i: (len(linked.get(i, ())), c, c == i) for i, c in component.items()}


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
