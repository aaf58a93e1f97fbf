"""Training of the quality model against all pairs.  The texts are made up for the test."""

import random

import numpy as np

from hemoflow.llm import quality


def all_pairs_weights(x, good, ridge=1.0):
    """Weights of least logistic loss over every pair of a good and a bad row."""
    z = (x - x.mean(0)) / (x.std(0) + 1e-3)
    diff = (z[good][:, None] - z[~good]).reshape(-1, z.shape[1])
    share, weights = len(z) / len(diff), np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-diff @ weights))
        weights -= np.linalg.solve(share * (diff * (p * (1 - p))[:, None]).T @ diff + ridge * np.eye(len(weights)),
                                   share * diff.T @ (p - 1) + ridge * weights)
    return weights


def test_every_labelled_document_meets_every_opponent(spark):
    rng = random.Random(3)
    words = ["planet", "River", "7", "stone!", "a", "b-c", "GO"]
    rows = [(i, " ".join(rng.choices(words, [3, 2, 1 + 2 * (i % 4 == 0), 1, 2, 1, 1 + (i % 4 == 0)], k=rng.randint(5, 60))),
             int(i % 4 > 0)) for i in range(160)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(df, df.select("doc_id", "quality"))
    x, good = np.array([quality.features(t) for _, t, _ in rows]), np.array([q == 1 for *_, q in rows])
    assert np.allclose(model.weights, all_pairs_weights(x, good), atol=0.01)
    assert (model.rank(x) < model.threshold).sum() == 40
